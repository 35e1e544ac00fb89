"""A chat template that delimits turns with control strings and round-trips losslessly.

    [SYS]Be brief.[/SYS][INST]Hello[/INST]<s>Hi</s>[TURN]tool[TEXT]42[/TURN]

A control string inside a text or role is escaped with a backslash after its first character: ``<\\/s>``. If it
already has backslashes there, one more is added, so escaping is reversible. All other text is unchanged.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

SYSTEM = "system"
USER = "user"
ASSISTANT = "assistant"
# Opening and closing delimiters per role. Other roles use the three fallback delimiters around the role name and text.
ROLE_DELIMITERS = {
    SYSTEM: ("[SYS]", "[/SYS]"),
    USER: ("[INST]", "[/INST]"),
    ASSISTANT: ("<s>", "</s>"),
}
FALLBACK_DELIMITERS = ("[TURN]", "[TEXT]", "[/TURN]")
CONTROL_STRINGS = (
    *(tag for tags in ROLE_DELIMITERS.values() for tag in tags),
    *FALLBACK_DELIMITERS,
)

_CONTROL_START = "|".join(
    rf"{re.escape(tag[0])}(?=\\*{re.escape(tag[1:])})" for tag in CONTROL_STRINGS
)
_TURN_START = "|".join(
    re.escape(tags[0]) for tags in (*ROLE_DELIMITERS.values(), FALLBACK_DELIMITERS)
)


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _CONTROL_START, r"$0\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"({_CONTROL_START})\\", "$1")


def render_turn(role: Column, text: Column) -> Column:
    fallback_open, separator, fallback_close = map(F.lit, FALLBACK_DELIMITERS)
    prefix = F.concat(fallback_open, escape(role), separator)
    suffix = fallback_close
    for known_role, (open_tag, close_tag) in ROLE_DELIMITERS.items():
        prefix = F.when(role == known_role, open_tag).otherwise(prefix)
        suffix = F.when(role == known_role, close_tag).otherwise(suffix)
    return F.concat(prefix, escape(text), suffix)


def parse_turns(formatted_text: Column | str) -> Column:
    """Parse formatted text into an array of turns, each with a ``role`` and ``text``."""

    def extract_between(turn: Column, open_tag: str, close_tag: str) -> Column:
        return unescape(
            F.substring_index(F.substring_index(turn, close_tag, 1), open_tag, -1)
        )

    def parse_turn(turn: Column) -> Column:
        parsed = F.struct(
            extract_between(turn, *FALLBACK_DELIMITERS[:2]).alias("role"),
            extract_between(turn, *FALLBACK_DELIMITERS[1:]).alias("text"),
        )
        for role, tags in ROLE_DELIMITERS.items():
            known_role_turn = F.struct(
                F.lit(role).alias("role"), extract_between(turn, *tags).alias("text")
            )
            parsed = F.when(turn.startswith(tags[0]), known_role_turn).otherwise(parsed)
        return parsed

    return F.transform(F.split(formatted_text, f"(?={_TURN_START})"), parse_turn)
