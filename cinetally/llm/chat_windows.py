"""Split conversations into formatted training windows within a token budget, using only DataFrame functions.

Prefix sums of token counts give each turn an offset in its conversation. The first window takes the turns that
fit. Later offsets are split into buckets, sized as the budget minus the system turn and history. Turns that
start in the same bucket form a window, except that the last gets its own window if it would overflow. Each
turn's window therefore follows from its own prefix sums, with no need to iterate over the conversation.

Every window starts with the system turn and repeats the immediately preceding turns as history. Each assistant
turn contributes to the loss in one window and is masked out wherever it is repeated.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cinetally.llm.chat_template import (
    ASSISTANT,
    ROLE_DELIMITERS,
    SYSTEM,
    parse_turns,
    render_turn,
    unescape,
)
from cinetally.llm.documents import text_or_empty
from cinetally.operators import ordered

# Maximum conversation length for computing prefix sums in one task. Above it, conversations are split into slices.
TURNS_PER_TASK = 100_000
_MARKS_PER_TURN = 2
_TURN_ORDER = ["unnumbered", "turn", "role", "text"]


def estimate_tokens(text: Column) -> Column:
    """Approximate the subword token count: one token per symbol, and one per four letters or digits of a word."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{N}]{1,4}|\S"))


def format_windows(
    turns: DataFrame,
    budget: int = 1024,
    history: int = 256,
    count_tokens: Callable[[Column], Column] = estimate_tokens,
) -> DataFrame:
    """Build training windows from ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), ignoring other columns.

    Each output row has ``conv_id``; ``first_turn``, the 0-based index of its first new turn; the formatted
    ``text``; ``n_repeated``, the number of leading turns repeated from earlier windows; ``n_tokens``; and
    ``loss_spans``, the 0-based, end-exclusive code point ranges of the new assistant texts. History consists of
    whole turns totalling at most ``history`` tokens. The system turn is a conversation's first turn, provided it
    has the system role.

    Turns are never split. A window exceeds ``budget`` only if the system turn plus one other turn already does,
    and is then flagged ``over_budget``. A null text or role is treated as empty. Null turn numbers sort last, ties
    are broken by role and text, and duplicate rows count as separate turns. Rows with a null ``conv_id`` form one
    conversation. Empty input returns no rows.
    """
    if budget < 1 or history < 0:
        raise ValueError("the budget must be positive and the history not negative")
    token_counts_df = turns.select(
        "conv_id",
        F.isnull("turn").alias("unnumbered"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
        (count_tokens(text_or_empty()) + _MARKS_PER_TURN).cast("long").alias("tokens"),
    )
    return _render_windows(
        _group_turns_into_windows(
            _place(_with_prefix_sums(token_counts_df), budget, history)
        ),
        budget,
    )


def parse_windows(windows_df: DataFrame) -> DataFrame:
    """Parse each window's text, adding its new ``turns`` and unescaped ``loss_texts`` as columns."""

    def extract_span_text(span: Column) -> Column:
        return unescape(
            F.col("text").substr(span["start"] + 1, span["end"] - span["start"])
        )

    new_turns = F.filter(
        parse_turns("text"), lambda _, index: index >= F.col("n_repeated")
    )
    return windows_df.withColumns(
        {"turns": new_turns, "loss_texts": F.transform("loss_spans", extract_span_text)}
    )


def _first_value_measure(value: Column) -> ordered.WindowMeasure:
    def first_value(column: Column, window: WindowSpec) -> Column:
        return F.first(column).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    return ordered.WindowMeasure(
        lambda sort_key: F.min_by(value, sort_key),
        first_value,
        lambda carry, window: F.coalesce(carry, first_value(value, window)),
    )


def _with_prefix_sums(turns: DataFrame) -> DataFrame:
    """Add the 1-based turn index (``place``), running token total (``through``) and conversation's ``system`` turn."""
    is_system = F.col("role") == SYSTEM
    system_turn = F.struct(
        *[F.when(is_system, F.col(name)).alias(name) for name in ("text", "tokens")]
    )
    measures = {
        "place": ordered.row_number(),
        "through": ordered.running_sum(F.col("tokens")),
        "system": _first_value_measure(system_turn),
    }
    if (
        not turns.groupBy("conv_id")
        .count()
        .where(F.col("count") > TURNS_PER_TASK)
        .isEmpty()
    ):
        return (
            ordered.OrderedGroups.of(turns, ["conv_id"], _TURN_ORDER)
            .with_columns(**measures)
            .rows
        )
    window_spec = Window.partitionBy("conv_id").orderBy(*_TURN_ORDER)
    return turns.withColumns(
        {
            name: measure.finish(F.lit(None), window_spec)
            for name, measure in measures.items()
        }
    )


def _place(turns: DataFrame, budget: int, history: int) -> DataFrame:
    """Explode each turn into rows for its primary ``window`` and the few later windows that may repeat it.

    Token offsets start at the end of the system turn. Bucket b maps to window 2b + 1, or 2b + 2 on overflow.
    """
    system_tokens = F.zeroifnull("system.tokens")
    start = F.col("start")
    end = F.col("end")
    capacity = F.col("room")
    history_limit = F.col("reach")

    def get_bucket(offset: Column) -> Column:
        return F.floor(offset / (capacity - history_limit))

    overflows = end > get_bucket(start) * (capacity - history_limit) + capacity
    primary_window = F.when((start <= 0) | (end <= capacity), 0).otherwise(
        2 * get_bucket(start) + 1 + overflows.cast("int")
    )
    may_repeat = (start >= 0) & (F.col("tokens") <= history_limit)
    last_window = F.when(
        may_repeat, 2 * get_bucket(start + history_limit) + 2
    ).otherwise(F.col("home"))
    return (
        turns.withColumn("end", F.col("through") - system_tokens)
        .withColumn("start", end - F.col("tokens"))
        .withColumn(
            "room",
            F.when(system_tokens < budget, budget - system_tokens).otherwise(budget),
        )
        .withColumn("reach", F.least(F.lit(history), F.floor(capacity / 2)))
        .withColumn("home", primary_window)
        .withColumn("window", F.explode(F.sequence("home", last_window)))
    )


def _group_turns_into_windows(assigned_df: DataFrame) -> DataFrame:
    """Return one row per window with its ``turns``: the system turn, the history that fits, and the new turns."""
    is_new = F.col("window") == F.col("home")

    def build_turn(
        start: Column,
        token_count: Column,
        is_new_turn: Column,
        role: Column,
        text: Column,
    ) -> Column:
        fields = {
            "start": start,
            "tokens": token_count,
            "new": is_new_turn,
            "role": role,
            "text": text,
        }
        return F.struct(*[value.alias(name) for name, value in fields.items()])

    current_turn = build_turn(
        F.col("start"), F.col("tokens"), is_new, F.col("role"), F.col("text")
    )
    windows_df = assigned_df.groupBy(
        "conv_id", "window", "system", "room", "reach"
    ).agg(
        F.sort_array(F.collect_list(current_turn)).alias("turns"),
        F.min(F.when(is_new, F.col("place") - 1)).alias("first_turn"),
        F.min(F.when(is_new, F.col("start"))).alias("start"),
        F.max("end").alias("end"),
    )
    history_start = F.greatest(
        F.col("start") - F.col("reach"), F.col("end") - F.col("room")
    )
    included_turns = F.filter(
        "turns", lambda turn: turn["new"] | (turn["start"] >= history_start)
    )
    system_turn = build_turn(
        -F.col("system.tokens"),
        F.col("system.tokens"),
        F.lit(False),
        F.lit(SYSTEM),
        F.col("system.text"),
    )
    repeats_system = (F.col("window") > 0) & F.isnotnull("system.text")
    turns = F.when(
        repeats_system, F.concat(F.array(system_turn), included_turns)
    ).otherwise(included_turns)
    return windows_df.where(F.isnotnull("first_turn")).select(
        "conv_id", "first_turn", turns.alias("turns")
    )


def _render_windows(windows_df: DataFrame, budget: int) -> DataFrame:
    open_tag, close_tag = ROLE_DELIMITERS[ASSISTANT]

    def get_loss_span(turn: Column, index: Column) -> Column:
        start = F.col("offsets")[index] + len(open_tag)
        end = F.col("offsets")[index + 1] - len(close_tag)
        return F.when(
            turn["new"] & (turn["role"] == ASSISTANT),
            F.struct(start.alias("start"), end.alias("end")),
        )

    def append_offset(offsets: Column, rendered_turn: Column) -> Column:
        return F.array_append(
            offsets, F.element_at(offsets, -1) + F.length(rendered_turn)
        )

    return (
        windows_df.withColumn(
            "pieces",
            F.transform("turns", lambda turn: render_turn(turn["role"], turn["text"])),
        )
        .withColumn("offsets", F.aggregate("pieces", F.array(F.lit(0)), append_offset))
        .select(
            "conv_id",
            "first_turn",
            F.array_join("pieces", "").alias("text"),
            F.size(F.array_remove(F.col("turns.new"), True)).alias("n_repeated"),
            F.aggregate(
                F.col("turns.tokens"), F.lit(0).cast("long"), lambda acc, x: acc + x
            ).alias("n_tokens"),
            F.array_compact(F.transform("turns", get_loss_span)).alias("loss_spans"),
        )
        .withColumn("over_budget", F.col("n_tokens") > budget)
    )
