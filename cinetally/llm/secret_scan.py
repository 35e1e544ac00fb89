"""Detect and redact credentials using a keyword prefilter, anchored regex matching and checksum validation.

Two Aho-Corasick automata each make one pass over a text. The first matches keywords such as ``password`` or
``AKIA``. The second runs on a copy with every hex digit mapped to zero, so long hex runs also match as keywords.
A rule's regex is evaluated only at offsets where one of its keywords starts. Secrets with an embedded checksum
are reported only if the checksum is valid. Documents are scanned independently, so no shuffle is needed.
"""

import hashlib
import re
import string
import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REDACTION = "[SECRET]"

# Base62 and Base58 alphabets, ordered by digit value.
_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
_BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
_HEX_TO_ZERO_TABLE = bytes.maketrans(b"0123456789abcdef", b"0" * 16)


@dataclass(frozen=True)
class Rule:
    """A detection rule that reports the leftmost non-overlapping matches of ``pattern`` that pass ``is_valid``.

    Every match must start with one of the ``keywords`` (specified in lowercase) or with ``hex_run`` lowercase
    hex digits. The secret is the named group ``secret`` if the pattern defines it, otherwise the whole match.
    Non-ASCII characters are replaced with question marks before matching.
    """

    kind: str
    pattern: re.Pattern[str]
    is_valid: Callable[[str], bool]
    keywords: Sequence[str] = ()
    hex_run: int = 0


class Finding(NamedTuple):
    """A match span in code points, end exclusive. ``secret_start`` skips any assignment prefix, e.g. ``token=``."""

    kind: str
    start: int
    end: int
    secret_start: int


def _decode_base_n(digits: str, alphabet: str) -> int:
    return sum(
        alphabet.index(digit) * len(alphabet) ** power
        for power, digit in enumerate(reversed(digits))
    )


def _passes_crc32(token: str) -> bool:
    """Check that the token ends with the Base62-encoded CRC-32 of the 30 random characters after its prefix."""
    return zlib.crc32(token[-36:-6].encode()) == _decode_base_n(token[-6:], _BASE62)


def _passes_base58check(key: str) -> bool:
    """Check that the last 4 of the 82 decoded bytes equal the first 4 bytes of the payload's double SHA-256."""
    data = _decode_base_n(key, _BASE58).to_bytes(82, "big")
    return hashlib.sha256(hashlib.sha256(data[:-4]).digest()).digest()[:4] == data[-4:]


def _passes_luhn(number: str) -> bool:
    weighted = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(number)))
    return sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0


# Secrets detected by pattern and length only.
BASE_RULES = (
    Rule(
        "assign",
        re.compile(
            r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<secret>[a-z0-9+/_.=-]+)"""
        ),
        lambda secret: len(secret) >= 8,
        keywords=("password", "passwd", "secret", "token", "apikey", "api_key"),
    ),
    Rule(
        "access",
        re.compile("AKIA[A-Z0-9]+"),
        lambda secret: len(secret) >= 16,
        keywords=("akia",),
    ),
    Rule("hex", re.compile("[0-9a-f]+"), lambda secret: len(secret) >= 32, hex_run=32),
)
# Documented formats with a checksum: GitHub and npm access tokens, extended private keys of
# wallets (BIP 32), and payment card numbers.
CHECKSUM_RULES = (
    Rule(
        "host_token",
        re.compile("(?:gh[pousr]|npm)_[0-9A-Za-z]{36}(?![0-9A-Za-z])"),
        _passes_crc32,
        keywords=("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
    ),
    Rule(
        "wallet_key",
        re.compile(f"xprv[{_BASE58}]{{107}}(?![0-9A-Za-z])"),
        _passes_base58check,
        keywords=("xprv",),
    ),
    Rule(
        "card",
        re.compile(r"(?<![0-9A-Za-z])(?<![0-9]\.)[2-6][0-9]{14,15}(?![0-9A-Za-z])"),
        _passes_luhn,
        hex_run=15,
    ),
)
RULES = BASE_RULES + CHECKSUM_RULES


class _Scanner:
    def __init__(self, rules: Sequence[Rule]):
        self.rules = rules
        self.keywords = _build_automaton([rule.keywords for rule in rules])
        self.shapes = _build_automaton(
            [["0" * rule.hex_run] if rule.hex_run else [] for rule in rules]
        )

    def _hits(self, ascii_bytes: bytes) -> Iterator[tuple[int, int]]:
        """Yield ``(start offset, rule index)`` for each keyword match and each rule that uses the keyword."""
        views = (self.keywords, ascii_bytes.lower()), (
            self.shapes,
            ascii_bytes.translate(_HEX_TO_ZERO_TABLE),
        )
        for automaton, view in views:
            for end, (length, rule_indices) in (
                automaton.iter(view.decode()) if len(automaton) else ()
            ):
                yield from ((end + 1 - length, rule_idx) for rule_idx in rule_indices)

    def scan(self, text: str) -> list[Finding]:
        # Encode one byte per code point to preserve offsets and limit lowercasing to A-Z.
        ascii_bytes = text.encode("ascii", "replace")
        ascii_text = ascii_bytes.decode()
        findings = []
        last_match_ends = [0] * len(self.rules)
        for start, rule_idx in sorted(self._hits(ascii_bytes)):
            rule = self.rules[rule_idx]
            if start >= last_match_ends[rule_idx] and (
                match := rule.pattern.match(ascii_text, start)
            ):
                last_match_ends[rule_idx] = match.end()
                secret_group = rule.pattern.groupindex.get("secret", 0)
                if rule.is_valid(match[secret_group]):
                    findings.append(
                        Finding(
                            rule.kind, start, match.end(), match.start(secret_group)
                        )
                    )
        return findings

    def redact(self, text: str, replacement: str) -> str | None:
        """Return the text with its secrets replaced, or None if no secrets are found."""
        parts, cursor = [], 0
        for start, end in sorted(
            (finding.secret_start, finding.end) for finding in self.scan(text)
        ):
            if start >= cursor:
                parts += [text[cursor:start], replacement]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]]) if parts else None


def _build_automaton(
    keywords_by_rule: Sequence[Sequence[str]],
) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for keyword in {keyword for keywords in keywords_by_rule for keyword in keywords}:
        rule_indices = [
            rule_idx
            for rule_idx, keywords in enumerate(keywords_by_rule)
            if keyword in keywords
        ]
        automaton.add_word(keyword, (len(keyword), rule_indices))
    automaton.make_automaton()
    return automaton


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return ``doc_id`` and a ``secrets`` array of ``Finding`` structs for each row of ``docs``.

    Findings are sorted by start offset, then by rule order; different kinds may overlap. Texts are scanned
    without truncation. Null or empty texts have no findings. IDs are passed through, so duplicate and null IDs
    are allowed. Other columns are ignored, and empty input returns no rows.
    """
    finding_type = pa.struct(
        [("kind", pa.string()), *((name, pa.int64()) for name in Finding._fields[1:])]
    )

    @F.arrow_udf(
        "array<struct<kind: string, start: long, end: long, secret_start: long>>"
    )
    def scan_udf(texts: pa.Array) -> pa.Array:
        scanner = _Scanner(rules)
        return pa.array(
            [scanner.scan(text.as_py() or "") for text in texts], pa.list_(finding_type)
        )

    return docs.select("doc_id", scan_udf("text").alias("secrets"))


def redacted(
    text: Column | str, rules: Sequence[Rule] = RULES, replacement: str = REDACTION
) -> Column:
    """Replace each secret in a text column with ``replacement``, merging overlapping secrets. Nulls are preserved.

    For assignments, only the value is redacted.
    """

    @F.arrow_udf("string")
    def redact_udf(texts: pa.Array) -> pa.Array:
        scanner = _Scanner(rules)
        return pa.array(
            [scanner.redact(text.as_py() or "", replacement) for text in texts],
            pa.string(),
        )

    # The UDF returns null for unchanged texts, so only the few redacted ones are serialized back to the JVM.
    return F.coalesce(redact_udf(text), text)
