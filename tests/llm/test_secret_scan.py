"""Tests for secret detection and redaction. All credentials and card numbers are fake."""

import hashlib
import re
import string
import zlib

from cinetally.llm import queries
from cinetally.llm.secret_scan import BASE_RULES, find_secrets, redacted
from tests.comparison import assert_rows
from tests.llm.corpora import documents, edge_case_rows

# Secret kind -> (regex, capture group holding the secret, minimum length of that group).
REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58 = "".join(digit for digit in BASE62 if digit not in "0OIl")


def reference_scan(text):
    spans = [
        (kind, *match.span(), match.start(group))
        for kind, (pattern, group, min_length) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def encode_base_n(number, alphabet, length):
    return "".join(
        alphabet[number // len(alphabet) ** power % len(alphabet)]
        for power in reversed(range(length))
    )


def test_random_fragments_and_edge_cases_match_reference_scan(spark, prose):
    fragments = "password PassWD secret secretoken TOKEN api_key apiKey".split()
    fragments += "ſecret toKen = = : ' \" AKIA akia é 😀 ? x Z9 - .".split()
    fragments += [
        " ",
        "  ",
        "\n",
        "\t",
        "0123456789abcdef",
        "deadbeef",
        "ABCDEFGH",
        "f" * 31,
        "toKen=",
        "token=",
    ]
    rows = [
        (doc_id, "".join(prose.choices(fragments, k=25))) for doc_id in range(4_000)
    ] + edge_case_rows(prose)
    rows.append((-1, prose.text(50_000) + " passwd = made-up-value " + "a" * 100_000))
    expected = [(doc_id, reference_scan(text)) for doc_id, text in rows]
    assert {span[0] for _, spans in expected for span in spans} == set(
        REFERENCE_PATTERNS
    )
    assert_rows(find_secrets(documents(spark, rows), BASE_RULES), expected)


def test_checksummed_secrets_require_valid_checksum(spark):
    body = "MadeUpForThisTestOnly000000000"
    payload = bytes.fromhex("0488ade4") + bytes(74)
    key = payload + hashlib.sha256(hashlib.sha256(payload).digest()).digest()[:4]
    valid_secrets = {
        "host_token": f"ghp_{body}{encode_base_n(zlib.crc32(body.encode()), BASE62, 6)}",
        "wallet_key": encode_base_n(int.from_bytes(key, "big"), BASE58, 111),
        "card": "4111111111111111",
    }
    rows = [
        (1, f"é {secret}, {secret[:9]}2{secret[10:]}, {secret}x")
        for secret in valid_secrets.values()
    ]
    expected = [
        (1, [(kind, 2, 2 + len(secret), 2)]) for kind, secret in valid_secrets.items()
    ]
    assert_rows(
        find_secrets(documents(spark, rows + [(2, "0.4111111111111111")])),
        expected + [(2, [])],
    )


def test_redaction_preserves_key_names_and_merges_overlapping_spans(spark):
    cases = {
        f'é token = "{"ab" * 20}" and AKIA{"Z" * 16}.': 'é token = "[SECRET]" and [SECRET].',
        "password=short": "password=short",
        "": "",
        None: None,
    }
    assert_rows(
        documents(spark, [(1, text) for text in cases]).select(
            "text", redacted("text")
        ),
        cases.items(),
    )


def test_secret_spans_query_counts_and_hashes_base_rule_spans(spark, small_data):
    texts = dict(
        spark.read.parquet(f"{small_data}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    result = queries.secret_spans(spark, small_data).collect()
    assert len(result) == len(texts)
    for row in result:
        matches = reference_scan(texts[row.doc_id])
        expected_spans = [f"{kind}:{start}:{end}" for kind, start, end, _ in matches]
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in matches) for kind in REFERENCE_PATTERNS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert [
            span
            for span in row.spans.split(",")
            if span.split(":")[0] in REFERENCE_PATTERNS
        ] == expected_spans


def test_empty_input(spark):
    assert find_secrets(documents(spark, [])).isEmpty()
