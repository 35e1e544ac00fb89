"""Tests for JSON parsing and ingestion. All payloads are synthetic, and many are intentionally malformed."""

import json
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, NumericType, StringType, StructType

from cinetally.functions.json_values import is_complete_object, load_object
from cinetally.schema import MOVIE_RECORD
from cinetally.sources import documents, schema_profile
from cinetally.sources.tables import read_table
from tests.builders import edge_case_record, table
from tests.comparison import assert_rows

OBJECTS = [
    '{"id":1}',
    ' {\t"a" : [1, {"b": null}] }\r\n',
    '{"id":1,"id":2}',
    '{"t":"\\u00e9\\n]}"}',
    '{"id":"x"}',
]
EMPTY_OBJECTS = ["{}", " { } "]
NOT_OBJECTS = [
    *[
        None,
        "",
        " ",
        "null",
        "7",
        '"text"',
        '""',
        "[]",
        '[{"id":1}]',
        "<html>{}</html>",
    ],
    *[
        '{"id":1',
        '{"id":1,"title":"cu',
        '{"id":1,"genres":[{"id":2}',
        '{"id":"x","genres":[{"id":2}]',
    ],
    *[
        '{"id":1}}',
        '{"id":1}]',
        '{"id":1} x',
        '{"id":1}{"id":2}',
        '{"id":1},{"id":2}',
        '{"id":1}],"crew":[{"id":2}',
    ],
    *[
        "{'id':1}",
        "{id:1}",
        '{"id":1,}',
        '{"id":01}',
        '{"a":NaN}',
        '{"a":"\\q"}',
        '{"a":"line\nbreak"}',
    ],
    *[
        '{"id":12,"title":"t"},{"end_of_document_mark":true}] <html>',
        '{"id":1},{"end_of_document_mark":"x"}]} <p>',
    ],
]


def payloads_df(spark, payloads):
    return table(spark, list(enumerate(payloads)), "n int, payload string")


def read_field(spark, field, json_values):
    df = documents.parse_records(
        payloads_df(
            spark, [f'{{"{field}":{value},"title":"kept"}}' for value in json_values]
        )
    )
    rows = df.orderBy("n").collect()
    assert [row.title for row in rows] == ["kept"] * len(json_values)
    return [row.asDict(recursive=True)[field] for row in rows]


def test_spark_and_python_json_object_validation_agree(spark):
    payloads = OBJECTS + EMPTY_OBJECTS + NOT_OBJECTS
    expected = [(text, text not in NOT_OBJECTS) for text in payloads]
    assert_rows(
        payloads_df(spark, payloads).select(
            "payload", is_complete_object(F.col("payload"))
        ),
        expected,
    )
    assert [(text, load_object(text) is not None) for text in payloads] == expected


def test_ingest_routes_each_document_to_snapshot_or_quarantine(
    spark, tmp_path, either_ansi_mode
):
    payloads = OBJECTS + OBJECTS + EMPTY_OBJECTS + NOT_OBJECTS
    snapshot_df, quarantine_df = documents.ingest_documents(
        payloads_df(spark, payloads), str(tmp_path)
    )
    assert_rows(snapshot_df.select("n", "id"), enumerate([1, None, 2, None, None] * 2))
    assert_rows(
        quarantine_df.select("payload"),
        [(text,) for text in EMPTY_OBJECTS + NOT_OBJECTS],
    )


def test_integer_coercion(spark, either_ansi_mode):
    expected = {
        **dict.fromkeys(["1200", '"1200"', "1200.0", '"1200.00"', "1.2e3"], 1200),
        '"-5"': -5,
        '"9007199254740993"': 2**53 + 1,
        **dict.fromkeys(
            [
                '"1,200"',
                '"unknown"',
                '""',
                '"1e3"',
                "12.5",
                "true",
                "[1]",
                '{"a":1}',
                "null",
                "9" * 25,
            ]
        ),
    }
    assert read_field(spark, "budget", expected) == list(expected.values())


def test_double_coercion(spark, either_ansi_mode):
    expected = {
        "7.25": 7.25,
        '"7.25"': 7.25,
        "7": 7.0,
        "1e-2": 0.01,
        '"NaN"': None,
        '"Infinity"': None,
        '"7d"': None,
    }
    assert read_field(spark, "popularity", expected) == list(expected.values())


def test_nested_type_mismatch_preserves_sibling_values(spark):
    expected = {
        '"Drama"': None,
        '{"id":1,"name":"Drama"}': None,
        "[]": [],
        '[5,{"id":"2","name":"War"}]': [None, {"id": 2, "name": "War"}],
        '[{"id":"x","name":"Noir"},{"id":3}]': [
            {"id": None, "name": "Noir"},
            {"id": 3, "name": None},
        ],
    }
    assert read_field(spark, "genres", expected) == list(expected.values())
    assert read_field(spark, "credits", ['{"cast":7,"crew":[]}', "[]"]) == [
        {"cast": None, "crew": []},
        None,
    ]


def corrupt_value(rng, value, data_type):
    """Randomly corrupt numbers, arrays and structs in ``value`` and return (raw value, expected parsed value)."""
    if value is None or isinstance(data_type, StringType):
        return value, value
    if rng.random() < 0.04:
        cases = [
            ("", None),
            ("text", None),
            (True, None),
            ({"a": [{}]} if isinstance(value, list) else [[{}]], None),
        ]
        if isinstance(data_type, NumericType):
            return rng.choice(
                [
                    *cases,
                    (str(value), value),
                    (0.5, 0.5 if isinstance(data_type, DoubleType) else None),
                ]
            )
        return rng.choice([*cases, (3, None)])
    if isinstance(value, list):
        pairs = [
            corrupt_value(rng, element, data_type.elementType) for element in value
        ]
        return [raw for raw, _ in pairs], [parsed for _, parsed in pairs]
    if isinstance(data_type, StructType):
        pairs = {
            field.name: corrupt_value(rng, value.get(field.name), field.dataType)
            for field in data_type
        }
        return {name: pairs[name][0] for name in rng.sample(list(value), len(value))}, [
            p[1] for p in pairs.values()
        ]
    return value, value


def test_random_type_mismatches_null_only_affected_values(spark, either_ansi_mode):
    rng = random.Random(1)
    cases = [
        corrupt_value(rng, edge_case_record(rng, n), MOVIE_RECORD) for n in range(1_500)
    ]
    records_df = documents.parse_records(
        payloads_df(spark, [json.dumps(raw) for raw, _ in cases])
    )
    assert_rows(
        records_df.orderBy("n"),
        [(n, *parsed) for n, (_, parsed) in enumerate(cases) if parsed],
        ordered=True,
    )


def test_fuzzed_payloads_are_accepted_iff_still_valid_json(spark):
    rng, fuzzed = random.Random(2), []
    for n in range(4_000):
        text = json.dumps(edge_case_record(rng, n))
        pos = rng.randrange(len(text) + 1)
        fuzzed.append(
            text[:pos]
            + rng.choice(["", *'{}[]",:\\ 0-.e\t'])
            + text[pos + rng.choice([0, 1, 9, 9_999]) :]
        )
    assert_rows(
        documents.parse_records(payloads_df(spark, fuzzed)).select("n"),
        [(n,) for n, text in enumerate(fuzzed) if load_object(text)],
    )


@pytest.mark.parametrize(
    "first_field", ["", '"adult":[],'], ids=["fitting", "repaired"]
)
def test_json_round_trip_preserves_records(spark, odd_data, first_field):
    records_df = read_table(spark, odd_data, "raw_movies").select(*MOVIE_RECORD.names)
    json_col = F.concat(
        F.lit("{" + first_field), F.substr(F.to_json(F.struct("*")), F.lit(2))
    )
    assert_rows(
        documents.parse_records(records_df.select(json_col.alias("payload"))),
        records_df,
    )


def test_json_lines_ingest_overwrites_snapshot_and_preserves_schema(spark, tmp_path):
    out = f"{tmp_path}/out"
    documents.ingest_documents(payloads_df(spark, ['{"id":1}', "junk"]), out)
    (tmp_path / "in.jsonl").write_text(
        '{"id":2,"genres":[],"belongs_to_collection":null}\n{"id":3}\n'
    )
    snapshot_df, quarantine_df = documents.ingest_documents(
        documents.read_json_lines(spark, f"{tmp_path}/in.jsonl"), out
    )
    assert_rows(snapshot_df.select("id"), [(2,), (3,)])
    assert snapshot_df.drop("source_file").schema == MOVIE_RECORD
    assert quarantine_df.isEmpty()


def test_profile_counts_each_document_once_per_path_and_type(spark):
    payloads = [
        '{"a":1,"b":[{"c":1},{"c":2},null]}',
        '{"\\u0061":1.0,"b":[{"c":"x"}],"d":null}',
        '{"\\ud800":true}',
    ]
    assert_rows(
        schema_profile.profile_schema(payloads_df(spark, [*payloads, "[1]"])),
        [
            ("a", "integer", 1, "double"),
            ("a", "double", 1, "double"),
            ("b", "array", 2, "array"),
            ("b[]", "object", 2, "object"),
            ("b[]", "null", 1, "object"),
            ("b[].c", "integer", 1, "string"),
            ("b[].c", "string", 1, "string"),
            ("d", "null", 1, "string"),
            ("?", "boolean", 1, "boolean"),
        ],
    )


def test_profile_classifies_only_integer_literals_as_integers(spark):
    literal_types = {
        **dict.fromkeys(["1", "-0", "11", "9" * 25, "9" * 60], "integer"),
        **dict.fromkeys(
            ["1.0", "1e3", "1E+3", "-1.5e-3", "11.0", "9" * 25 + ".0"], "double"
        ),
        **dict.fromkeys(
            ['"11"', '"1.0"', '"null"', '"{\\"a\\": [1"', '"x\\\\"'], "string"
        ),
    }
    text = (
        "{"
        + ", ".join(
            f'"key {n}: -1.5" : {value}' for n, value in enumerate(literal_types)
        )
        + "}"
    )
    df = schema_profile.profile_schema(payloads_df(spark, [text]))
    assert_rows(
        df.select("path", "json_type"),
        [(f"key {n}: -1.5", t) for n, t in enumerate(literal_types.values())],
    )


def test_profile_handles_deep_nesting_and_large_payloads_without_python_udfs(spark):
    payloads = [
        '{"a":[' * 150 + "1" + "]}" * 150,
        json.dumps({"b": '\\"é\n' * 100_000, "c": list(range(50_000))}),
    ]
    profile_df = schema_profile.profile_schema(payloads_df(spark, payloads))
    leaves_df = profile_df.where("json_type NOT IN ('object', 'array')").select(
        "path", "json_type"
    )
    assert_rows(
        leaves_df,
        [(".".join(["a[]"] * 150), "integer"), ("b", "string"), ("c[]", "integer")],
    )
    assert "Arrow" not in profile_df._jdf.queryExecution().executedPlan().toString()


def test_inferred_schema_preserves_keys_with_dots_and_brackets(spark, tmp_path):
    record = {"a": {"b": 1, "c[]": [True]}, "a.b": "dotted"}
    input_df = payloads_df(spark, [json.dumps(record)])
    snapshot_df, _ = documents.ingest_documents(
        input_df, str(tmp_path), schema_profile.infer_schema(input_df)
    )
    assert snapshot_df.first().asDict(recursive=True) == {"n": 0, **record}


def test_inferred_schema_keeps_unknown_fields(spark):
    payloads = [
        '{"id":1,"awards":[{"year":2001,"won":true}],"notes":{}}',
        '{"id":2,"tags":[],"score":0.5}',
    ]
    input_df = payloads_df(spark, payloads)
    schema = schema_profile.infer_schema(input_df)
    fields = "awards:array<struct<won:boolean,year:bigint>>,id:bigint,notes:string,score:double,tags:array<string>"
    assert schema.simpleString() == f"struct<{fields}>"
    expected = [(0, [(True, 2001)], 1, "{}", None, None), (1, None, 2, None, 0.5, [])]
    assert_rows(documents.parse_records(input_df, schema), expected)


def test_schema_inference_rejects_too_many_distinct_paths(spark):
    text = json.dumps(dict.fromkeys(range(schema_profile.MAX_INFERRED_PATHS + 1), 0))
    with pytest.raises(ValueError, match="different paths"):
        schema_profile.infer_schema(payloads_df(spark, [text]))
