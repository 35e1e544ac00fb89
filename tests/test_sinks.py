import csv
from datetime import date

import pytest
from py4j.protocol import Py4JJavaError

from cinetally.sources import sinks
from tests.builders import table
from tests.comparison import assert_rows

# Synthetic strings that a misconfigured CSV dialect would corrupt.
EDGE_CASE_STRINGS = [
    *[
        'a "quoted", text',
        '"',
        '""',
        '"start',
        "back\\slash\\",
        '\\"',
        "#hash",
        "null",
        "\\N",
        ",",
    ],
    *[
        "line\nbreak",
        "old\rbreak",
        "both\r\nbreaks",
        "\n",
        "ends\r",
        " padded ",
        "\t",
        "  ",
    ],
    *["Зима 冬 🎬", "\ufeffmark", "x" * 50_000],
]


def test_csv_round_trip_preserves_text_in_spark_and_python_readers(spark, tmp_path):
    rows = [
        (n, text, date(1500, 1, 1), 0.1 + n, text)
        for n, text in enumerate(EDGE_CASE_STRINGS)
    ]
    df = table(
        spark, rows, "id long, first string, day date, amount double, last string"
    )
    assert_rows(sinks.write_csv_preview(df, str(tmp_path)), rows, ordered=True)
    (csv_path,) = tmp_path.glob("*.csv")
    with csv_path.open(newline="", encoding="utf-8") as csv_file:
        assert [row["last"] for row in csv.DictReader(csv_file)] == EDGE_CASE_STRINGS


def test_preview_overwrites_previous_output_with_lowest_ids(spark, tmp_path):
    sinks.write_csv_preview(spark.range(500, 600), str(tmp_path))
    preview = sinks.write_csv_preview(spark.range(300).repartition(5), str(tmp_path))
    assert [row.id for row in preview.collect()] == list(range(100))
    assert len(list(tmp_path.glob("*.csv"))) == 1


def test_empty_preview_includes_header(spark, tmp_path):
    assert sinks.write_csv_preview(spark.range(0), str(tmp_path)).isEmpty()
    assert [csv_path.read_text() for csv_path in tmp_path.glob("*.csv")] == ["id\n"]


def test_flattens_all_arrays_regardless_of_column_name(spark):
    rows = [(["a", None, "a"], [1, 2], {"k": 1}), (None, [], None)]
    df = table(
        spark,
        rows,
        "`odd.name` array<string>, numbers array<int>, nested struct<k: int>",
    )
    assert_rows(sinks.flatten_lists(df), [("a, a", "1, 2", '{"k":1}'), ("", "", None)])


def test_failed_write_raises(spark, tmp_path):
    (tmp_path / "file").touch()
    with pytest.raises(Py4JJavaError):
        sinks.write_tables({"table": spark.range(1)}, f"{tmp_path}/file")
