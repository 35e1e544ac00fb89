"""Small test corpora. All texts are synthetic."""

import random
import re
import string

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.comparison import assert_rows

# Names the operators use for internal or output columns.
CLASHING_NAMES = """
block key row origin words shingle position score toxic kept count node digest shard slot ids secrets leaks stretch
n_words set_aside start end window tokens system place vector task _slice _salt
""".split()
_EDGE_CASE_CHARACTERS = (
    "ÀÉ ß İ \N{KELVIN SIGN} \N{NO-BREAK SPACE} \N{EM SPACE} \x1c \x00 😀 ▁ 日本語"
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "Two  THINGS",
    _EDGE_CASE_CHARACTERS,
    "x" * 70_000,
]
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


class TextGenerator(random.Random):
    """Seeded generator of reproducible pseudo-words."""

    def word(self) -> str:
        return "".join(
            self.choice("bdfgklmnprstv") + self.choice("aeiou")
            for _ in range(self.randint(1, 3))
        )

    def words(self, count: int) -> list[str]:
        return [self.word() for _ in range(count)]

    def text(self, n_words: int) -> str:
        return " ".join(self.words(n_words))

    def edited(self, text: str, n_edits: int) -> str:
        """Return the text after ``n_edits`` random word substitutions or deletions."""
        words = text.split()
        for _ in range(n_edits):
            index = self.randrange(len(words))
            words[index : index + 1] = self.words(self.randint(0, 1))
        return " ".join(words)


def tokenize(text: str | None, lower_case: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(_ASCII_LOWERCASE_TABLE if lower_case else {}),
    )


def make_df(
    spark: SparkSession, rows: list[tuple], schema: str, partitions: int = 3
) -> DataFrame:
    """Create a DataFrame with extra columns to check that operators handle column name collisions."""
    df = spark.createDataFrame(rows, schema).repartition(partitions)
    return df.withColumns(
        {name: F.lit("extra") for name in CLASHING_NAMES if name not in df.columns}
    )


def documents(
    spark: SparkSession, rows: list[tuple[int | None, str | None]], partitions: int = 3
) -> DataFrame:
    return make_df(spark, rows, "doc_id long, text string", partitions)


def edge_case_rows(generator: TextGenerator) -> list[tuple[int | None, str | None]]:
    """Return rows covering edge-case texts, a very long text, a duplicate row, an id with two texts, and null ids."""
    dup_text = generator.text(60)
    rows = list(enumerate([*EDGE_CASE_TEXTS, generator.text(30_000)], start=9_000))
    return [
        *rows,
        (9_100, dup_text),
        (9_100, dup_text),
        (9_100, generator.text(40)),
        (None, generator.text(40)),
        (None, None),
    ]


def assert_matches_sql(df: DataFrame, data_dir: str, table_name: str, sql: str) -> None:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
        )
        expected = connection.sql(sql)
        assert df.columns == list(expected.columns)
        assert_rows(df, expected.fetchall())
