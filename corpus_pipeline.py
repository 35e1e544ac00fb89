"""Convert raw documents to token ids for training: filter, deduplicate, decontaminate, redact and encode.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_DIR OUT_DIR

Each stage takes a session, the previous stage's output, and the data directory, which also contains the
``labels`` and ``benchmark`` tables. All but the last preserve the input columns, including extra ones. Every stage
processes texts without truncation, keeps rows with null or empty text, and returns an empty result for empty input.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetally.llm import sentence_pieces
from cinetally.llm.decontamination import drop_contaminated
from cinetally.llm.documents import with_small_arrow_batches, read_table
from cinetally.llm.near_duplicates import drop_near_duplicates
from cinetally.llm.queries import fit_toxicity
from cinetally.llm.secret_scan import redacted
from cinetally.llm.toxicity import drop_toxic
from cinetally.session import build_session, in_session
from cinetally.workspace import materialize_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on ``labels``. Duplicate rows get the same prediction."""
    return drop_toxic(
        with_small_arrow_batches(docs),
        fit_toxicity(docs, read_table(spark, sf_dir, "labels")),
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate identical rows and identical or similar texts, keeping the smallest id per group (nulls last)."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item. Matching uses only the text, not the id."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets in every text, keeping all rows and recomputing ``n_chars`` where the text changes."""
    redacted_text = redacted("text")
    updates = {"text": redacted_text}
    if "n_chars" in docs.columns:
        updates["n_chars"] = F.when(
            redacted_text != F.col("text"), F.length(redacted_text)
        ).otherwise(F.col("n_chars"))
    return with_small_arrow_batches(docs).withColumns(updates)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, SentencePiece ``ids`` (empty for null or empty text) and ``lossless`` flag."""
    return sentence_pieces.encode(
        with_small_arrow_batches(docs), sentence_pieces.Vocabulary.load()
    )


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = in_session(materialize_table(stage(spark, docs, sf_dir)), spark)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token ids for training."
    )
    parser.add_argument(
        "data_dir",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("out", help="new folder for the token ids")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.data_dir).write.parquet(args.out)


if __name__ == "__main__":
    main()
