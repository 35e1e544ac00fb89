"""The toxic texts and credentials in these tests are synthetic."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter

import corpus_pipeline
from cinetally.llm import queries
from cinetally.llm.sentence_pieces import Vocabulary, decode
from tests.comparison import assert_rows
from tests.llm.corpora import documents, make_df, edge_case_rows
from tests.test_workspace import drop_persisted_rdd_blocks


def write_folder(spark, data_dir, rows, labels, items):
    docs = documents(spark, rows).withColumn("n_chars", F.length("text").cast("long"))
    docs.write.parquet(f"{data_dir}/documents.parquet")
    make_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    make_df(spark, items, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


@pytest.fixture
def losing_executors(spark, monkeypatch):
    """Return a callable that enables simulated executor loss, dropping shuffle files and cached blocks after each write."""

    def write_and_drop_blocks(writer, *args, write=DataFrameWriter.parquet):
        write(writer, *args)
        drop_persisted_rdd_blocks(spark)

    return lambda: monkeypatch.setattr(
        DataFrameWriter, "parquet", write_and_drop_blocks
    )


def test_pipeline_applies_every_stage_and_preserves_schema(
    spark, prose, tmp_path, monkeypatch, losing_executors
):
    item = prose.text(25)
    clean = [(doc_id, prose.text(90)) for doc_id in range(150)]
    toxic = [
        (doc_id, f"{prose.text(40)} idiot {prose.text(40)}")
        for doc_id in range(150, 190)
    ]
    labels = [(doc_id, int(doc_id >= 150)) for doc_id in range(190)]
    edge_cases = edge_case_rows(prose)
    injected = [
        (200, f"{prose.text(30)} 1d10t"),
        (201, clean[3][1].upper()),
        (202, f"{clean[4][1]} more words"),
    ]
    injected += [
        (203, f"{prose.text(50)} {item} {prose.text(50)}"),
        (204, "use password=made-up-value here"),
    ]
    data_dir = write_folder(
        spark, tmp_path, clean + toxic + edge_cases + injected, labels, [(1, item)]
    )
    stage_inputs = []

    def spy_on(stage):
        def wrapper(spark, docs, sf_dir):
            stage_inputs.append((docs.dtypes, docs.count()))
            return stage(spark, docs, sf_dir)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    losing_executors()
    result_df = decode(corpus_pipeline.run(spark, data_dir), Vocabulary.load())
    expected = [(doc_id, text or "") for doc_id, text in {*clean, *edge_cases}] + [
        (204, "use password=[SECRET] here")
    ]
    assert_rows(result_df, expected)
    assert all(dtypes == stage_inputs[0][0] for dtypes, _ in stage_inputs)
    assert [stage_inputs[0][1] - count for _, count in stage_inputs] == [
        0,
        41,
        44,
        45,
        45,
    ]


def test_n_chars_is_recomputed_only_for_redacted_rows(spark):
    rows = [(1, "token=made-up-value", 19), (2, "plain", 77), (3, None, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    assert_rows(
        corpus_pipeline.redact_secrets(spark, docs, ""),
        [(1, "token=[SECRET]", 14), *rows[1:]],
    )


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_folder(spark, tmp_path, [], [], [])
    ).isEmpty()


@pytest.mark.parametrize(
    "query",
    [queries.language_model_scores, queries.passage_removals, queries.nearest_vectors],
)
def test_queries_tolerate_executor_loss(spark, tiny_data, losing_executors, query):
    expected = query(spark, tiny_data).collect()
    losing_executors()
    assert_rows(query(spark, tiny_data), expected)
