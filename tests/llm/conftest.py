import re

import pytest
from pyspark.sql.readwriter import DataFrameWriter

from cinetally.llm import key_exchange, word_blocks
from tests.llm.corpora import TextGenerator


@pytest.fixture
def prose():
    return TextGenerator(7)


@pytest.fixture
def tiny_blocks(monkeypatch):
    """Lower the size limits so that even a small corpus spans many blocks and shards."""
    monkeypatch.setattr(word_blocks, "BLOCK_BYTES", 3_000)
    monkeypatch.setattr(key_exchange, "KEYS_PER_SHARD", 5_000)


@pytest.fixture
def assert_native(monkeypatch):
    """Return an assertion that the plans of a result and its intermediate writes have no Python UDFs or RDD scans."""
    written_dfs = []

    def record_write(writer, *args, write=DataFrameWriter.parquet):
        written_dfs.append(writer._df)
        write(writer, *args)

    def check_plans(result_df):
        for df in (*written_dfs, result_df):
            assert not re.search(
                "Python|Pandas|Arrow|ExistingRDD",
                df._jdf.queryExecution().sparkPlan().toString(),
            )

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return check_plans
