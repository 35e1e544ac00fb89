"""Parse JSON documents as they arrive and append each exactly once to the raw or quarantine table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cinetally.schema import TABLES
from cinetally.sources.documents import Ingested, parse_documents, split_by_outcome
from cinetally.streaming.job import StreamingJob, deduplicate_stream


def _parse_with_fetch_date(documents: DataFrame) -> DataFrame:
    return parse_documents(documents.withColumn("fetch_date", F.to_date("fetched_at")))


class DocumentIngest(StreamingJob):
    """Appends to ``documents/outcome=accepted`` and ``documents/outcome=quarantined`` in one commit per batch."""

    reads = "movie_documents"

    def result(self) -> DataFrame:
        """Return every document with its ``outcome``: the nested record if accepted, otherwise the raw payload."""
        schema = _parse_with_fetch_date(
            self.spark.createDataFrame([], TABLES[self.reads])
        ).schema
        return self.spark.read.schema(schema).parquet(f"{self.out_dir}/documents")

    def tables(self) -> Ingested:
        """Return the raw and quarantine tables separately."""
        return split_by_outcome(self.result())

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        parsed_df = _parse_with_fetch_date(deduplicate_stream(stream, ["document_id"]))
        return (
            parsed_df.writeStream.format("parquet")
            .partitionBy("outcome")
            .option("path", f"{self.out_dir}/documents")
        )
