"""Incrementally maintain the clean catalog and its franchise totals as raw records arrive."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cinetally.analysis.franchises import FRANCHISE_COLUMN, filter_franchise_movies
from cinetally.catalog.store import FIRST_LOAD, CatalogStore
from cinetally.streaming.job import StreamingJob, batch_label
from cinetally.workspace import cached

# Sum as decimals so that retracting a movie leaves no floating-point error.
_SUM_COLUMN_TYPES = {
    "budget_musd": "decimal(28,6)",
    "revenue_musd": "decimal(28,6)",
    "vote_average": "decimal(28,15)",
}


def _merge_batch(store: CatalogStore, cleaned: DataFrame, number: int) -> None:
    with cached(cleaned) as batch:
        store.merge_cleaned(batch, batch_label(number))


class LiveCatalog(StreamingJob):
    """Merges each batch into a ``CatalogStore``: a record can insert, update or delete a movie."""

    reads = "raw_movies"

    def __init__(self, spark: SparkSession, out_dir: str) -> None:
        super().__init__(spark, out_dir)
        self.store = CatalogStore(spark, f"{out_dir}/catalog")

    def result(self) -> DataFrame:
        return self.store.catalog()

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return self.store.clean(stream).writeStream.foreachBatch(
            partial(_merge_batch, self.store)
        )


class FranchiseTotals(StreamingJob):
    """Bootstraps totals from the raw table ``past``, then applies updates that correct, reassign or remove movies.

    When a record is superseded, its values are retracted and the new ones added. Only franchises affected
    by a batch are written, and a franchise with no remaining movies is deleted.
    """

    reads = "movie_updates"

    def __init__(self, spark: SparkSession, out_dir: str, past: DataFrame) -> None:
        super().__init__(spark, out_dir)
        self.past = past
        columns = [FRANCHISE_COLUMN, *_SUM_COLUMN_TYPES]
        self.movies = CatalogStore(spark, f"{out_dir}/movies", columns, tracked=columns)
        self.totals = self._table("franchises", FRANCHISE_COLUMN)

    def result(self) -> DataFrame:
        def sum_or_null(name: str) -> Column:
            return F.when(
                F.col(f"{name}_known") > 0, F.col(f"{name}_sum").cast("double")
            )

        return self.totals.read().select(
            FRANCHISE_COLUMN,
            "movie_count",
            sum_or_null("budget_musd").alias("total_budget"),
            sum_or_null("revenue_musd").alias("total_revenue"),
            F.try_divide(sum_or_null("vote_average"), "vote_average_known").alias(
                "avg_rating"
            ),
        )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        self.movies.load(self.past)
        self._add_to_totals(FIRST_LOAD)
        return self.movies.clean(stream).writeStream.foreachBatch(self._apply)

    def _apply(self, cleaned: DataFrame, number: int) -> None:
        # Each step commits under the batch label, so a restart reruns only the uncommitted step.
        _merge_batch(self.movies, cleaned, number)
        self._add_to_totals(batch_label(number))

    def _add_to_totals(self, label: str) -> None:
        sign = F.col("sign")
        deltas = {"movie_count": sign}
        for name, decimal_type in _SUM_COLUMN_TYPES.items():
            deltas[f"{name}_sum"] = (sign * F.col(name)).cast(decimal_type)
            deltas[f"{name}_known"] = F.when(F.col(name).isNotNull(), sign)
        changes = (
            filter_franchise_movies(self.movies.change_feed(label))
            .withColumns(deltas)
            .select(FRANCHISE_COLUMN, *deltas)
        )
        if label != FIRST_LOAD:
            changes = changes.unionByName(
                self.totals.lookup(changes.select(FRANCHISE_COLUMN).distinct())
            )
        totals = changes.groupBy(FRANCHISE_COLUMN).agg(
            *[F.sum(name).alias(name) for name in deltas]
        )
        self.totals.upsert(totals, label, delete_where=F.col("movie_count") == 0)
