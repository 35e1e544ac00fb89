"""Persistent storage for the cleaned catalog, with incremental upserts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetally.catalog.cleaning import CLEAN_COLUMNS, flatten_records
from cinetally.operators.columns import existing_columns
from cinetally.sources.keyed_table import KeyedTable

FIRST_LOAD = "first-load"
INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"
UNCHANGED = "unchanged"
ABSENT = "absent"

# Break vote count ties by preferring updates over the initial load, then the later record.
_PRECEDENCE_COLUMNS = ("vote_count", "is_update", "record_id")


class CatalogStore:
    """Stores the cleaned, highest-precedence record for each movie with its ``listed`` flag.

    Unlisted records are retained as tombstones so that late-arriving records with lower precedence
    cannot restore the movie. The precedence rule makes merges order-independent and idempotent. ``columns``
    limits the store to the cleaned columns a job needs; ``tracked`` selects the columns for ``change_feed``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Sequence[str] = CLEAN_COLUMNS,
        tracked: Sequence[str] = (),
    ) -> None:
        self.table = KeyedTable(spark, path, ["id"])
        self.columns = columns
        self.tracked = tracked

    def load(self, raw: DataFrame) -> None:
        """Run the initial load from a raw snapshot, unless it is already committed."""
        self.merge_cleaned(self.clean(raw, is_update=False), FIRST_LOAD)

    def is_loaded(self) -> bool:
        return self.table.has(FIRST_LOAD)

    def merge(self, records: DataFrame, label: str) -> None:
        """Apply raw ``records`` as inserts, updates and deletes, once per ``label``."""
        self.merge_cleaned(self.clean(records), label)

    def clean(self, records: DataFrame, is_update: bool = True) -> DataFrame:
        """Clean raw records for ``merge_cleaned``. On a stream, this prunes unused fields from the read."""
        flattened = flatten_records(
            records, {"is_update": F.lit(is_update), "record_id": F.col("record_id")}
        )
        return flattened.select(
            *existing_columns(
                flattened, ["id", *self.columns, *_PRECEDENCE_COLUMNS, "listed"]
            )
        )

    def merge_cleaned(self, cleaned: DataFrame, label: str) -> None:
        """Upsert records returned by ``clean``, once per ``label``."""
        self.table.upsert_greater(
            cleaned, _PRECEDENCE_COLUMNS, ["listed", *self.tracked], label
        )

    def merge_fresh(self, records: DataFrame, label: str) -> None:
        """Merge newly fetched records, one per id, replacing each stored record unless it has more votes."""
        cleaned = self.clean(records.withColumn("record_id", F.lit(None).cast("long")))
        self.table.upsert_greater(
            cleaned, ["vote_count"], ["listed", *self.tracked], label, or_equal=True
        )

    def merge_deliveries(self, updates: DataFrame) -> None:
        """Merge batches in ascending ``batch_no`` order, skipping those already committed.

        A batch is identified by its number and a digest of its record ids, so it is merged again if it gains records.
        """
        records = updates.select("batch_no", "record_id").distinct()
        batch_digests = records.groupBy("batch_no").agg(
            F.hex(F.bit_xor(F.xxhash64("record_id")))
        )
        for batch_no, digest in batch_digests.orderBy("batch_no").toLocalIterator():
            self.merge(
                updates.where(F.col("batch_no") == batch_no),
                f"delivery-{batch_no}-{digest}",
            )

    def catalog(self, as_of: str | None = None) -> DataFrame:
        """Return the current catalog, or its snapshot right after the merge labelled ``as_of``."""
        snapshot = self.table.read(as_of)
        return snapshot.where("listed").select(
            *existing_columns(snapshot, self.columns)
        )

    def net_changes(self, since: str = FIRST_LOAD) -> DataFrame:
        """Return the net ``change`` for each movie listed in the ``since`` snapshot or the current one.

        ``record_id`` identifies the current record. The cleaned columns are null for deleted movies.
        """
        current = self.table.read()
        baseline = (
            self.table.read(since)
            .where("listed")
            .select("id", F.struct(*_PRECEDENCE_COLUMNS).alias("listed_winner"))
        )
        was_listed = F.col("listed_winner").isNotNull()
        change = _classify_change(
            was_listed,
            replaced=F.struct(*_PRECEDENCE_COLUMNS) != F.col("listed_winner"),
        )
        joined = current.join(baseline.hint("merge"), "id", "left").where(
            F.col("listed") | was_listed
        )
        return joined.select(
            "id", change, "record_id", *self._values_if_listed(current)
        )

    def changes_to(self, ids: DataFrame, label: str) -> DataFrame:
        """Return the change type for each ``id`` in merge ``label``, with its cleaned columns if currently listed.

        Only the given ids are looked up, regardless of table size.
        """
        current = self.table.lookup(ids)
        upserted = self.table.read_commit(label).select(
            "id", F.col("replaced.listed").eqNullSafe(True).alias("was_listed")
        )
        change = _classify_change(
            F.coalesce("was_listed", "listed", F.lit(False)),
            replaced=F.isnotnull("was_listed"),
        )
        joined = ids.join(current.hint("merge"), "id", "left").join(
            upserted.hint("merge"), "id", "left"
        )
        return joined.select("id", change, *self._values_if_listed(current))

    def _values_if_listed(self, snapshot: DataFrame) -> list[Column]:
        value_columns = [
            name for name in existing_columns(snapshot, self.columns) if name != "id"
        ]
        return [
            F.when(F.col("listed"), F.col(name)).alias(name) for name in value_columns
        ]

    def change_feed(self, label: str) -> DataFrame:
        """Return the ``tracked`` values that a merge added (``sign`` 1) and retracted (``sign`` -1)."""
        added = F.struct("listed", *self.tracked, F.lit(1).alias("sign"))
        retracted = F.col("replaced").withField("sign", F.lit(-1))
        changes = self.table.read_commit(label).select(
            "id", F.inline(F.array(added, retracted))
        )
        return changes.where("listed").drop("listed")


def _classify_change(was_listed: Column, replaced: Column) -> Column:
    change_if_listed = (
        F.when(~was_listed, INSERTED).when(replaced, UPDATED).otherwise(UNCHANGED)
    )
    return (
        F.when(F.col("listed"), change_if_listed)
        .when(was_listed, DELETED)
        .otherwise(ABSENT)
        .alias("change")
    )
