"""A merge-on-read Parquet table with one row per key and atomic commits.

Each commit writes only the changed rows to a new directory, then creates a marker. Readers follow the
markers, so an interrupted write leaves the last committed version readable. Deltas are periodically
compacted into one, or into a new full snapshot once they reach a significant fraction of the table.

Large commits are bucketed and sorted by key. Small lookups use bucket pruning, while large ones shuffle
the lookup keys to match the buckets, so a merge's scan and shuffle costs scale with the batch rather than
the table. Files are never deleted, and a single writer is assumed.
"""

import math
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from cinetally.operators.joins import fits_broadcast
from cinetally.operators.topk import best_per_key
from cinetally.sources import files
from cinetally.sources.bucketed import MAX_BUCKETS, read_bucketed, write_bucketed
from cinetally.sources.commit_log import ALL_CHANGES, CHANGES, FULL, Commit, CommitLog
from cinetally.workspace import cached

# Each bucket is sorted and written by a single task, and read by a single task.
ROWS_PER_BUCKET = 500_000
BYTES_PER_BUCKET = 64 << 20
# Total and per-bucket limits on keys pushed down as a scan filter. With more keys, few buckets would be pruned.
MAX_KEYS_IN_FILTER = 20_000
MAX_FILTER_KEYS_PER_BUCKET = 4

_VERSION, _DELETED = "_version", "_deleted"
_CHANGED_SHARE_TO_REWRITE = 0.25


class NoCommitError(LookupError):
    """Raised when the table has no completed commits."""


@dataclass(frozen=True)
class KeyedTable:
    """A table stored at ``path``. Its ``keys`` must be non-null, and its first commit defines the schema."""

    spark: SparkSession
    path: str
    keys: Sequence[str]
    fold_after: int = 32

    def commits(self) -> list[Commit]:
        """Return all completed commits, oldest first."""
        latest = self._log.latest()
        return self._log.between(0, latest.version) if latest else []

    def has(self, label: str) -> bool:
        """Return whether a commit with this label exists."""
        return self._log.labelled(label) is not None

    def read(self, as_of: str | None = None) -> DataFrame:
        """Read the table at its latest version, or at the commit labelled ``as_of``."""
        base, *deltas = self._live_commits(as_of)
        df = self._read([base])
        if deltas:
            changed_df = self._read(deltas)
            unchanged_df = df.join(
                _build_side(changed_df.select(*self.keys)), list(self.keys), "left_anti"
            )
            df = self._newest(changed_df).unionByName(unchanged_df)
        return _drop_tombstones(df)

    def read_commit(self, label: str) -> DataFrame:
        """Return the rows inserted or updated by a single commit."""
        return _drop_tombstones(self._read([self._labelled(label)]))

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows matching ``keys_df``, whose columns must be some or all of the key columns."""
        commits, keys_df = self._live_commits(), keys_df.distinct()
        scans = self._scans(commits)
        if (num_buckets := max(commit.buckets for commit in commits)) > 1:
            filter_col = keys_df.columns[0]
            max_keys = min(MAX_KEYS_IN_FILTER, MAX_FILTER_KEYS_PER_BUCKET * num_buckets)
            values = [
                value for (value,) in keys_df.select(filter_col).take(max_keys + 1)
            ]
            if len(values) <= max_keys:
                key_filter = F.col(filter_col).isin(values)
                scans = [scan.where(key_filter) for scan in scans]
        build_df = _build_side(keys_df)
        matches = reduce(
            DataFrame.union,
            [scan.join(build_df, keys_df.columns, "left_semi") for scan in scans],
        )
        return _drop_tombstones(self._newest(matches.select(*self._schema.names)))

    def upsert(
        self, df: DataFrame, label: str, delete_where: Column | None = None
    ) -> None:
        """Upsert ``df`` by key. This is a no-op if ``label`` is already committed.

        Rows matching ``delete_where`` delete their keys instead.
        """
        if self.has(label):
            return
        is_deleted = F.lit(False) if delete_where is None else delete_where
        active_commits = self._log.live_at(
            self._commit(df.withColumn(_DELETED, is_deleted), CHANGES, label)
        )
        if len(active_commits) > self.fold_after:
            self._fold(active_commits)

    def upsert_greater(
        self,
        df: DataFrame,
        order_cols: Sequence[str],
        tracked_cols: Sequence[str],
        label: str,
        or_equal: bool = False,
    ) -> None:
        """Upsert ``df``, keeping the row with the greatest ``order_cols`` for each key. Nulls sort lowest.

        Ties keep the existing row unless ``or_equal`` is set.
        Each written row gets a ``replaced`` struct with the ``tracked_cols`` of the row it overwrote.
        """
        if self.has(label):
            return
        candidates = best_per_key(df, self.keys, [F.desc(name) for name in order_cols])
        if self._log.latest() is None:
            self.upsert(
                candidates.withColumn(
                    "replaced", F.when(F.lit(False), F.struct(*tracked_cols))
                ),
                label,
            )
            return
        existing_df = self.lookup(df.select(*self.keys)).select(
            *self.keys,
            F.struct(*order_cols).alias("_to_beat"),
            F.struct(*tracked_cols).alias("replaced"),
        )
        # Both sides are already partitioned and sorted by key, so this join needs no shuffle.
        joined_df = candidates.join(existing_df.hint("merge"), list(self.keys), "left")
        new = F.struct(*order_cols)
        old = F.col("_to_beat")
        should_upsert = old.isNull() | (new >= old if or_equal else new > old)
        self.upsert(joined_df.where(should_upsert).drop("_to_beat"), label)

    def _fold(self, active_commits: Sequence[Commit]) -> None:
        base, *deltas = active_commits
        changed_df = self._read(deltas)
        label = f"folded-{active_commits[-1].version}"
        if changed_df.count() < _CHANGED_SHARE_TO_REWRITE * self._read([base]).count():
            self._commit(self._newest(changed_df), ALL_CHANGES, label)
        else:
            self._commit(self.read().withColumn(_DELETED, F.lit(False)), FULL, label)

    def _commit(self, df: DataFrame, kind: str, label: str) -> Commit:
        """Write ``df`` as a new commit. The first commit is always a full snapshot, regardless of ``kind``."""
        latest = self._log.latest()
        version, kind = (latest.version + 1, kind) if latest else (0, FULL)
        with cached(df.withColumn(_VERSION, F.lit(version))) as versioned_df:
            num_buckets = _estimate_bucket_count(versioned_df)
            commit = Commit(
                version,
                version if kind == FULL else latest.base,
                num_buckets,
                kind,
                uuid.uuid4().hex,
                label,
            )
            if num_buckets > 1:
                write_bucketed(
                    versioned_df, self._folder(commit), self.keys, num_buckets
                )
            else:
                versioned_df.write.parquet(self._folder(commit))
        self._log.append(commit)
        return commit

    @property
    def _log(self) -> CommitLog:
        return CommitLog(self.spark, self.path)

    def _labelled(self, label: str) -> Commit:
        if (commit := self._log.labelled(label)) is None:
            raise LookupError(f"{self.path} has no commit labelled {label}")
        return commit

    def _live_commits(self, as_of: str | None = None) -> list[Commit]:
        if (latest := self._log.latest()) is None:
            raise NoCommitError(f"nothing is stored at {self.path} yet")
        return self._log.live_at(latest if as_of is None else self._labelled(as_of))

    def _folder(self, commit: Commit) -> str:
        return f"{self._data_folder}/{commit.name}"

    @cached_property
    def _data_folder(self) -> str:
        return files.qualify_path(self.spark, f"{self.path}/data")

    @cached_property
    def _schema(self) -> StructType:
        return self.spark.read.parquet(self._folder(self._live_commits()[0])).schema

    def _scans(self, commits: Sequence[Commit]) -> list[DataFrame]:
        """Return one bucket-aware scan per bucketed commit, plus a single scan for all unbucketed commits."""
        bucketed = [commit for commit in commits if commit.buckets > 1]
        scans = [
            read_bucketed(
                self.spark, self._folder(c), self._schema, self.keys, c.buckets
            )
            for c in bucketed
        ]
        if unbucketed_paths := [
            self._folder(commit) for commit in commits if commit not in bucketed
        ]:
            scans.append(
                self.spark.read.schema(self._schema).parquet(*unbucketed_paths)
            )
        return scans

    def _read(self, commits: Sequence[Commit]) -> DataFrame:
        return reduce(DataFrame.union, self._scans(commits))

    def _newest(self, df: DataFrame) -> DataFrame:
        return best_per_key(df, self.keys, [F.desc(_VERSION)])


def _estimate_bucket_count(df: DataFrame) -> int:
    """Estimate the bucket count from the per-bucket row and byte limits. Non-numeric values are sized as strings."""
    widths = [
        (
            F.lit(8)
            if isinstance(field.dataType, NumericType)
            else F.octet_length(df[field.name].cast("string"))
        )
        for field in df.schema
    ]
    num_rows, num_bytes = df.agg(
        F.count("*"), F.sum(sum(F.zeroifnull(width).cast("long") for width in widths))
    ).first()
    return min(
        MAX_BUCKETS,
        math.ceil(max(num_rows / ROWS_PER_BUCKET, (num_bytes or 0) / BYTES_PER_BUCKET)),
    )


def _build_side(keys_df: DataFrame) -> DataFrame:
    """Add a broadcast or sort-merge hint to ``keys_df`` so a semi or anti join avoids shuffling the stored rows."""
    return F.broadcast(keys_df) if fits_broadcast(keys_df) else keys_df.hint("merge")


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.where(~F.col(_DELETED)).drop(_VERSION, _DELETED)
