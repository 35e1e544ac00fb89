"""Window functions for groups that are too large for one task.

Rows are range-partitioned by group keys and sort columns, giving evenly sized partitions (slices)
regardless of skew. Windows are evaluated within each slice. Only a slice's first and last groups can
span other slices, so the carry-over state is at most two rows per slice and is broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cinetally.workspace import materialize

_SLICE = "_slice"


@dataclass(frozen=True)
class WindowMeasure:
    """A window function evaluated in three phases.

    ``summarize`` computes a group's partial aggregate in one slice, given the sort key. ``carry`` derives
    each slice's carry-over value from the group's partial aggregates. ``finish`` combines that value
    (which may be null for a group contained in one slice) with a window over the slice's own rows.
    """

    summarize: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    finish: Callable[[Column, WindowSpec], Column]


def _sum_preceding(summary: Column, slices: WindowSpec) -> Column:
    return F.sum(summary).over(slices.rowsBetween(Window.unboundedPreceding, -1))


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def row_number() -> WindowMeasure:
    """Return a measure for the 1-based row number within each group."""
    return WindowMeasure(
        lambda _: F.count("*"),
        _sum_preceding,
        lambda offset, window: F.zeroifnull(offset)
        + F.row_number().over(window).cast("long"),
    )


def group_size() -> WindowMeasure:
    """Return a measure for the row count of each group."""
    return WindowMeasure(
        lambda _: F.count("*"),
        lambda count, slices: F.sum(count).over(_unbounded_frame(slices)),
        lambda total, window: F.coalesce(
            total, F.count("*").over(_unbounded_frame(window))
        ),
    )


def running_sum(value: Column) -> WindowMeasure:
    """Return a measure for the cumulative sum through the current row, null until the first non-null value."""

    def finish(preceding_sum: Column, window: WindowSpec) -> Column:
        local_sum = F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return F.coalesce(preceding_sum + local_sum, preceding_sum, local_sum)

    return WindowMeasure(lambda _: F.sum(value), _sum_preceding, finish)


def lag(*columns: str) -> WindowMeasure:
    """Return a measure for the previous row's ``columns`` as a struct, null for a group's first row."""
    return _offset_measure(F.struct(*columns), F.max_by, F.lag)


def lead(*columns: str) -> WindowMeasure:
    """Return a measure for the next row's ``columns`` as a struct, null for a group's last row."""
    return _offset_measure(F.struct(*columns), F.min_by, F.lead)


def _offset_measure(
    row: Column, boundary_agg: Callable[..., Column], offset_fn: Callable[..., Column]
) -> WindowMeasure:
    return WindowMeasure(
        lambda sort_key: boundary_agg(row, sort_key),
        lambda boundary_row, slices: offset_fn(boundary_row).over(slices),
        lambda carried_row, window: F.coalesce(
            offset_fn(row).over(window), carried_row
        ),
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Ordered groups of rows, range-partitioned into slices. Create with ``of`` and read the result from ``rows``."""

    sliced: DataFrame
    keys: Sequence[str]
    ascending: Sequence[str]
    slice_count: int

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], sort_columns: Sequence[str]
    ) -> OrderedGroups:
        """Range-partition ``df``. ``sort_columns`` sort ascending and must uniquely identify each row in a group.

        Partition boundaries come from sampling, so the result is checkpointed to keep them stable.
        """
        sliced = materialize(
            df.repartitionByRange(*keys, *sort_columns).withColumn(
                _SLICE, F.spark_partition_id()
            )
        )
        return cls(sliced, keys, sort_columns, sliced.rdd.getNumPartitions())

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(_SLICE)

    def where(self, condition: Column) -> OrderedGroups:
        """Filter and materialize the rows so that later passes do not recompute earlier measures."""
        return replace(self, sliced=materialize(self.sliced.where(condition)))

    def with_columns(self, **measures: WindowMeasure) -> OrderedGroups:
        """Add one column per measure."""
        df = self._join_carried(self._slice_tasks(), self.keys, measures)
        window = Window.partitionBy(_SLICE, *self.keys).orderBy(*self.ascending)
        measure_columns = {
            name: measure.finish(F.col(name), window)
            for name, measure in measures.items()
        }
        return replace(self, sliced=df.withColumns(measure_columns))

    def with_rank(self, name: str) -> OrderedGroups:
        """Add the rank by the first sort column. As with SQL ``RANK``, ties share a rank and leave a gap."""
        score_column = self.ascending[0]
        df = self._join_carried(
            self._slice_tasks(), self.keys, {"_earlier": row_number()}
        )
        df = self._join_carried(
            df, [*self.keys, score_column], {"_earlier_ties": row_number()}
        )
        local_rank = (
            F.rank()
            .over(Window.partitionBy(_SLICE, *self.keys).orderBy(score_column))
            .cast("long")
        )
        ranked = df.withColumn(
            name, local_rank + F.zeroifnull("_earlier") - F.zeroifnull("_earlier_ties")
        )
        return replace(self, sliced=ranked.drop("_earlier", "_earlier_ties"))

    def _slice_tasks(self) -> DataFrame:
        return (
            self.sliced.repartitionById(self.slice_count, _SLICE)
            if self.slice_count > 1
            else self.sliced
        )

    def _join_carried(
        self, df: DataFrame, keys: Sequence[str], measures: dict[str, WindowMeasure]
    ) -> DataFrame:
        """Add one column per measure with the value carried over from the group's other slices."""
        if self.slice_count <= 1:
            return df.withColumns(dict.fromkeys(measures, F.lit(None)))
        group_key = F.struct(*keys)
        boundaries = self.sliced.groupBy(_SLICE).agg(
            F.min(group_key).alias("_first"), F.max(group_key).alias("_last")
        )
        sort_key = F.struct(*self.ascending)
        summaries = (
            self.sliced.join(F.broadcast(boundaries), _SLICE)
            .where((group_key == F.col("_first")) | (group_key == F.col("_last")))
            .groupBy(_SLICE, *keys)
            .agg(
                *[
                    measure.summarize(sort_key).alias(name)
                    for name, measure in measures.items()
                ]
            )
        )
        slice_window = Window.partitionBy(*keys).orderBy(_SLICE)
        carried = summaries.select(
            _SLICE,
            group_key.alias("_group"),
            *[
                measure.carry(F.col(name), slice_window).alias(name)
                for name, measure in measures.items()
            ],
        )
        return (
            df.withColumn("_group", group_key)
            .join(F.broadcast(carried), [_SLICE, "_group"], "left")
            .drop("_group")
        )
