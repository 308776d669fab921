"""Running aggregates over ordered groups of any size.

A regular window sends an entire group to one task. To avoid that, each group is split into slices of
consecutive rows, and windows are evaluated within each slice and over one summary row per slice.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from passata.scratch import materialize

_SLICE_COL = "_slice"


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped rows split into slices. Keys must be non-null, and the sort order must be unique within a group."""

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def by_position(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        position_col: str,
        *tiebreakers: str,
        width: int = 16_384,
    ) -> "OrderedGroups":
        """Split a leading integer sort column into slices of ``width`` positions, without a shuffle."""
        return cls(
            df.withColumn(_SLICE_COL, F.floor(F.col(position_col) / width)),
            keys,
            [position_col, *tiebreakers],
        )

    @classmethod
    def by_range(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "OrderedGroups":
        """Range-partition by any sort order. Boundaries are sampled, so materialize to keep them stable."""
        partitioned = df.repartitionByRange(*keys, *order).withColumn(
            _SLICE_COL, F.spark_partition_id()
        )
        return cls(materialize(partitioned), keys, order)

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(_SLICE_COL)

    def with_sum_before(self, name: str, amount: Column) -> "OrderedGroups":
        """Add the running sum of ``amount`` over the group's preceding rows, or 0 for the first row."""
        return self._with_running(
            name, F.sum(amount), F.sum, lambda a, b: F.zeroifnull(a) + F.zeroifnull(b)
        )

    def with_last_before(self, name: str, value: Column) -> "OrderedGroups":
        """Add the last non-null ``value`` among the group's preceding rows."""
        last_non_null = F.max(
            F.when(value.isNotNull(), F.struct(*self.order, value.alias("value")))
        )
        return self._with_running(
            name, last_non_null, F.max, lambda a, b: F.greatest(a, b)["value"]
        )

    def _with_running(
        self,
        name: str,
        row_agg: Column,
        slice_agg: Callable[[str], Column],
        combine: Callable[[Column, Column], Column],
    ) -> "OrderedGroups":
        slice_key = [*self.keys, _SLICE_COL]
        preceding_frame = Window.rowsBetween(Window.unboundedPreceding, -1)
        slice_window = preceding_frame.partitionBy(*self.keys).orderBy(_SLICE_COL)
        row_window = preceding_frame.partitionBy(*slice_key).orderBy(*self.order)
        prefix_aggs = (
            self.sliced.groupBy(*slice_key)
            .agg(row_agg.alias("_summary"))
            .select(
                *slice_key, slice_agg("_summary").over(slice_window).alias("_carried")
            )
        )
        running_agg = combine(F.col("_carried"), row_agg.over(row_window))
        return replace(
            self,
            sliced=self.sliced.join(prefix_aggs, slice_key)
            .withColumn(name, running_agg)
            .drop("_carried"),
        )
