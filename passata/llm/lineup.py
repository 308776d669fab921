"""Compute per-group prefix sums in a seeded order, so that a small plan can allocate each group's rows."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from passata.llm.frames import get_unused_column_names, store, expand_struct

# Enough slices to spread even a single group roughly evenly across all shuffle partitions.
_SLICES_PER_PARTITION = 4
# One task can easily handle this many rows, so they never count as skew, whatever their share of the total.
_SMALL_ROW_COUNT = 1000


class BucketedPrefixSum:
    """Exclusive prefix sum of ``amount`` within each ``group``, ordered by ``sort_hash``.

    ``sort_hash`` is a 64-bit hash. Its leading bits bucket each group into evenly sized slices.
    Windows run only within a slice or over one row per slice, so groups can be arbitrarily large.
    Rows with equal hashes must be interchangeable. If they exceed one partition's share of the rows,
    they are salted across dedicated slices.
    """

    def __init__(
        self, rows: DataFrame, group: Column, amount: Column, sort_hash: Column
    ):
        self._names = get_unused_column_names(
            rows, "group", "slice", "amount", "draw", "before", "plan"
        )
        self._group, self._slice, self._amount, self._draw, self._before, self._plan = (
            self._names
        )
        num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        slice_bits = (_SLICES_PER_PARTITION * num_partitions).bit_length()
        rows = rows.withColumns(
            {self._group: group, self._amount: amount, self._draw: sort_hash}
        )
        self._rows = rows.withColumn(
            self._slice, F.shiftright(self._draw, 64 - slice_bits)
        )
        self._slices = self._measured_slices()
        if skewed_hashes := self._crowded_draws(num_partitions):
            self._rows = self._dealt_out(np.sort(skewed_hashes), 1 << slice_bits)
            self._slices = self._measured_slices()

    def totals(self) -> DataFrame:
        """Return the ``total`` amount for each ``group``."""
        return (
            self._slices.groupBy(self._group)
            .agg(F.sum(self._amount))
            .toDF("group", "total")
        )

    def share_out(
        self, plans: DataFrame, allocate: Callable[[Column, Column, Column], Column]
    ) -> DataFrame:
        """Add the fields of the struct returned by ``allocate(plan, prefix_sum, amount)`` to every row.

        ``plans`` must have two columns: the group and its plan.
        """
        keys = [self._group, self._slice]
        preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
        slice_offset = F.zeroifnull(
            F.sum(self._amount).over(
                preceding.partitionBy(self._group).orderBy(self._slice)
            )
        )
        row_offset = F.zeroifnull(
            F.sum(self._amount).over(preceding.partitionBy(*keys).orderBy(self._draw))
        )
        slices = self._slices.select(*keys, slice_offset.alias(self._before))
        slices = slices.join(plans.toDF(self._group, self._plan), self._group)
        rows = self._rows.join(slices, keys, "left").withColumn(
            self._before, F.col(self._before) + row_offset
        )
        allocation = allocate(
            F.col(self._plan), F.col(self._before), F.col(self._amount)
        )
        return expand_struct(rows, allocation).drop(*self._names)

    def _measured_slices(self) -> DataFrame:
        aggregates = F.sum(self._amount).alias(self._amount), F.count("*").alias("rows")
        return store(self._rows.groupBy(self._group, self._slice).agg(*aggregates))

    def _crowded_draws(self, num_partitions: int) -> list[int]:
        """Return the hashes that exceed one partition's share of the rows. There are fewer than ``num_partitions``."""
        total_rows, max_slice_rows = self._slices.agg(
            F.zeroifnull(F.sum("rows")), F.zeroifnull(F.max("rows"))
        ).first()
        skew_threshold = max(total_rows / num_partitions, _SMALL_ROW_COUNT)
        if max_slice_rows <= skew_threshold:
            return []
        return [
            sort_hash
            for sort_hash, _ in self._rows.groupBy(self._draw)
            .count()
            .filter(F.col("count") > skew_threshold)
            .collect()
        ]

    def _dealt_out(self, skewed_hashes: np.ndarray, num_salts: int) -> DataFrame:
        """Split slices at each skewed hash and salt its rows across ``num_salts`` slices, preserving hash order."""

        @F.arrow_udf("long")
        def count_boundaries(hashes: pa.Array) -> pa.Array:
            return pa.array(
                sum(
                    np.searchsorted(skewed_hashes, np.asarray(hashes), side)
                    for side in ("left", "right")
                )
            )

        # A skewed hash has a boundary on each side, so its rows are preceded by an odd number of boundaries.
        refined_key = F.struct(
            self._slice,
            count_boundaries(self._draw).alias("cuts"),
            F.lit(0).cast("long").alias("part"),
        )
        rows = self._rows.withColumn(self._slice, refined_key)
        slice_key = F.col(self._slice)
        salted_key = slice_key.withField(
            "part",
            F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(num_salts)),
        )
        # Identical rows cannot be salted deterministically, so materialize the salts to keep task retries consistent.
        salted_rows = store(
            rows.filter(slice_key["cuts"] % 2 == 1).withColumn(self._slice, salted_key)
        )
        return rows.filter(slice_key["cuts"] % 2 == 0).union(salted_rows)


def find_interval(intervals: Column, position: Column) -> Column:
    """Return the interval whose half-open range [``start``, ``stop``) contains ``position``, or null."""
    return F.get(
        F.filter(
            intervals,
            lambda interval: (interval["start"] <= position)
            & (position < interval["stop"]),
        ),
        0,
    )
