"""Skew-tolerant joins for large tables in which one key may account for a large share of the rows."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_KEYS = 1_000_000

_NUM_ID_RANGES = 32
# An ID span that is already narrower than a row group is not worth splitting.
_NARROW_ID_SPAN = 1 << 20


@dataclass(frozen=True)
class KeyBounds:
    """A batch's key count and, for ID keys, the ranges that cover them. Reusable across tables."""

    size: int
    ranges: Sequence[tuple[int, int]] = ()

    @classmethod
    def of(cls, batch: DataFrame, key: str) -> Self:
        """Compute the key bounds of a materialized batch."""
        size, min_key, max_key = batch.agg(F.count(key), F.min(key), F.max(key)).first()
        if not size or dict(batch.dtypes)[key] != "bigint":
            return cls(size)
        return cls(
            size,
            (
                _compute_id_ranges(batch, key, min_key, max_key)
                if max_key - min_key > _NARROW_ID_SPAN
                else [(min_key, max_key)]
            ),
        )

    @property
    def fits_broadcast(self) -> bool:
        return self.size <= MAX_BROADCAST_KEYS


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a lookup table with few rows per key, allowing skewed keys in ``rows`` to be split.

    Spark broadcasts ``lookup_df`` if its size is below the session's threshold. Otherwise, adaptive
    query execution splits a skewed key across tasks, but only if both sides come directly from a
    shuffle and the next operator does not rely on the join's output partitioning. The join keys are
    therefore wrapped in a no-op expression that hides their partitioning, before and after the join.
    """
    opaque_keys = {key: F.greatest(key, key) for key in keys}
    return rows.join(lookup_df.withColumns(opaque_keys), list(keys), how).withColumns(
        opaque_keys
    )


def semi_join(
    rows: DataFrame, other_df: DataFrame, *keys: str, unique: bool = False
) -> DataFrame:
    """Return the rows whose key exists in ``other_df``. Set ``unique`` to save a shuffle if its keys are distinct."""
    return join_lookup(
        rows, _select_distinct_keys(other_df, keys, unique), keys, "left_semi"
    )


def anti_join(
    rows: DataFrame, other_df: DataFrame, *keys: str, unique: bool = False
) -> DataFrame:
    """Return the rows whose key does not exist in ``other_df``."""
    return join_lookup(
        rows, _select_distinct_keys(other_df, keys, unique), keys, "left_anti"
    )


def find_new_rows(batch: DataFrame, table: DataFrame, *keys: str) -> DataFrame:
    """Return the rows of a materialized batch whose key is not in a large table. Both must have one row per key."""
    return batch.join(
        prune_to_batch_keys(table, batch, *keys), list(keys), "left_anti"
    ).select(batch.columns)


def prune_to_batch_keys(
    table: DataFrame, batch: DataFrame, *keys: str, bounds: KeyBounds | None = None
) -> DataFrame:
    """Prune a large table to the keys of a materialized batch, as far as possible without a shuffle.

    If the first key is an ID, range predicates covering the batch's IDs are pushed down to the scan.
    IDs increase over time, so Parquet statistics skip most of the history, and an old outlier ID only
    adds its own range. Batches of up to ``MAX_BROADCAST_KEYS`` rows are then matched exactly; for
    larger batches the result may include non-matching rows.
    """
    key = keys[0]
    bounds = bounds or KeyBounds.of(batch, key)
    if not bounds.size:
        return table.limit(0)
    if bounds.ranges:
        table = table.filter(
            " OR ".join(
                f"({key} >= {lower} AND {key} <= {upper})"
                for lower, upper in bounds.ranges
            )
        )
    if not bounds.fits_broadcast:
        return table
    return table.join(F.broadcast(batch.select(*keys)), list(keys), "left_semi").select(
        table.columns
    )


def _compute_id_ranges(
    batch: DataFrame, key: str, min_id: int, max_id: int
) -> list[tuple[int, int]]:
    """Split the ID span into ``_NUM_ID_RANGES`` equal-width buckets and return each non-empty one's min and max ID."""
    bucket = F.floor(
        (F.col(key).cast("double") - min_id) * (_NUM_ID_RANGES / (max_id - min_id + 1))
    )
    bucket_bounds = (
        batch.dropna(subset=key)
        .groupBy(bucket.alias("part"))
        .agg(F.min(key), F.max(key))
        .collect()
    )
    return sorted((lower, upper) for _, lower, upper in bucket_bounds)


def _select_distinct_keys(
    rows: DataFrame, keys: Sequence[str], unique: bool
) -> DataFrame:
    return rows.select(*keys) if unique else rows.select(*keys).distinct()
