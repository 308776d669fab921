"""Deduplicate rows and select the top N rows per key.

Every helper reduces each input partition before the shuffle, so even a skewed key that holds a third
of the rows sends only a few of them to its task. Nulls compare lowest throughout.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SALT_BUCKETS = 256


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based row number in ``rank_col``."""

    def take_top_n(input_df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        ranked = input_df.withColumn(
            rank_col,
            F.row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_by)),
        )
        return ranked.filter(F.col(rank_col) <= n)

    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        # Above this threshold Spark does not prune before the shuffle, so salt the key and take the top N per bucket first.
        df = take_top_n(
            df, *keys, F.pmod(F.xxhash64(*df.columns), F.lit(_SALT_BUCKETS))
        )
    return take_top_n(df, *keys)


def keep_max_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the row with the highest ``order_by`` values."""
    return top_n_per_key(
        df, keys, [F.desc(name) for name in order_by], 1, "_rank"
    ).drop("_rank")


def keep_min_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the row with the lowest ``order_by`` values."""
    return top_n_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def max_row_struct(
    order_by: Sequence[str], extra_cols: Sequence[str] = (), where: Column | None = None
) -> Column:
    """Return an aggregate that selects a group's maximum row as a struct of ``order_by`` and ``extra_cols``."""
    row = F.struct(*dict.fromkeys((*order_by, *extra_cols)))
    return F.max(row if where is None else F.when(where, row))
