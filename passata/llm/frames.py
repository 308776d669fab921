"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Iterable, Mapping
from contextlib import ExitStack
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from passata.errors import JobError
from passata.operators.joins import MAX_BROADCAST_KEYS, join_lookup
from passata.scratch import materialize, new_scratch_path, short_lived_scratch

_BITMAP_WORDS = 1 << 21

# Spark's default batch and buffer sizes assume narrow rows. These values suit rows that hold whole documents.
_WIDE_ROW_CONFIG = {
    "spark.sql.parquet.columnarReaderBatchSize": "128",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "parquet.read.allocation.size": str(256 << 10),
}
# Shuffle files are never reused once the result is materialized, so they are safe to clean up.
_MATERIALIZE_CONFIG = {
    **_WIDE_ROW_CONFIG,
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def configure_document_batch_sizes(spark: SparkSession) -> None:
    """Set small read batch sizes for the rest of the session, keeping any explicitly configured values."""
    for name, value in _WIDE_ROW_CONFIG.items():
        spark.conf.set(name, spark.conf.get(name, None) or value)


def store(
    df: DataFrame,
    extra_config: Mapping[str, str] | None = None,
    path: str | None = None,
) -> DataFrame:
    """Materialize ``df`` to shared storage and return a DataFrame that reads it back.

    ``_MATERIALIZE_CONFIG`` and ``extra_config`` are applied to the session for the duration of the write.
    """
    conf = df.sparkSession.conf
    with ExitStack() as stack:
        for name, value in {**_MATERIALIZE_CONFIG, **(extra_config or {})}.items():
            previous = conf.get(name, None)
            stack.callback(
                partial(conf.unset, name)
                if previous is None
                else partial(conf.set, name, previous)
            )
            conf.set(name, value)
        return materialize(df, path=path)


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete any intermediate data it wrote."""
    path = new_scratch_path(spark)
    with short_lived_scratch(spark):
        return store(build_df(), path=path)


def get_unused_column_names(df: DataFrame, *names: str) -> list[str]:
    """Return temporary column names that do not collide with any column of ``df``."""
    prefix = "_"
    while any(column.startswith(prefix) for column in df.columns):
        prefix += "_"
    return [prefix + name for name in names]


def left_join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Mapping[str, Column]
) -> DataFrame:
    """Left join the non-key columns of ``lookup_df``, which must have one row per key. Unmatched rows get nulls.

    ``keys`` maps each join key column of ``lookup_df`` to the corresponding expression on ``df``.
    """
    aliases = dict(
        zip(
            lookup_df.columns,
            get_unused_column_names(df, *lookup_df.columns),
            strict=True,
        )
    )
    keyed = df.withColumns({aliases[name]: expr for name, expr in keys.items()})
    joined = join_lookup(
        keyed, lookup_df.toDF(*aliases.values()), [aliases[name] for name in keys]
    )
    return joined.withColumns(
        {name: F.col(aliases[name]) for name in aliases if name not in keys}
    ).drop(*aliases.values())


def anti_join(
    df: DataFrame, exclude_df: DataFrame, keys: Mapping[str, Column]
) -> DataFrame:
    """Return rows with no match in the materialized ``exclude_df``. See :func:`left_join_lookup` for ``keys``."""
    aliases = get_unused_column_names(df, *keys)
    keyed = df.withColumns(dict(zip(aliases, keys.values(), strict=True)))
    return join_lookup(
        keyed,
        broadcast_if_small(exclude_df.select(*keys).toDF(*aliases)),
        aliases,
        "left_anti",
    ).drop(*aliases)


def split_by_key(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that do and do not match the distinct keys in ``keys_df``, with ``key`` as first column."""
    keys = broadcast_if_small(store(keys_df.select(key)))
    return join_lookup(df, keys, [key], "left_semi"), join_lookup(
        df, keys, [key], "left_anti"
    )


def broadcast_if_small(keys_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a DataFrame of a few fixed-width columns if its row count is small enough.

    Spark's auto-broadcast threshold considers only this side of the join, not the cost of shuffling the texts.
    """
    return F.broadcast(keys_df) if keys_df.count() <= MAX_BROADCAST_KEYS else keys_df


def prefilter_by_bitmap(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Drop rows that cannot match ``keys_df`` before a join on an integer key, to avoid shuffling them.

    The filter is a fixed-size bitmap indexed by key modulo its size, so the broadcast is bounded. It
    has no false negatives, but the false positive rate rises as the bitmap fills up.
    """
    word_col, bits_col = get_unused_column_names(df, "word", "bits")
    word_index = F.pmod(F.shiftright(key, 6), F.lit(_BITMAP_WORDS))
    mask = F.expr(f"shiftleft(1L, int({key} & 63))")
    bitmap = keys_df.groupBy(word_index.alias(word_col)).agg(
        F.bit_or(mask).alias(bits_col)
    )
    return df.join(
        F.broadcast(bitmap),
        (word_index == F.col(word_col)) & (mask.bitwiseAND(F.col(bits_col)) != 0),
        "left_semi",
    )


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a top-level column."""
    [temp_col] = get_unused_column_names(df, "record")
    df = df.withColumn(temp_col, struct_col)
    return df.withColumns(
        {name: F.col(temp_col)[name] for name in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def sanitize_utf8(column: str) -> Column:
    """Cast a column to string, replacing invalid UTF-8 with the Unicode replacement character."""
    return F.make_valid_utf8(F.col(column).cast("string"))


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a summary that must fit in driver memory, raising ``JobError`` if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise JobError(f"there are more than {limit} {description}")
    return rows


def create_local_df(spark: SparkSession, rows: Iterable[tuple], ddl: str) -> DataFrame:
    """Create a DataFrame from local rows so that its size is known to the optimizer."""
    schema = StructType.fromDDL(ddl)
    records = pa.array(list(rows), pa.struct(to_arrow_schema(schema)))
    return spark.createDataFrame(pa.Table.from_struct_array(records), schema)
