"""Upsert and delete-and-reload as DataFrame transformations that return the updated target.

Both use an anti join and a union. Unlike a full outer join, this avoids shuffling the large target
whenever the source's keys are few enough to broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passata.operators.joins import anti_join

ACTION_COL = "merge_action"
INSERT, UPDATE, KEPT = "INSERT", "UPDATE", "KEPT"


def upsert(
    target: DataFrame,
    source: DataFrame,
    scope: DataFrame,
    matched: DataFrame | None = None,
) -> DataFrame:
    """Merge the source into the target and return the result with each row's ``merge_action``.

    ``scope`` holds the key columns of the source, which must have one row per key. That row replaces
    all target rows with the same key, and its nulls overwrite existing values. Columns missing from
    the source keep their value on update and are null on insert.

    If the matching target rows are already available, pass them as ``matched``, with their keys
    and the columns missing from the source. The target is then read only once.
    """
    keys, existing_df = scope.columns, target
    if matched is not None:
        scope = matched.select(*keys).distinct()
        existing_df = matched
    preserved_columns = [name for name in target.columns if name not in source.columns]
    return _apply_changes(
        target, scope, _classify_changes(source, existing_df, keys, preserved_columns)
    )


def reload(
    target: DataFrame,
    source: DataFrame,
    scope: DataFrame,
    row_key: Sequence[str] = (),
    matched: DataFrame | None = None,
) -> DataFrame:
    """Delete all target rows matching the distinct keys in ``scope`` and insert the source, which may be empty.

    A source row is an update if its ``row_key`` exists in the target. Without a ``row_key``, all rows are inserts.
    If ``matched`` (the target rows in ``scope``) is provided, row keys are looked up there instead.
    """
    existing_df = target if matched is None else matched
    changes_df = (
        _classify_changes(source, existing_df, row_key)
        if row_key
        else source.withColumn(ACTION_COL, F.lit(INSERT))
    )
    return _apply_changes(target, scope, changes_df)


def with_load_time(df: DataFrame) -> DataFrame:
    """Add the load timestamp. It is constant within a query, so retried tasks write the same value."""
    return df.withColumn("loaded_at_utc", F.current_timestamp())


def _classify_changes(
    source: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    preserved_columns: Sequence[str] = (),
) -> DataFrame:
    """Mark source rows as inserts or updates. Deduplicating the target first avoids join skew and an extra shuffle."""
    existing_df = (
        target.select(*keys, *preserved_columns)
        .dropDuplicates(list(keys))
        .withColumn(ACTION_COL, F.lit(UPDATE))
    )
    return source.join(existing_df, list(keys), "left").fillna({ACTION_COL: INSERT})


def _apply_changes(
    target: DataFrame, scope: DataFrame, changes_df: DataFrame
) -> DataFrame:
    columns = [*target.columns, ACTION_COL]
    unchanged_df = anti_join(target, scope, *scope.columns, unique=True).withColumn(
        ACTION_COL, F.lit(KEPT)
    )
    return unchanged_df.select(columns).unionByName(changes_df.select(columns))
