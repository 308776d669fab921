"""Merge batches into warehouse tables, rewriting only the files that contain a changed key.

A merge scans the key column, pruned by the batch's ids, and rewrites the touched files, so a nightly batch
does not copy years of history. Output is sorted by key, so that later merges also touch few files.
The same scan distinguishes updates from inserts. The source is read several times, so materialize it first.
"""

import logging
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passata.errors import JobError
from passata.filesystem import decode_uri
from passata.operators import merge
from passata.operators.evaluation import observe_metrics
from passata.operators.joins import (
    KeyBounds,
    find_new_rows,
    semi_join,
    prune_to_batch_keys,
)
from passata.operators.merge import ACTION_COL, INSERT, KEPT, UPDATE
from passata.scratch import materialize
from passata.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Merged:
    """The result of merging a batch into a table."""

    name: str
    rewritten: DataFrame
    untouched: DataFrame
    replaced: DataFrame
    # A materialized copy of the replaced rows, projected to their keys and the columns the merge needed.
    matched: DataFrame
    replaced_count: int
    # The number of changed rows by action.
    counts: Counter

    @property
    def changes(self) -> DataFrame:
        """The inserted and updated rows as written."""
        return self.rewritten.filter(F.col(ACTION_COL) != KEPT)

    @property
    def table(self) -> DataFrame:
        """The full table after the merge, with each row's ``merge_action``."""
        return self.rewritten.unionByName(
            self.untouched.withColumn(ACTION_COL, F.lit(KEPT))
        )

    @property
    def growth(self) -> int:
        """The net change in the table's row count."""
        return self.counts.total() - self.replaced_count

    def report(self) -> "Merged":
        """Log the insert and update counts."""
        log.info(
            "%s: inserted=%d, updated=%d",
            self.name,
            self.counts[INSERT],
            self.counts[UPDATE],
        )
        return self


@dataclass(frozen=True)
class _FileSplit:
    """A table's files, split by whether they contain any batch key, and the rows matching those keys."""

    touched: list[str]
    untouched: list[str]
    matched: DataFrame
    matched_count: int


def build_noop_result(tables: Warehouse, table: str) -> Merged:
    """Return a merge result representing an unchanged table."""
    target = tables.read(table)
    empty_df = target.limit(0)
    return Merged(
        table,
        empty_df.withColumn(ACTION_COL, F.lit(KEPT)),
        target,
        empty_df,
        empty_df,
        0,
        Counter(),
    )


def upsert_into(
    tables: Warehouse,
    table: str,
    source: DataFrame,
    keys: Sequence[str],
    source_keys: DataFrame | None = None,
    *,
    remember: Sequence[str] = (),
    bounds: KeyBounds | None = None,
) -> Merged:
    """Upsert a source with one row per key; see :func:`passata.operators.merge.upsert`.

    Pass ``source_keys``, a cheaper DataFrame with exactly the same keys, to read the source only once.
    The pre-merge values of the ``remember`` columns are available in the result's ``matched``. Pass
    ``bounds`` if they have already been computed for the source's first key column.
    """
    scope = (
        source.select(*keys)
        if source_keys is None
        else source_keys.select(*keys).distinct()
    )
    target = _scan_with_file_paths(tables, table, source)
    preserved_columns = [
        name for name in target.drop("file").columns if name not in source.columns
    ]
    if bounds is None and source_keys is not None:
        bounds = KeyBounds.of(source_keys, keys[0])
    split = _split_files(target, scope, [*preserved_columns, *remember], bounds)
    return _rewrite_files(tables, table, source, scope, split, merge.upsert)


def reload_into(
    tables: Warehouse,
    table: str,
    source: DataFrame,
    scope: DataFrame,
    row_key: Sequence[str] = (),
) -> Merged:
    """Replace all rows whose key is in ``scope``; see :func:`passata.operators.merge.reload`."""
    split = _split_files(_scan_with_file_paths(tables, table, source), scope, row_key)
    return _rewrite_files(
        tables, table, source, scope, split, partial(merge.reload, row_key=row_key)
    )


def insert_missing(
    tables: Warehouse, table: str, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Append and return the source rows whose key is not already in the table."""
    return append_if_not_empty(
        tables, table, find_new_rows(source, tables.read(table, like=source), *keys)
    )


def append_if_not_empty(tables: Warehouse, table: str, df: DataFrame) -> DataFrame:
    """Append and return ``df``, skipping the append if it is empty and the table already exists."""
    if not tables.paths(table):
        return tables.append(table, df)
    df = materialize(df)
    return df if df.isEmpty() else tables.append(table, df)


def _scan_with_file_paths(
    tables: Warehouse, table: str, source: DataFrame
) -> DataFrame:
    return tables.scan(table, tables.paths(table), like=source, with_file=True)


def _rewrite_files(
    tables: Warehouse,
    table: str,
    source: DataFrame,
    scope: DataFrame,
    split: _FileSplit,
    merge_fn: Callable[..., DataFrame],
) -> Merged:
    existing = tables.scan(table, split.touched, like=source)
    merged = merge_fn(existing, source, scope, matched=split.matched)
    # Salt with the row hash so that a skewed key can be spread across several files.
    sorted_df = merged.repartitionByRange(
        *scope.columns, F.xxhash64(*existing.columns)
    ).sortWithinPartitions(*scope.columns)
    observed_df, observation = observe_metrics(
        sorted_df,
        **{
            action: F.count_if(F.col(ACTION_COL) == action)
            for action in (INSERT, UPDATE)
        },
    )
    rewritten = tables.write(table, observed_df, keep=split.untouched, like=existing)
    untouched = tables.scan(table, split.untouched, like=source)
    counts = Counter(
        {action: count for action, count in observation.get.items() if count}
    )
    return Merged(
        table,
        rewritten,
        untouched,
        _filter_to_scope(existing, scope),
        split.matched,
        split.matched_count,
        counts,
    )


def _filter_to_scope(df: DataFrame, scope: DataFrame) -> DataFrame:
    return semi_join(df, scope, *scope.columns, unique=True)


def _split_files(
    target: DataFrame,
    scope: DataFrame,
    extra_columns: Sequence[str],
    bounds: KeyBounds | None = None,
) -> _FileSplit:
    """Split the target's files by whether they match ``scope``, and materialize the matched keys and ``extra_columns``."""
    keys = scope.columns
    columns = list(dict.fromkeys([*scope.columns, *extra_columns]))
    files = {decode_uri(uri) for uri in target.inputFiles()}
    empty_df = target.select(columns).limit(0)
    if not files:
        return _FileSplit([], [], empty_df, 0)
    bounds = bounds or KeyBounds.of(scope, keys[0])
    pruned_df = prune_to_batch_keys(
        target.select(*columns, "file"), scope, *keys, bounds=bounds
    )
    in_scope_df = (
        pruned_df if bounds.fits_broadcast else _filter_to_scope(pruned_df, scope)
    )
    in_scope_df, observation = observe_metrics(
        in_scope_df, files=F.collect_set("file"), rows=F.count("*")
    )
    matched = materialize(in_scope_df.select(columns))
    touched = set(map(decode_uri, observation.get["files"]))
    if not touched <= files:
        raise JobError(
            f"rows came from {min(touched - files)}, which is not among the table's files"
        )
    return _FileSplit(
        sorted(touched),
        sorted(files - touched),
        matched if touched else empty_df,
        observation.get["rows"],
    )
