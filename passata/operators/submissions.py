"""Deduplicate list entries into one header per submission."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passata.functions.variants import is_valid_id
from passata.operators.dedupe import max_row_struct, keep_max_per_key, top_n_per_key
from passata.operators.sequences import OrderedGroups
from passata.sources.pages import LIST_ENTRY_ORDER
from passata.sources.schemas import HEADER_COLUMNS

DEFAULT_STATUS = "completed"

_HEADER_VALUE_COLUMNS = HEADER_COLUMNS[1:]


def drop_null_ids(df: DataFrame) -> DataFrame:
    return df.filter(F.col("submission_id").isNotNull())


def filter_valid_ids(df: DataFrame) -> DataFrame:
    return df.filter(is_valid_id("submission_id"))


def drop_null_creation_times(df: DataFrame) -> DataFrame:
    return df.filter(F.col("created_at_utc").isNotNull())


def fill_header_defaults(entries: DataFrame) -> DataFrame:
    """Default a null revision to false and a missing status to completed. An explicit null status is preserved."""
    return entries.withColumns(
        {
            "revision": F.coalesce("revision", F.lit(False)),
            "status": F.when(F.col("has_status"), F.col("status")).otherwise(
                DEFAULT_STATUS
            ),
        }
    )


def get_latest_list_entries(entries: DataFrame) -> DataFrame:
    """Return the latest list entry for each id. Duplicate deliveries do not affect the result."""
    return keep_max_per_key(entries, ["submission_id"], LIST_ENTRY_ORDER)


def summarize_list_entries(entries: DataFrame) -> DataFrame:
    """Return one row per id, including the null id, with the full header of its latest list entry.

    Also adds ``sighting_count`` (the number of entries), ``first_sighting`` (the earliest entry's sort
    key), ``last_seen_at`` and ``latest_created_at``, which may come from a different entry than the header.
    """
    return _deduplicate_headers(
        entries,
        LIST_ENTRY_ORDER,
        F.min(F.struct(*LIST_ENTRY_ORDER)).alias("first_sighting"),
        F.max("fetched_at_utc").alias("last_seen_at"),
        F.max("created_at_utc").alias("latest_created_at"),
    )


def deduplicate_by_creation_time(entries: DataFrame) -> DataFrame:
    """Keep the most recently created header per id, breaking ties by highest ``form_id``, then latest entry."""
    return _deduplicate_headers(
        entries, ("created_at_utc", "form_id", *LIST_ENTRY_ORDER)
    )


def with_batch_position(batch: DataFrame) -> DataFrame:
    """Number the rows of :func:`summarize_list_entries` from 1, ordered by their first list entry."""
    ordered = OrderedGroups.by_range(
        batch.select("*", "first_sighting.*"), [], LIST_ENTRY_ORDER
    )
    numbered = ordered.with_sum_before("earlier", F.lit(1)).rows
    return numbered.select(
        *batch.columns, (F.col("earlier") + 1).alias("batch_position")
    )


def take_first_per_form(entries: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` list entries per form, ranked in ``form_rank``, as the batch for a trial run."""
    headers = entries.select(*HEADER_COLUMNS, *LIST_ENTRY_ORDER)
    return top_n_per_key(headers, ["form_id"], LIST_ENTRY_ORDER, limit, "form_rank")


def _deduplicate_headers(
    entries: DataFrame, order: Sequence[str], *aggregates: Column
) -> DataFrame:
    grouped = entries.groupBy("submission_id").agg(
        max_row_struct(order, _HEADER_VALUE_COLUMNS).alias("winner"),
        F.count("*").alias("sighting_count"),
        *aggregates,
    )
    return grouped.select(
        "submission_id",
        *(f"winner.{name}" for name in _HEADER_VALUE_COLUMNS),
        *grouped.columns[2:],
    )
