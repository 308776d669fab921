"""Find the last page of each paginated listing, so that any landed pages beyond it are not loaded."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passata.functions import variants
from passata.operators.joins import join_lookup
from passata.sources.pages import (
    FALLBACK_ENVELOPES,
    PAGE_KEY,
    LIST_ENTRY_ORDER,
    explode_page_entries,
)
from passata.sources.payloads import HTTP_OK
from passata.sources.schemas import HEADER_COLUMNS

_COUNT_COLUMNS = ("entry_count", "matching_count")


@dataclass(frozen=True)
class PagingRule:
    """A loader's pagination settings. Pagination always stops at a missing, failed, empty or short page."""

    page_size: int = 100
    # The count compared with page_size to detect a short page: "entry_count" or "matching_count".
    size_by: str = "entry_count"
    # Stop after this many consecutive pages without the requested form, once an earlier page has matched.
    no_match_pages: int | None = None
    fallback_envelopes: Sequence[str] = FALLBACK_ENVELOPES

    def opens(self, envelope: str) -> Column:
        """Return whether the loader reads entries from the envelope named in the given column."""
        return ~F.col(envelope).isin(
            [name for name in FALLBACK_ENVELOPES if name not in self.fallback_envelopes]
        )


UNTIL_NO_MATCH = PagingRule(no_match_pages=2)
UNTIL_SHORT_PAGE = PagingRule()
DATA_UNTIL_SHORT_PAGE = PagingRule(fallback_envelopes=())
DATA_UNTIL_FEW_MATCHES = PagingRule(size_by="matching_count", fallback_envelopes=())


def summarize_pages(entries: DataFrame) -> DataFrame:
    """Aggregate the entries of deduplicated pages into one row per page."""
    return entries.groupBy(*PAGE_KEY, "requested_form_id", "envelope").agg(
        F.count("entry_position").alias("entry_count"),
        F.count_if("is_matching").alias("matching_count"),
        F.count_if(F.col("is_sighting") & variants.is_string("element")).alias(
            "encoded_count"
        ),
        F.sort_array(F.collect_set("form_id")).alias("form_ids"),
    )


def delivery_entries(pages: DataFrame) -> DataFrame:
    """Explode pages into a narrow projection of their entries, with a unique ID for each page delivery.

    Duplicate deliveries are later removed by that ID, so page bodies are never shuffled. Materialize
    the result before reusing it, since the IDs are nondeterministic until written.
    """
    entries = explode_page_entries(
        pages.withColumn("delivery", F.monotonically_increasing_id())
    )
    flag_columns = ("envelope", "is_sighting", "is_matching", "has_status")
    return entries.select(
        "delivery",
        *LIST_ENTRY_ORDER,
        *HEADER_COLUMNS,
        "requested_form_id",
        "http_status",
        *flag_columns,
    )


def page_summaries(entries: DataFrame) -> DataFrame:
    """Summarize each distinct page so that loaders need not re-read it, and select one ``delivery`` of it."""
    grouped_by_page = entries.groupBy(
        *PAGE_KEY, "requested_form_id", "http_status", "envelope"
    )
    # Each delivery has exactly one such row: its first entry, or a placeholder if it has no entries.
    delivery_count = F.count_if(F.coalesce("entry_position", F.lit(1)) == 1)
    return grouped_by_page.agg(
        F.zeroifnull(F.max("entry_position")).cast("bigint").alias("entry_count"),
        (F.count_if("is_matching") / delivery_count)
        .cast("bigint")
        .alias("matching_count"),
        F.max("created_at_utc").alias("latest_created_at"),
        F.min("delivery").alias("delivery"),
    )


def compute_page_sizes(summaries: DataFrame, rule: PagingRule) -> DataFrame:
    """Flag failed pages and zero the counts of pages whose envelope the rule does not read."""
    counts = {
        name: F.when(rule.opens("envelope"), F.col(name)).otherwise(0)
        for name in _COUNT_COLUMNS
    }
    return summaries.withColumns({"failed": F.col("envelope") == "failed", **counts})


def find_last_pages(page_sizes: DataFrame, rule: PagingRule) -> DataFrame:
    """Return each listing's ``last_page`` and ``stop_reason``. Listings without a page 1 are omitted.

    A page's stop condition depends only on that page and the few before it, so each page is replicated
    to the next few page numbers and the last page is a simple minimum. This avoids sorting a listing
    in a single task. A page number with rows only from its predecessors is a missing page, which
    stops pagination with a null reason.
    """
    lookback = rule.no_match_pages or 1
    lag = F.col("lag")
    matching_count = F.col("matching_count")
    current_page_aggs = {
        name: F.max(F.when(lag == 0, F.col(name)))
        for name in ("failed", *_COUNT_COLUMNS)
    }
    candidates_df = (
        page_sizes.filter(F.col("page_no") >= 1)
        .withColumn("lag", F.explode(F.sequence(F.lit(0), F.lit(lookback))))
        .groupBy(
            "listing_id", (F.col("page_no").cast("bigint") + lag).alias("last_page")
        )
        .agg(
            *(value.alias(name) for name, value in current_page_aggs.items()),
            (F.count_if((lag == lookback) == (matching_count > 0)) > lookback).alias(
                "ran_dry"
            ),
        )
    )
    reason = (
        F.when(F.col("failed"), "failed")
        .when(F.col("entry_count") == 0, "empty")
        .when(F.col("ran_dry") & F.lit(rule.no_match_pages is not None), "no_match")
        .when(F.col(rule.size_by) < rule.page_size, "short")
    )
    stop = F.when(
        reason.isNotNull() | F.col("failed").isNull(),
        F.struct("last_page", reason.alias("stop_reason")),
    )
    return (
        candidates_df.groupBy("listing_id")
        .agg(F.min("last_page").alias("first_page"), F.min(stop).alias("stop"))
        .filter(F.col("first_page") == 1)
        .select("listing_id", "stop.*")
    )


def with_cutoff(rows: DataFrame, last_pages: DataFrame) -> DataFrame:
    """Add ``kept`` and ``stop_reason`` to pages or their entries. The reason is set only on the last page."""
    page_no = F.col("page_no")
    last_page = F.col("last_page")
    cutoff_columns = {
        "kept": F.coalesce(page_no.between(1, last_page), F.lit(False)),
        "stop_reason": F.when(page_no == last_page, F.col("stop_reason")),
    }
    return (
        join_lookup(rows, last_pages, ["listing_id"])
        .withColumns(cutoff_columns)
        .drop("last_page")
    )


def find_incomplete_listings(page_sizes: DataFrame, last_pages: DataFrame) -> DataFrame:
    """Return the listings whose pagination stops at a failed or missing page, with the number of pages after it."""
    page_no = F.col("page_no")
    cutoff_page = F.col("cut")
    status = F.col("http_status")
    joined_df = join_lookup(page_sizes, last_pages, ["listing_id"]).withColumn(
        "cut", F.coalesce("last_page", F.lit(1)).cast("int")
    )
    listings = joined_df.groupBy("listing_id", cutoff_page, "stop_reason").agg(
        F.min_by("requested_form_id", page_no).alias("requested_form_id"),
        F.max(F.when(page_no == cutoff_page, status)).alias("http_status"),
        F.count_if(page_no > cutoff_page).alias("stranded_pages"),
    )
    failure_reason = F.when(status == HTTP_OK, "bad_json").otherwise("http_error")
    reason = F.when(F.col("stop_reason").isNull(), "missing_page").when(
        F.col("stop_reason") == "failed", failure_reason
    )
    return listings.filter(reason.isNotNull()).select(
        "listing_id",
        "requested_form_id",
        cutoff_page.alias("page_no"),
        reason.alias("reason"),
        status,
        "stranded_pages",
    )
