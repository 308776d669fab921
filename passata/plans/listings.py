"""Read a loader's paginated listings incrementally and report incomplete ones.

Pages are immutable, so the metadata needed by the paging rules is cached in ``page_summaries`` once a
page is parsed. Later loads parse only new pages and pages with entries recent enough for the load,
but still compute each listing's cutoff from all of its pages. A late-arriving page of an old listing
is therefore loaded, along with the pages after the gap it fills.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from passata.concurrency import run_concurrently
from passata.operators import paging, submissions
from passata.operators.evaluation import observe_metrics
from passata.operators.joins import (
    semi_join,
    anti_join,
    join_lookup,
    prune_to_batch_keys,
)
from passata.operators.registry import FormSet
from passata.scratch import materialize
from passata.sources.pages import PAGE_KEY
from passata.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Selects the pages to parse. The input has one row per page, with null summary columns for new pages.
PageFilter = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class ListingsResult:
    """List entries from the selected pages within the pagination cutoff, and the count of incomplete listings."""

    sightings: DataFrame
    incomplete: int

    @property
    def warnings(self) -> list[str]:
        """Warnings about incomplete listings to include in the load's status message."""
        return [f"incomplete listings: {self.incomplete}"] if self.incomplete else []


def make_created_after_filter(start: Column) -> PageFilter:
    """Build a filter for pages that may list a submission created after ``start``. A null ``start`` keeps all pages."""
    return lambda pages: pages.filter(
        F.col("envelope").isNull()
        | start.isNull()
        | (F.col("latest_created_at") > start)
    )


def include_later_pages(page_filter: PageFilter) -> PageFilter:
    """Extend a filter to all pages fetched since its earliest match, as their entries may supersede earlier ones."""

    def filter_pages(pages: DataFrame) -> DataFrame:
        return pages.filter(
            F.col("fetched_at_utc")
            >= page_filter(pages).agg(F.min("fetched_at_utc")).scalar()
        )

    return filter_pages


def read_listings(
    tables: Warehouse,
    process: str,
    forms: FormSet,
    rule: paging.PagingRule,
    page_filter: PageFilter,
) -> ListingsResult:
    """Read the pages that ask for ``forms``, and write ``incomplete_listings/<process>``."""
    pages = _select_listing_pages(tables.read("submission_pages"), forms)
    page_metadata = None
    if tables.paths("page_summaries"):
        join_keys = list(PAGE_KEY)
        page_metadata = pages.select(
            *join_keys, "requested_form_id", "http_status", "fetched_at_utc"
        ).dropDuplicates(join_keys)
        page_metadata = materialize(
            page_metadata.join(
                tables.read("page_summaries").dropDuplicates(join_keys),
                join_keys,
                "left",
            )
        )
        pages = prune_to_batch_keys(
            pages, materialize(page_filter(page_metadata)), *PAGE_KEY
        )
    entries = materialize(paging.delivery_entries(pages))
    summaries = parsed_summaries = tables.append(
        "page_summaries", paging.page_summaries(entries)
    )
    if page_metadata is not None:
        cached_summaries = page_metadata.filter(F.col("envelope").isNotNull()).join(
            parsed_summaries, list(PAGE_KEY), "left_anti"
        )
        summaries = parsed_summaries.unionByName(
            cached_summaries, allowMissingColumns=True
        )

    page_sizes = paging.compute_page_sizes(summaries, rule)
    last_pages = materialize(paging.find_last_pages(page_sizes, rule))
    incomplete = forms.filter(
        paging.find_incomplete_listings(page_sizes, last_pages), "requested_form_id"
    )
    incomplete, observation = observe_metrics(incomplete, rows=F.count("*"))
    included_pages = forms.filter(
        paging.with_cutoff(parsed_summaries, last_pages), "requested_form_id"
    ).filter("kept")
    _, delivery_keys = run_concurrently(
        tables.spark,
        lambda: tables.replace(f"incomplete_listings/{process}", incomplete),
        lambda: materialize(included_pages.select("delivery")),
    )
    if incomplete_count := observation.get["rows"]:
        log.warning(
            "%d listings end on a failed or missing page; see incomplete_listings/%s",
            incomplete_count,
            process,
        )
    submission_entries = entries.filter(F.col("is_sighting") & rule.opens("envelope"))
    return ListingsResult(
        submission_entries.join(delivery_keys, "delivery", "left_semi"),
        incomplete_count,
    )


def incomplete_listings(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``incomplete_listings/all``: the listings that a failed or missing page cut short.

    ``stranded_submissions`` counts those listed behind the cut that are neither staged nor listed on
    any page that counts. No load will take them until the collector lists them again.
    """
    tables = Warehouse(spark, input_dir, output_dir)
    rule = paging.UNTIL_NO_MATCH
    entries = materialize(paging.delivery_entries(tables.read("submission_pages")))
    page_sizes = materialize(
        paging.compute_page_sizes(paging.page_summaries(entries), rule)
    )
    last_pages = materialize(paging.find_last_pages(page_sizes, rule))
    incomplete = materialize(paging.find_incomplete_listings(page_sizes, last_pages))

    matching_entries = submissions.filter_valid_ids(
        entries.filter("is_matching")
    ).select(*PAGE_KEY, "submission_id")
    after_cutoff = join_lookup(
        matching_entries,
        incomplete.select("listing_id", F.col("page_no").alias("cut")),
        ["listing_id"],
        "inner",
    )
    after_cutoff = (
        after_cutoff.filter(F.col("page_no") > F.col("cut"))
        .select("listing_id", "submission_id")
        .distinct()
    )
    reachable_ids = (
        paging.with_cutoff(matching_entries, last_pages)
        .filter("kept")
        .select("submission_id")
    )
    reachable_or_staged_ids = reachable_ids.union(
        tables.read("staged_submissions").select("submission_id")
    )
    stranded_counts = (
        anti_join(after_cutoff, reachable_or_staged_ids, "submission_id")
        .groupBy("listing_id")
        .count()
    )
    report = incomplete.join(stranded_counts, "listing_id", "left")
    report = report.select(
        *incomplete.columns, F.zeroifnull("count").alias("stranded_submissions")
    )
    return tables.replace("incomplete_listings/all", report)


def _select_listing_pages(pages: DataFrame, forms: FormSet) -> DataFrame:
    """Return the pages requested for ``forms``, plus any others needed to compute their listings' cutoffs.

    A listing normally requests a single form, so a pushed-down filter is enough. The join may shuffle
    page bodies, so it is used only for listings whose pages have conflicting ``requested_form_id`` values.
    """
    requested_pages = forms.filter(pages, "requested_form_id")
    has_mixed_forms = F.min("requested_form_id") < F.max("requested_form_id")
    mixed_listings = (
        pages.groupBy("listing_id")
        .agg(has_mixed_forms.alias("disagree"))
        .filter("disagree")
    )
    return (
        requested_pages
        if mixed_listings.isEmpty()
        else requested_pages.unionByName(
            semi_join(pages, mixed_listings, "listing_id", unique=True)
        )
    )
