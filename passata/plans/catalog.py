"""Batch jobs for the service's form catalog."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passata.concurrency import run_concurrently
from passata.operators import crawls
from passata.operators.crawls import KEYWORDS, START_URL
from passata.scratch import materialize
from passata.sinks.exports import export_csv, export_json
from passata.sources.catalog import (
    FORM_COLUMNS,
    PAGE_KEY,
    explode_catalog_entries,
    extract_catalog_forms,
)
from passata.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

RECENT_FORMS_LIMIT = 20


def catalog_link_walk(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    start_url: str = START_URL,
) -> DataFrame:
    """Order each crawl's pages by pagination link and report why it ended (complete or truncated)."""
    entries = explode_catalog_entries(
        Warehouse(spark, input_dir, output_dir).read("catalog_pages")
    )
    links = materialize(crawls.extract_page_links(entries))
    return crawls.with_end_reason(
        links, crawls.compute_page_positions(links, start_url)
    )


def form_catalog_export(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    start_url: str = START_URL,
    keywords: Sequence[str] = KEYWORDS,
    crawl_id: int | None = None,
) -> DataFrame:
    """Write the forms of all crawls, or only ``crawl_id``, in catalog order to a table, JSON and CSV.

    Also writes ``catalog_keyword_matches`` and ``catalog_recent_forms``.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    pages = warehouse.read("catalog_pages")
    if crawl_id is not None:
        pages = pages.filter(F.col("crawl_id") == crawl_id)
    forms = warehouse.replace(
        "form_catalog",
        crawls.with_form_position(materialize(_get_reachable_forms(pages, start_url))),
    )
    sorted_forms = forms.orderBy("crawl_id", "form_position")
    form_count, match_count, *_ = run_concurrently(
        spark,
        forms.count,
        lambda: warehouse.replace(
            "catalog_keyword_matches", crawls.filter_by_keywords(forms, keywords)
        ).count(),
        lambda: warehouse.replace(
            "catalog_recent_forms",
            crawls.get_latest_forms(forms, RECENT_FORMS_LIMIT, ["form_position"]),
        ),
        lambda: export_json(warehouse, "form_catalog", sorted_forms),
        lambda: export_csv(
            warehouse, "form_catalog", sorted_forms.select(*FORM_COLUMNS)
        ),
    )
    log.info(
        "%d forms, %d with a keyword; the most recent are in catalog_recent_forms",
        form_count,
        match_count,
    )
    return forms


def recent_forms_top20(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    start_url: str = START_URL,
) -> DataFrame:
    """Return the 20 most recently updated forms of each crawl."""
    forms = _get_reachable_forms(
        Warehouse(spark, input_dir, output_dir).read("catalog_pages"), start_url
    )
    return crawls.get_latest_forms(
        forms, RECENT_FORMS_LIMIT, ["page_position", "entry_position"]
    )


def form_keyword_filter(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    keywords: Sequence[str] = KEYWORDS,
) -> DataFrame:
    """Return catalog entries whose name matches a keyword, indicating a likely factory form."""
    forms = extract_catalog_forms(
        Warehouse(spark, input_dir, output_dir).read("catalog_pages")
    )
    matches = crawls.filter_by_keywords(forms, keywords)
    return matches.select(
        *PAGE_KEY, "entry_position", "form_id", "name", "status", "keywords"
    )


def registry_catalog_coverage(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    keywords: Sequence[str] = KEYWORDS,
) -> DataFrame:
    """Reconcile the catalog, registry and staging tables to find factory forms that no process loads."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    forms = extract_catalog_forms(warehouse.read("catalog_pages"))
    return crawls.build_form_coverage(
        forms,
        warehouse.read("form_registry"),
        warehouse.read("staged_submissions"),
        keywords,
    )


def _get_reachable_forms(pages: DataFrame, start_url: str) -> DataFrame:
    entries = materialize(explode_catalog_entries(pages))
    first_entries = entries.filter(F.coalesce("entry_position", F.lit(1)) == 1)
    return crawls.get_reached_forms(
        entries, crawls.compute_page_positions(first_entries, start_url)
    )
