"""Traverse the ``next`` pagination links of catalog crawls, and filter forms by name or recency."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passata.concurrency import run_concurrently
from passata.functions.text import null_to_empty
from passata.operators.dedupe import keep_max_per_key, top_n_per_key
from passata.operators.evaluation import with_column_no_pushdown
from passata.operators.joins import semi_join, anti_join, join_lookup
from passata.operators.sequences import OrderedGroups
from passata.scratch import materialize
from passata.sources.catalog import FORM_COLUMNS, PAGE_KEY

START_URL = "https://forms.example/forms/"

# Keywords that identify the factory's forms by name.
KEYWORDS = ("grv", "tomato", "drum", "fill", "production", "intake")

# Crawls of up to this many pages are traversed within a single row; longer ones use distributed joins.
SHORT_CRAWL_MAX_PAGES = 256


def extract_page_links(entries: DataFrame) -> DataFrame:
    """Return one row per page with its ``failed`` flag, ``next_url`` and ``form_count``."""
    return entries.groupBy(*PAGE_KEY, "failed", "next_url").agg(
        F.count_if("is_form").alias("form_count")
    )


def compute_page_positions(
    links: DataFrame,
    start_url: str = START_URL,
    short_crawl: int = SHORT_CRAWL_MAX_PAGES,
) -> DataFrame:
    """Return the pages reachable from ``start_url`` in each crawl, with a 1-based ``page_position``.

    ``links`` is read several times, so pass a materialized DataFrame.
    """
    links = links.select(*PAGE_KEY, "next_url")
    long_crawls = links.groupBy("crawl_id").count().filter(F.col("count") > short_crawl)
    if long_crawls.isEmpty():
        return _traverse_in_array(links, start_url)
    short_crawl_positions = _traverse_in_array(
        anti_join(links, long_crawls, "crawl_id"), start_url
    )
    return short_crawl_positions.unionByName(
        _traverse_by_pointer_doubling(
            semi_join(links, long_crawls, "crawl_id"), start_url
        )
    )


def _traverse_in_array(links: DataFrame, start_url: str) -> DataFrame:
    """Collect each crawl's URLs into an array and follow the links by array index."""

    def index_of(url: Column) -> Column:
        return F.nullifzero(F.array_position("urls", url)).cast("int")

    def visit_next(visited: Column, _: Column) -> Column:
        next_index = F.element_at("targets", F.element_at(visited, -1))
        is_unvisited = next_index.isNotNull() & ~F.array_contains(visited, next_index)
        return F.when(is_unvisited, F.array_append(visited, next_index)).otherwise(
            visited
        )

    path_indexes = F.aggregate("urls", F.array("start"), visit_next)
    path_urls = F.transform(path_indexes, lambda index: F.element_at("urls", index))
    return (
        links.groupBy("crawl_id")
        .agg(F.collect_list(F.struct("url", "next_url")).alias("pages"))
        .withColumn("urls", F.col("pages.url"))
        .withColumns(
            {
                "start": index_of(F.lit(start_url)),
                "targets": F.transform("pages.next_url", index_of),
            }
        )
        .filter(F.col("start").isNotNull())
        .select("crawl_id", F.posexplode(path_urls).alias("steps", "url"))
        .select(*PAGE_KEY, (F.col("steps") + 1).alias("page_position"))
    )


def _traverse_by_pointer_doubling(links: DataFrame, start_url: str) -> DataFrame:
    """Traverse a chain of n pages in log2(n) iterations, without loading a whole crawl into one task.

    Before each iteration, ``reached`` holds the first ``stride`` URLs of every chain, and ``jumps`` maps
    each page to the URL ``stride`` links ahead. A URL revisited in a cycle keeps its first position.
    """
    position = F.col("page_position")
    jumps = links.filter(F.col("next_url").isNotNull())
    reached = links.filter(F.col("url") == start_url).select(
        *PAGE_KEY, F.lit(1).alias("page_position")
    )
    frontier, stride = reached, 1
    while not frontier.isEmpty():
        jump_targets = reached.join(jumps, list(PAGE_KEY)).select(
            "crawl_id",
            F.col("next_url").alias("url"),
            (position + stride).alias("page_position"),
        )
        next_reached = (
            reached.unionByName(jump_targets)
            .groupBy(*PAGE_KEY)
            .agg(F.min(position).alias("page_position"))
        )
        first_hop = jumps.withColumnRenamed("next_url", "via")
        second_hop = jumps.withColumnRenamed("url", "via")
        next_jumps = join_lookup(
            first_hop, second_hop, ["crawl_id", "via"], "inner"
        ).drop("via")
        reached, jumps = run_concurrently(
            links.sparkSession,
            partial(materialize, next_reached),
            partial(materialize, next_jumps),
        )
        stride *= 2
        frontier = reached.filter(position == stride)
    return semi_join(reached, links, *PAGE_KEY, unique=True)


def with_end_reason(links: DataFrame, positions: DataFrame) -> DataFrame:
    """Return every page with its position, setting ``end_reason`` on each crawl's last reached page."""
    position = F.col("page_position")
    next_positions = positions.select(
        "crawl_id", F.col("url").alias("next_url"), position.alias("next_position")
    )
    end_reason = (
        F.when(position.isNull(), None)
        .when(F.col("failed"), "failed")
        .when(F.col("next_url").isNull(), "complete")
        .when(F.col("next_position").isNull(), "missing_page")
        .when(F.col("next_position") <= position, "loop")
    )
    links_with_positions = join_lookup(
        links.join(positions, list(PAGE_KEY), "left"),
        next_positions,
        ["crawl_id", "next_url"],
    )
    return links_with_positions.select(
        *PAGE_KEY, position, end_reason.alias("end_reason"), "form_count"
    )


def get_reached_forms(entries: DataFrame, positions: DataFrame) -> DataFrame:
    """Return the forms on reached pages. ``page_position`` and ``entry_position`` define the catalog order."""
    return entries.filter("is_form").join(positions, list(PAGE_KEY))


def with_form_position(forms: DataFrame) -> DataFrame:
    """Assign each crawl's reached forms a 1-based ``form_position`` in catalog order."""
    ordered = OrderedGroups.by_position(
        forms, ["crawl_id"], "page_position", "entry_position", width=1024
    )
    numbered = ordered.with_sum_before("earlier", F.lit(1)).rows
    return numbered.select(
        "crawl_id", (F.col("earlier") + 1).alias("form_position"), *FORM_COLUMNS
    )


def get_latest_forms(
    forms: DataFrame, n: int, catalog_order: Sequence[str]
) -> DataFrame:
    """Return each crawl's ``n`` latest forms by ``updated_at``, compared as text. Break ties by catalog order."""
    order_by = [null_to_empty("updated_at").desc(), *catalog_order]
    latest_forms = top_n_per_key(forms, ["crawl_id"], order_by, n, "recency_rank")
    return latest_forms.select(
        "crawl_id", "recency_rank", "form_id", "name", "updated_at"
    )


def match_keywords(name: Column | str, keywords: Sequence[str] = KEYWORDS) -> Column:
    """Return an array of the keywords that are case-insensitive substrings of ``name``."""
    lowercase_name = F.lower(name)
    return F.array_compact(
        F.array(
            *(
                F.when(lowercase_name.contains(keyword.lower()), keyword)
                for keyword in keywords
            )
        )
    )


def filter_by_keywords(
    forms: DataFrame, keywords: Sequence[str] = KEYWORDS
) -> DataFrame:
    """Return the forms whose name contains a keyword, with the matches in a ``keywords`` column."""
    return with_column_no_pushdown(
        forms, "keywords", match_keywords("name", keywords)
    ).filter(F.size("keywords") > 0)


def build_form_coverage(
    forms: DataFrame,
    registry: DataFrame,
    staged: DataFrame,
    keywords: Sequence[str] = KEYWORDS,
) -> DataFrame:
    """Return one row per form in the catalog, registry or staging, with its status in each source."""

    def drop_null_form_ids(df: DataFrame) -> DataFrame:
        return df.filter(F.col("form_id").isNotNull())

    latest_forms = keep_max_per_key(
        drop_null_form_ids(forms),
        ["form_id"],
        ["fetched_at_utc", *PAGE_KEY, "entry_position"],
    )
    catalog_forms = latest_forms.select(
        "form_id",
        "name",
        F.col("status").alias("catalog_status"),
        F.lit(True).alias("in_catalog"),
    )
    registered_forms = registry.groupBy("form_id").agg(
        F.lit(True).alias("registered"), F.bool_or("is_active").alias("active")
    )
    staged_counts = (
        drop_null_form_ids(staged)
        .groupBy("form_id")
        .agg(F.count("*").alias("staged_count"))
    )
    return (
        catalog_forms.join(registered_forms, "form_id", "full")
        .join(staged_counts, "form_id", "full")
        .fillna(
            {
                "in_catalog": False,
                "registered": False,
                "active": False,
                "staged_count": 0,
            }
        )
        .withColumn(
            "needs_review",
            ~F.col("active") & (F.size(match_keywords("name", keywords)) > 0),
        )
    )
