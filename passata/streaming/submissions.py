"""Streaming jobs that process submission list pages."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from passata.concurrency import run_concurrently
from passata.functions.utc import collected_instant, timestamp_literal
from passata.operators import submissions
from passata.operators.dedupe import keep_min_per_key
from passata.operators.joins import find_new_rows
from passata.operators.merge import with_load_time
from passata.sinks.upserts import append_if_not_empty, insert_missing, upsert_into
from passata.sources import details, pages
from passata.sources.pages import PAGE_KEY, LIST_ENTRY_ORDER
from passata.sources.schemas import HEADER_COLUMNS
from passata.sources.warehouse import Warehouse
from passata.streaming.runner import (
    DEFAULT_STREAM_SETTINGS,
    StreamSettings,
    StreamRunner,
    filter_newer_rows,
)

_PAIR_COLUMNS = (
    *PAGE_KEY,
    "fetch_id",
    "submission_id",
    "listed_at_utc",
    "fetched_at_utc",
    "response_count",
)


def stream_submission_upsert(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    pace: StreamSettings = DEFAULT_STREAM_SETTINGS,
) -> DataFrame:
    """Keep ``staged_submissions`` at each submission's last sighting, in whatever order pages land.

    ``applied_sightings`` remembers which sighting a header came from, so a late page cannot undo it.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    runner = StreamRunner(warehouse, "submission_upsert", pace)
    entries = pages.extract_matching_entries(runner.read("submission_pages"))
    stream = submissions.drop_null_creation_times(
        submissions.drop_null_ids(entries)
    ).select(*HEADER_COLUMNS, *LIST_ENTRY_ORDER)
    version_columns = ["submission_id", *LIST_ENTRY_ORDER]

    def read_applied_versions() -> DataFrame:
        return warehouse.read("applied_sightings", like=stream.select(version_columns))

    def process_batch(batch: DataFrame) -> None:
        latest = runner.settle(submissions.get_latest_list_entries(batch))
        updates = filter_newer_rows(
            latest, read_applied_versions(), "submission_id", LIST_ENTRY_ORDER
        )
        headers = with_load_time(updates.select(*HEADER_COLUMNS))
        warehouse.publish_together(
            lambda: upsert_into(
                warehouse, "staged_submissions", headers, ["submission_id"]
            ),
            lambda: upsert_into(
                warehouse,
                "applied_sightings",
                updates.select(version_columns),
                ["submission_id"],
            ),
        )

    runner.run(stream, process_batch)
    last_seen = read_applied_versions().select(
        "submission_id", F.col("fetched_at_utc").alias("last_seen_at")
    )
    return (
        warehouse.read("staged_submissions")
        .select(*HEADER_COLUMNS)
        .join(last_seen, "submission_id", "left")
    )


def stream_new_submissions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    pace: StreamSettings = DEFAULT_STREAM_SETTINGS,
) -> DataFrame:
    """Append each unstaged submission to ``new_submissions`` exactly once, when it is first seen."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    runner = StreamRunner(warehouse, "new_submissions", pace)
    entries = pages.extract_matching_entries(runner.read("submission_pages"))
    stream = submissions.filter_valid_ids(entries).select(
        *HEADER_COLUMNS, *LIST_ENTRY_ORDER
    )
    columns = [*HEADER_COLUMNS, *PAGE_KEY]

    def process_batch(batch: DataFrame) -> None:
        earliest = runner.settle(
            keep_min_per_key(batch, ["submission_id"], LIST_ENTRY_ORDER).select(columns)
        )
        unstaged = runner.settle(
            find_new_rows(
                earliest, warehouse.read("staged_submissions"), "submission_id"
            )
        )
        insert_missing(warehouse, "new_submissions", unstaged, ["submission_id"])

    runner.run(stream, process_batch)
    return warehouse.read("new_submissions", like=stream.select(columns))


def stream_list_detail_match(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    max_delay: timedelta = timedelta(hours=6),
    pace: StreamSettings = DEFAULT_STREAM_SETTINGS,
) -> DataFrame:
    """Join list entries to details fetched up to ``max_delay`` later and append the pairs to ``list_detail_pairs``.

    Both sides are stored in narrow state tables. Each micro-batch joins its new entries to all fetches in range,
    and its new fetches to previously seen entries, so each pair is emitted once, whichever side arrives late.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    runner = StreamRunner(warehouse, "list_detail_match", pace)
    entries = pages.extract_matching_entries(runner.read("submission_pages"))
    listing_stream = submissions.filter_valid_ids(entries).select(
        *PAGE_KEY, "submission_id", F.col("fetched_at_utc").alias("listed_at_utc")
    )
    fetch_stream = details.parse_usable_fetches(
        runner.read("submission_details")
    ).select(
        "fetch_id",
        "submission_id",
        "fetched_at_utc",
        details.response_count().alias("response_count"),
    )

    def process_batch(batch: DataFrame) -> None:
        df = runner.settle(batch.distinct())
        is_fetch = F.col("fetch_id").isNotNull()
        listings = df.filter(~is_fetch).select(listing_stream.columns)
        fetches = df.filter(is_fetch).select(fetch_stream.columns)
        seen_listings = warehouse.read("seen_list_rows", like=listing_stream)
        seen_fetches = warehouse.read("seen_fetches", like=fetch_stream)
        with warehouse.atomically():
            new_listings, new_fetches = run_concurrently(
                spark,
                lambda: insert_missing(
                    warehouse, "seen_list_rows", listings, [*PAGE_KEY, "submission_id"]
                ),
                lambda: insert_missing(
                    warehouse, "seen_fetches", fetches, ["fetch_id"]
                ),
            )
            seen_fetches = _filter_time_range(
                seen_fetches,
                "fetched_at_utc",
                new_listings.select("listed_at_utc"),
                max_delay,
            )
            seen_listings = _filter_time_range(
                seen_listings,
                "listed_at_utc",
                new_fetches.select("fetched_at_utc"),
                max_delay,
            )
            pairs = _join_listings_to_fetches(
                new_listings, seen_fetches.unionByName(new_fetches), max_delay
            )
            append_if_not_empty(
                warehouse,
                "list_detail_pairs",
                pairs.unionByName(
                    _join_listings_to_fetches(seen_listings, new_fetches, max_delay)
                ),
            )

    stream = listing_stream.unionByName(fetch_stream, allowMissingColumns=True).select(
        *_PAIR_COLUMNS
    )
    runner.run(stream, process_batch)
    return warehouse.read("list_detail_pairs", like=stream)


def _filter_time_range(
    history: DataFrame, column: str, timestamps: DataFrame, margin: timedelta
) -> DataFrame:
    """Filter ``history`` to the range of ``timestamps`` plus or minus ``margin``, using predicate pushdown."""
    (timestamp_column,) = timestamps.columns
    start, end = map(
        collected_instant,
        timestamps.agg(F.min(timestamp_column), F.max(timestamp_column)).first(),
    )
    if start is None:
        return history.limit(0)
    return history.filter(
        F.col(column).between(
            timestamp_literal(start - margin), timestamp_literal(end + margin)
        )
    )


def _join_listings_to_fetches(
    listings: DataFrame, fetches: DataFrame, max_delay: timedelta
) -> DataFrame:
    """Range join on ID and time bucket, so a submission listed for months is compared only with nearby fetches."""
    max_delay_micros = max_delay // timedelta(microseconds=1)
    listed_at = F.unix_micros("listed_at_utc")
    fetched_at = F.unix_micros("fetched_at_utc")

    def floor_to_bucket(micros: Column) -> Column:
        return micros - F.pmod(micros, F.lit(max_delay_micros + 1))

    buckets = F.array_distinct(
        F.array(
            floor_to_bucket(listed_at), floor_to_bucket(listed_at + max_delay_micros)
        )
    )
    return (
        listings.withColumn("slot", F.explode(buckets))
        .join(
            fetches.withColumn("slot", floor_to_bucket(fetched_at)),
            ["submission_id", "slot"],
        )
        .filter((fetched_at - listed_at).between(0, max_delay_micros))
        .select(*_PAIR_COLUMNS)
    )
