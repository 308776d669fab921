"""Streaming jobs that load responses from submission details."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passata.functions.variants import is_valid_id
from passata.operators.dedupe import keep_max_per_key
from passata.operators.joins import join_lookup
from passata.operators.responses import TYPED_COLUMNS, parse_elements_lenient
from passata.plans.drum_loaders import reload_responses
from passata.sinks.upserts import insert_missing, upsert_into
from passata.sources import details
from passata.sources.details import FETCH_COLUMNS, FETCH_ORDER
from passata.sources.warehouse import Warehouse
from passata.streaming.runner import (
    DEFAULT_STREAM_SETTINGS,
    StreamSettings,
    StreamRunner,
    filter_newer_rows,
)

_RESPONSE_VERSION_ORDER = (*FETCH_ORDER, "response_ordinal")
_ANSWER_COLUMNS = ("label", "value_text", *TYPED_COLUMNS, "multi_key")
_LIVE_COLUMNS = (
    "response_id",
    "submission_id",
    "fetch_id",
    "form_id",
    *_ANSWER_COLUMNS,
)
_STORED_COLUMNS = (*_LIVE_COLUMNS, "fetched_at_utc", "response_ordinal")


def stream_response_merge(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    pace: StreamSettings = DEFAULT_STREAM_SETTINGS
) -> DataFrame:
    """Upsert the latest fetched version of each response into ``live_responses``.

    Fetches that are unusable or have no form ID go to ``skipped_fetches``. An invalid response does not affect others.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    runner = StreamRunner(warehouse, "response_merge", pace)
    fetches = details.parse_fetches(runner.read("submission_details"))
    validated = details.with_failure_reason(fetches, check_responses=False)
    is_skipped = F.col("reason").isNotNull()
    # A skipped fetch is flattened to a single row that keeps its body, so one parse feeds both tables.
    routed = validated.withColumns(
        {
            "document": F.when(~is_skipped, F.col("document")),
            "skipped_body": F.when(is_skipped, F.col("body")),
        }
    )
    stream = parse_elements_lenient(routed).select(
        *_STORED_COLUMNS, "http_status", F.col("skipped_body").alias("body"), "reason"
    )

    def read_live_responses() -> DataFrame:
        return warehouse.read("live_responses", like=stream.select(*_STORED_COLUMNS))

    def upsert_responses(df: DataFrame) -> None:
        responses = df.filter(is_valid_id("response_id")).select(*_STORED_COLUMNS)
        latest = runner.settle(
            keep_max_per_key(responses, ["response_id"], _RESPONSE_VERSION_ORDER)
        )
        updates = filter_newer_rows(
            latest, read_live_responses(), "response_id", _RESPONSE_VERSION_ORDER
        )
        upsert_into(warehouse, "live_responses", updates, ["response_id"])

    def process_batch(batch: DataFrame) -> None:
        df = runner.settle(batch)
        warehouse.publish_together(
            lambda: upsert_responses(df),
            lambda: _quarantine_fetches(warehouse, "skipped_fetches", df),
        )

    runner.run(stream, process_batch)
    return read_live_responses().select(*_LIVE_COLUMNS)


def stream_response_reload(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    pace: StreamSettings = DEFAULT_STREAM_SETTINGS
) -> DataFrame:
    """Replace a submission's rows in ``staged_responses`` whenever a newer valid detail fetch arrives.

    ``applied_fetches`` tracks the fetch applied for each submission, even one with no responses, so a
    late-arriving fetch cannot restore deleted answers. Invalid fetches go to ``quarantined_fetches``.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    runner = StreamRunner(warehouse, "response_reload", pace)
    fetches = details.parse_fetches(runner.read("submission_details"))
    stream = details.with_failure_reason(fetches).select(
        *FETCH_COLUMNS, "form_id", "reason"
    )
    version_columns = ["submission_id", *FETCH_ORDER]

    def read_applied_versions() -> DataFrame:
        return warehouse.read("applied_fetches", like=stream.select(version_columns))

    def process_batch(batch: DataFrame) -> None:
        df = runner.settle(batch)
        latest = runner.settle(
            keep_max_per_key(
                df.filter(F.col("reason").isNull()), ["submission_id"], FETCH_ORDER
            )
        )
        updates = filter_newer_rows(
            latest.withColumnRenamed("body", "raw_json"),
            read_applied_versions(),
            "submission_id",
            FETCH_ORDER,
        )
        warehouse.publish_together(
            lambda: reload_responses(warehouse, updates),
            lambda: upsert_into(
                warehouse,
                "applied_fetches",
                updates.select(version_columns),
                ["submission_id"],
            ),
            lambda: _quarantine_fetches(warehouse, "quarantined_fetches", df),
        )

    runner.run(stream, process_batch)
    return join_lookup(
        warehouse.read("staged_responses"), read_applied_versions(), ["submission_id"]
    ).select(
        *("submission_id", "response_id", "response_ordinal", "form_id", "label"),
        *("value_text", "value_numeric", "multi_key", "fetch_id"),
    )


def _quarantine_fetches(warehouse: Warehouse, table: str, df: DataFrame) -> None:
    invalid_fetches = df.filter(F.col("reason").isNotNull()).select(
        *FETCH_COLUMNS, "reason"
    )
    insert_missing(
        warehouse, table, details.deduplicate_fetches(invalid_fetches), ["fetch_id"]
    )
