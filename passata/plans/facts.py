"""Jobs that transform staged responses into the drum and fact tables used by reports."""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passata.concurrency import run_concurrently
from passata.operators import drums, facts, pivot
from passata.operators.merge import ACTION_COL, INSERT, UPDATE
from passata.operators.registry import DRUM_AREA, SHIFT_AREA
from passata.operators.responses import parse_responses_strict
from passata.plans.fact_tables import (
    refresh_all_facts,
    refresh_drums,
    refresh_intake_facts,
    read_staged_rows,
)
from passata.plans.forms import resolve_forms
from passata.scratch import materialize
from passata.sources.details import get_valid_details
from passata.sources.schemas import HEADER_COLUMNS
from passata.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def intake_fact_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert one fact row per staged delivery into ``intake_facts`` and return the upserted rows."""
    return refresh_intake_facts(Warehouse(spark, input_dir, output_dir)).changes


def stage_to_fact_refresh(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the intake, drum, shift and field facts and return counts of rows written per table and form."""
    common_columns = ("form_id", "submission_id", "created_at_utc", ACTION_COL)
    changes = (
        result.changes.select(F.lit(result.name).alias("fact_table"), *common_columns)
        for result in refresh_all_facts(Warehouse(spark, input_dir, output_dir))
    )
    return (
        reduce(DataFrame.unionByName, changes)
        .groupBy("fact_table", "form_id")
        .agg(
            F.count_distinct("submission_id").alias("submissions"),
            F.count_if(F.col(ACTION_COL) == INSERT).alias("rows_inserted"),
            F.count_if(F.col(ACTION_COL) == UPDATE).alias("rows_updated"),
            F.max("created_at_utc").alias("latest_created_at"),
        )
    )


def drum_table_build(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    form_ids: Sequence[int] | None = None
) -> DataFrame:
    """Upsert one wide row per staged drum into ``staged_drums`` and return the whole table."""
    tables = Warehouse(spark, input_dir, output_dir)
    result, (header_count, response_count) = run_concurrently(
        spark,
        lambda: refresh_drums(tables, form_ids=form_ids).report(),
        lambda: [
            df.count()
            for df in read_staged_rows(
                tables, resolve_forms(tables, DRUM_AREA, form_ids)
            )
        ],
    )
    log.info(
        "built %d drums from %d headers and %d responses",
        result.counts.total(),
        header_count,
        response_count,
    )
    return result.table.drop("loaded_at_utc")


def drum_header_pivot(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pivot the seven shift fields of each staged drum submission into typed columns."""
    tables = Warehouse(spark, input_dir, output_dir)
    shifts = drums.pivot_shift_fields(
        *read_staged_rows(tables, resolve_forms(tables, DRUM_AREA))
    )
    return shifts.select(
        "submission_id", "form_id", *pivot.get_field_columns(drums.SHIFT_FIELDS)
    )


def drum_group_pivot(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pivot the eleven drum fields into one row per repeat group of the staged drum submissions."""
    tables = Warehouse(spark, input_dir, output_dir)
    return drums.get_groups_with_header(
        *read_staged_rows(tables, resolve_forms(tables, DRUM_AREA))
    )


def landed_drum_rows(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``landed_drums``, one wide row per drum, directly from landed details without staging."""
    tables = Warehouse(spark, input_dir, output_dir)
    details = resolve_forms(tables, DRUM_AREA).filter(
        get_valid_details(tables.read("submission_details"))
    )
    response_columns = (
        "response_id",
        "label",
        "multi_key",
        "value_text",
        "value_numeric",
    )
    responses = materialize(
        parse_responses_strict(details).select(*HEADER_COLUMNS, *response_columns)
    )
    return tables.replace(
        "landed_drums",
        drums.build_drum_rows(responses.select(*HEADER_COLUMNS).distinct(), responses),
    )


def drum_shift_production(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate drums filled, paste weight and bad lid seals by day and shift."""
    return drums.aggregate_shift_production(
        Warehouse(spark, input_dir, output_dir).read("staged_drums")
    )


def shift_report_totals(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate fruit processed, paste produced, broken bins and downtime by day from staged shift reports."""
    tables = Warehouse(spark, input_dir, output_dir)
    responses = resolve_forms(tables, SHIFT_AREA).filter(
        tables.read("staged_responses")
    )
    return facts.aggregate_daily_shift_totals(facts.shift_reports(responses))


def downtime_by_reason(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate shift report downtime by month and reason: stop count, minutes and share of the total."""
    tables = Warehouse(spark, input_dir, output_dir)
    return facts.aggregate_monthly_downtime(
        resolve_forms(tables, SHIFT_AREA).filter(tables.read("staged_responses"))
    )
