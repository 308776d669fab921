"""Nightly orchestration: run the three loaders and the manager's report, writing a log and a status row."""

import logging
from collections.abc import Callable
from dataclasses import dataclass, field, replace
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from passata.errors import JobError, format_error
from passata.functions.utc import timestamp_literal
from passata.operators import run_logs
from passata.operators.evaluation import create_single_row_df
from passata.operators.registry import DRUM_PROCESS, INTAKE_PROCESS, SHIFT_PROCESS
from passata.operators.run_events import FAILED, SUCCESS
from passata.operators.run_logs import NOT_RUN
from passata.operators.watermarks import IncrementalPolicy
from passata.plans.drum_loaders import ReloadSettings, reload_from_watermark
from passata.plans.fact_tables import refresh_all_facts
from passata.plans.loaders import INTAKE_SETTINGS, SHIFT_SETTINGS, load_from_watermark
from passata.plans.manager_reports import write_factory_report
from passata.plans.merge_batch import MergeSettings
from passata.plans.monitoring import STATUS_TABLE
from passata.sinks.journal import Journal, format_metrics_line, format_time_line
from passata.sinks.upserts import Merged
from passata.sources.schemas import RUN_COUNTERS
from passata.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_JOURNAL_COLUMNS = (
    ("step_no", "int"),
    ("step_name", "string"),
    *(
        (name, "bigint")
        for name in (*RUN_COUNTERS, "responses_deleted", "submission_errors")
    ),
    ("watermark", "timestamp"),
)


@dataclass(frozen=True)
class _StepOutcome:
    status: str
    # The step's metrics, written to the log.
    figures: dict[str, object] = field(default_factory=dict)
    # A loader's merge result for each staging table, keyed by the summary column for that table's row count.
    merges: dict[str, Merged] = field(default_factory=dict)
    error: Exception | None = None


@dataclass(frozen=True)
class _Step:
    name: str
    run: Callable[[], _StepOutcome]


def daily_factory_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    report_date: date | None = None,
    hold_for_retries: bool = False,
    refresh_facts: bool = False,
    raise_on_failure: bool = False,
) -> DataFrame:
    """Run the intake, drum and shift loads and the report in order, stopping at the first failure.

    Returns each step's status with the staging row counts and the watermark after it. The log is persisted
    line by line, and its status row is written even if a step fails. Unexpected errors are then re-raised;
    with ``raise_on_failure``, so are expected ones, such as a loader with no active forms. With
    ``refresh_facts``, each loader also rebuilds the facts for its submissions so the report includes them.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    steps = _build_steps(warehouse, report_date, hold_for_retries, refresh_facts)
    return _summary(
        spark, steps, _run_steps(warehouse, steps, Journal(warehouse), raise_on_failure)
    )


def nightly_run_journal(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    report_date: date | None = None,
    hold_for_retries: bool = False,
    refresh_facts: bool = False,
    raise_on_failure: bool = False,
) -> DataFrame:
    """Run the nightly pipeline and return the counters and watermark logged for each completed loader."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    journal = Journal(warehouse)
    _run_steps(
        warehouse,
        _build_steps(warehouse, report_date, hold_for_retries, refresh_facts),
        journal,
        raise_on_failure,
    )
    return journal.figures(_JOURNAL_COLUMNS).dropna(subset="submissions_fetched")


def _build_steps(
    warehouse: Warehouse,
    report_date: date | None,
    hold_for_retries: bool,
    refresh_facts: bool,
) -> list[_Step]:
    policy = IncrementalPolicy(hold_for_retries=hold_for_retries)
    post_load = refresh_all_facts if refresh_facts else None

    def run_merge_load(process: str, settings: MergeSettings) -> _StepOutcome:
        load = load_from_watermark(
            warehouse, process, replace(settings, post_load=post_load), policy
        )
        return _build_load_outcome(
            load.headers, load.responses, **load.run.counters, watermark=load.watermark
        )

    def reload_drums() -> _StepOutcome:
        load, control = reload_from_watermark(
            warehouse, ReloadSettings(post_load=post_load), policy
        )
        counters = load.counters()
        counters["responses_fetched"] = counters["responses_inserted"]
        return _build_load_outcome(
            load.headers, load.responses, **counters, watermark=control.watermark_after
        )

    def write_report() -> _StepOutcome:
        write_factory_report(warehouse, report_date)
        return _StepOutcome(SUCCESS, {"sent": "no"})

    return [
        _Step("intake", partial(run_merge_load, INTAKE_PROCESS, INTAKE_SETTINGS)),
        _Step("drum_fill", reload_drums),
        _Step("shift_report", partial(run_merge_load, SHIFT_PROCESS, SHIFT_SETTINGS)),
        _Step("report", write_report),
    ]


def _build_load_outcome(
    headers: Merged, responses: Merged, **metrics: object
) -> _StepOutcome:
    return _StepOutcome(
        SUCCESS, metrics, {"submission_rows": headers, "response_rows": responses}
    )


def _run_steps(
    warehouse: Warehouse, steps: list[_Step], journal: Journal, raise_on_failure: bool
) -> list[_StepOutcome]:
    journal.write(format_time_line(run_logs.START_TIME_MARKER))
    outcomes, failure = [], None
    for number, (step, markers) in enumerate(
        zip(steps, run_logs.STEPS, strict=True), start=1
    ):
        outcome = (
            _StepOutcome(NOT_RUN)
            if failure
            else _run_step(number, step, markers, journal)
        )
        failure = failure or outcome.error
        outcomes.append(outcome)
    journal.write(
        run_logs.FAILED_MARKER if failure else run_logs.COMPLETED_MARKER,
        format_time_line(run_logs.END_TIME_MARKER),
    )

    warehouse.append(STATUS_TABLE, run_logs.parse_run_statuses(journal.as_log_file()))
    if failure and (raise_on_failure or not isinstance(failure, JobError)):
        raise failure
    return outcomes


def _run_step(
    number: int, step: _Step, markers: run_logs.Step, journal: Journal
) -> _StepOutcome:
    journal.write(markers.start_marker)
    try:
        outcome = step.run()
    except Exception as error:
        log.error("step %s failed: %s", step.name, format_error(error))
        journal.write(format_error(error))
        return _StepOutcome(FAILED, error=error)
    metrics = {"step_no": number, "step_name": step.name, **outcome.figures}
    journal.write(
        f"{step.name} is written [marker: {markers.success_marker}]",
        format_metrics_line(metrics),
    )
    return outcome


def _summary(
    spark: SparkSession, steps: list[_Step], outcomes: list[_StepOutcome]
) -> DataFrame:
    """Return one row per step.

    Staging tables are counted once, after the first loader; later loaders add their net row count change.
    """
    step_dfs = []
    row_counts = dict.fromkeys(("submission_rows", "response_rows"))
    for number, (step, outcome) in enumerate(
        zip(steps, outcomes, strict=True), start=1
    ):
        for name, merged in outcome.merges.items():
            row_count = row_counts[name]
            row_counts[name] = (
                merged.table.agg(F.count("*")).scalar()
                if row_count is None
                else row_count + merged.growth
            )
        step_dfs.append(_build_outcome_row(spark, number, step, outcome, row_counts))
    return reduce(DataFrame.unionByName, step_dfs)


def _build_outcome_row(
    spark: SparkSession,
    number: int,
    step: _Step,
    outcome: _StepOutcome,
    sizes: dict[str, Column | None],
) -> DataFrame:
    """Build a step's summary row. It is evaluated lazily, but against the staging snapshot from the run."""
    return create_single_row_df(
        spark,
        step_no=F.lit(number),
        step_name=F.lit(step.name),
        step_status=F.lit(outcome.status),
        **{
            name: F.when(F.lit(outcome.status == SUCCESS), row_count).cast("bigint")
            for name, row_count in sizes.items()
        },
        watermark=timestamp_literal(outcome.figures.get("watermark")),
    )
