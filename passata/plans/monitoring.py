"""Jobs that monitor the loaders and the nightly run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passata.errors import NoLogFileError
from passata.operators import run_events, run_logs
from passata.sources.files import read_log_folder
from passata.sources.warehouse import Warehouse

STATUS_TABLE = "run_status"


def run_log_state(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``run_log``: the current state of each loader run, derived from its start and finish events."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    return warehouse.replace(
        "run_log", run_events.compute_run_states(warehouse.read("run_events"))
    )


def process_run_health(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate runs, failures, hung runs, run time and loaded rows by process and month."""
    return run_events.aggregate_monthly_health(
        Warehouse(spark, input_dir, output_dir).read("run_events")
    )


def run_status_history(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    log_dir: str | None = None,
) -> DataFrame:
    """Write ``run_status_history``: the timestamps, step outcomes and last message of every run log."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    return warehouse.replace(
        "run_status_history",
        run_logs.parse_run_statuses(_read_logs(warehouse, log_dir)),
    )


def latest_run_status_load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    log_dir: str | None = None,
    status_table: str = STATUS_TABLE,
) -> DataFrame:
    """Append the latest run log's status row to the status table and return it."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    logs = run_logs.filter_log_files(_read_logs(warehouse, log_dir))
    # Look up the path first to avoid reading the contents of every older log.
    latest_log = (
        logs.orderBy(F.desc("modified_at_utc"), F.desc("file_path"))
        .select("file_path")
        .first()
    )
    if latest_log is None:
        raise NoLogFileError(
            f"there is no log file in {log_dir or warehouse.input_path('run_log_files')}"
        )
    return warehouse.append(
        status_table,
        run_logs.parse_run_statuses(
            logs.filter(F.col("file_path") == latest_log.file_path)
        ),
    )


def run_step_sections(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    log_dir: str | None = None,
) -> DataFrame:
    """Derive each step's status in every run from its own log section, which exposes masked failures."""
    return run_logs.parse_step_sections(
        _read_logs(Warehouse(spark, input_dir, output_dir), log_dir)
    )


def step_status_counts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    log_dir: str | None = None,
) -> DataFrame:
    """Count the outcomes of each step and of the whole nightly run by month."""
    return run_logs.count_monthly_outcomes(
        _read_logs(Warehouse(spark, input_dir, output_dir), log_dir)
    )


def _read_logs(warehouse: Warehouse, log_dir: str | None) -> DataFrame:
    """Read the text files under ``log_dir`` if given, otherwise the ``run_log_files`` table."""
    return (
        read_log_folder(warehouse.spark, log_dir)
        if log_dir
        else warehouse.read("run_log_files")
    )
