"""Streaming aggregation of intake loads."""

from pyspark.sql import DataFrame, SparkSession

from passata.operators import intake
from passata.sinks.upserts import upsert_into
from passata.sources.warehouse import Warehouse
from passata.streaming.runner import (
    DEFAULT_STREAM_SETTINGS,
    StreamSettings,
    StreamRunner,
)

_METRIC_COLUMNS = (
    "total_loads_received",
    "total_net_weight_kg",
    "rotten_damaged_weight_kg",
    "total_value_usd",
    "avg_brix",
    "exception_loads",
)


def stream_daily_intake_totals(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    pace: StreamSettings = DEFAULT_STREAM_SETTINGS
) -> DataFrame:
    """Update ``daily_intake_totals`` as loads arrive. A late load updates its day's totals, however old.

    Running totals are kept in the state store. No watermark is needed, as the state is one row per day.
    The stream reads only loads in the input directory. Facts rebuilt by jobs replace earlier rows,
    which a running total cannot retract; ``intake_daily_summary`` covers those.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    runner = StreamRunner(warehouse, "daily_intake_totals", pace)
    totals = intake.aggregate_daily_measures(
        runner.read("intake_facts"), *_METRIC_COLUMNS
    )

    def process_batch(updated_totals: DataFrame) -> None:
        upsert_into(
            warehouse,
            "daily_intake_totals",
            runner.settle(updated_totals),
            ["report_date"],
        )

    runner.run(totals, process_batch, output_mode="update")
    return warehouse.read("daily_intake_totals", like=totals)
