"""Measures for the daily intake report, computed over any grouping of the delivered loads."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from passata.functions.reuse import built_once
from passata.functions.text import trim_to_empty
from passata.operators.joins import join_lookup
from passata.operators.sequences import OrderedGroups

NET_WEIGHT_COL = "weighbridge_net_weight_kg"
ROTTEN_WEIGHT_COL = "rotten_damaged_weight_kg"
ROTTEN_PCT_COL = "rotten_damaged_pct"
BRIX_COL = "good_quality_brix"
PH_COL = "good_quality_ph"
TOTAL_VALUE_COL = "usd_total_value"
PRICE_COL = "price_per_kg"

# A load is flagged as an exception at or above this rotten percentage, or below this Brix (sugar content).
HIGH_ROTTEN_PCT = 10
LOW_BRIX = 12

TOTAL_MEASURES = ("total_loads_received", "total_net_weight_kg", "total_value_usd")
SUMMARY_MEASURES = (*TOTAL_MEASURES, "avg_price_per_kg", "avg_brix", "avg_ph")
QUALITY_MEASURES = (
    "acceptable_weight_kg",
    ROTTEN_WEIGHT_COL,
    "total_weight_kg",
    "acceptable_pct",
    ROTTEN_PCT_COL,
    "total_value_usd",
)
EXCEPTION_COUNTS = (
    "high_rotten_loads",
    "low_brix_loads",
    "missing_net_weight",
    "missing_total_value",
)
EXCEPTION_COLUMNS = (
    *(
        "submission_id",
        "submission_number",
        "submission_name",
        "load_number",
        "grower_name",
        "farm_name",
    ),
    *(
        NET_WEIGHT_COL,
        ROTTEN_WEIGHT_COL,
        ROTTEN_PCT_COL,
        BRIX_COL,
        PH_COL,
        TOTAL_VALUE_COL,
        "exception_reason",
    ),
)


def _build_exception_rules() -> list[tuple[str, str, Column]]:
    """Return the exception rules in priority order as (count column name, reason, condition) tuples."""
    return [
        (
            "high_rotten_loads",
            "High rotten %",
            F.col(ROTTEN_PCT_COL) >= HIGH_ROTTEN_PCT,
        ),
        ("low_brix_loads", "Low brix", F.col(BRIX_COL) < LOW_BRIX),
        ("missing_net_weight", "Missing net weight", F.col(NET_WEIGHT_COL).isNull()),
        ("missing_total_value", "Missing total value", F.col(TOTAL_VALUE_COL).isNull()),
    ]


def exception_reason() -> Column:
    """Return the reason of the first exception rule that a load matches, or null if none match."""
    return F.coalesce(
        *(
            F.when(condition, reason)
            for _, reason, condition in _build_exception_rules()
        )
    )


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null unless the denominator is positive."""
    return F.when(denominator > 0, numerator * 100 / denominator)


def with_acceptable_weight(loads: DataFrame) -> DataFrame:
    """Add the non-rotten weight and its percentage. Neither is clamped, so data entry errors stay visible."""
    acceptable_weight = F.zeroifnull(NET_WEIGHT_COL) - F.zeroifnull(ROTTEN_WEIGHT_COL)
    return loads.withColumns(
        {
            "acceptable_weight_kg": acceptable_weight,
            "acceptable_pct": percentage(acceptable_weight, F.col(NET_WEIGHT_COL)),
        }
    )


def filter_dated_loads(loads: DataFrame) -> DataFrame:
    """Keep the loads that have an intake date, and derive ``report_date`` and ``intake_month`` from it."""
    intake_date = F.col("intake_date")
    return loads.filter(intake_date.isNotNull()).withColumns(
        {"report_date": intake_date, "intake_month": F.trunc(intake_date, "month")}
    )


def get_measures(*names: str) -> list[Column]:
    """Return the named aggregate expressions.

    Sums treat nulls as 0 and averages ignore them. On empty input, ``total_loads_received`` and
    ``exception_loads`` are 0 and all other measures are null.
    """
    return [_build_aggregates()[name].alias(name) for name in names]


@built_once
def _build_aggregates() -> dict[str, Column]:
    net_weight = F.sum(F.zeroifnull(NET_WEIGHT_COL))
    rotten_weight = F.sum(F.zeroifnull(ROTTEN_WEIGHT_COL))
    return {
        "total_loads_received": F.count("*"),
        "total_net_weight_kg": net_weight,
        "total_weight_kg": net_weight,
        "total_value_usd": F.sum(F.zeroifnull(TOTAL_VALUE_COL)),
        "avg_price_per_kg": F.avg(PRICE_COL),
        "avg_brix": F.avg(BRIX_COL),
        "avg_ph": F.avg(PH_COL),
        "acceptable_weight_kg": net_weight - rotten_weight,
        "acceptable_pct": percentage(net_weight - rotten_weight, net_weight),
        ROTTEN_WEIGHT_COL: rotten_weight,
        ROTTEN_PCT_COL: percentage(rotten_weight, net_weight),
        **{
            name: F.sum(F.when(condition, 1).otherwise(0))
            for name, _, condition in _build_exception_rules()
        },
        "exception_loads": F.count(exception_reason()),
    }


def aggregate_daily_measures(loads: DataFrame, *names: str) -> DataFrame:
    """Compute the named measures (see :func:`get_measures`) for each day with at least one load."""
    return filter_dated_loads(loads).groupBy("report_date").agg(*get_measures(*names))


def exceptions(loads: DataFrame) -> DataFrame:
    """Return the dated loads flagged for manager review, each with its highest-priority exception reason."""
    loads_with_reason = filter_dated_loads(loads).withColumn(
        "exception_reason", exception_reason()
    )
    return loads_with_reason.filter(F.col("exception_reason").isNotNull()).select(
        "report_date", *EXCEPTION_COLUMNS
    )


def with_exception_rank(flagged_loads: DataFrame) -> DataFrame:
    """Rank each day's exceptions by submission number (as text, nulls first), then by submission id."""
    # Wrapping the sort key in a struct makes the join null-safe and sorts null submission numbers first.
    loads_with_key = flagged_loads.withColumn(
        "place", F.struct("submission_number", "submission_id")
    )
    key_counts = loads_with_key.groupBy("report_date", "place").count()
    ranked = OrderedGroups.by_range(
        key_counts, ["report_date"], ["place"]
    ).with_sum_before("earlier", F.col("count"))
    return join_lookup(
        loads_with_key, ranked.rows, ["report_date", "place"], "inner"
    ).select(
        "report_date", (F.col("earlier") + 1).alias("list_position"), *EXCEPTION_COLUMNS
    )


def build_grower_scorecard(loads: DataFrame) -> DataFrame:
    """Return monthly measures per grower, ranked within each month by descending number of exception loads."""
    grower_months = (
        filter_dated_loads(loads)
        .groupBy("intake_month", F.lower(trim_to_empty("grower_name")).alias("grower"))
        .agg(
            *get_measures(
                *TOTAL_MEASURES, "acceptable_pct", "avg_brix", "exception_loads"
            )
        )
        .withColumnsRenamed(
            {
                "total_loads_received": "load_count",
                "total_net_weight_kg": "net_weight_kg",
            }
        )
    )
    # Each window partition holds only a month's distinct exception counts: at most about sqrt(2n) rows for n loads.
    rank_keys = ["intake_month", "exception_loads"]
    rank_window = Window.partitionBy("intake_month").orderBy(F.desc("exception_loads"))
    rank = F.sum("count").over(rank_window) - F.col("count") + 1
    ranks = (
        grower_months.groupBy(*rank_keys)
        .count()
        .select(*rank_keys, rank.cast("int").alias("exception_rank"))
    )
    return join_lookup(grower_months, ranks, rank_keys).select(
        *grower_months.columns, "exception_rank"
    )
