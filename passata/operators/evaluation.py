"""Helpers for evaluating column expressions."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def with_column_no_pushdown(rows: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, but block predicate pushdown so later filters do not recompute it.

    Catalyst pushes a filter below a projection by inlining the column's expression, which would
    re-parse a JSON body for every condition. It cannot do that through a generator. A generator
    also starts a new method in the generated code, and the JVM does not JIT-compile methods over 8000 bytes.
    """
    return rows.withColumn(name, F.explode(F.array(expr)))


def observe_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Return ``rows`` and an ``Observation`` that collects ``metrics`` during the write, avoiding a second scan.

    Write the returned DataFrame without further transformations: a retried task is counted
    exactly once only in a job's final stage.
    """
    observation = Observation()
    return (
        rows.observe(
            observation, *(expr.alias(name) for name, expr in metrics.items())
        ),
        observation,
    )


def create_single_row_df(spark: SparkSession, **columns: Column) -> DataFrame:
    """Create a single-row DataFrame from expressions. Unlike ``createDataFrame``, this starts no Python worker."""
    return spark.range(1, numPartitions=1).select(
        *(expr.alias(name) for name, expr in columns.items())
    )
