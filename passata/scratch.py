"""Materialize intermediate results to the cluster's shared storage so that they survive executor loss."""

import functools
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from passata.filesystem import FileSystem
from passata.operators.evaluation import observe_metrics

_scoped_scratch_dir: ContextVar[str | None] = ContextVar("block_folder", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, or else Spark's warehouse, which is shared too."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    return (checkpoint_dir or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


@functools.cache
def _get_application_dir(spark: SparkSession, parent: str) -> str:
    return FileSystem(spark).folder_until_exit(parent)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path accessible to all executors. Its contents are deleted when the application exits."""
    scratch_dir = _scoped_scratch_dir.get() or _get_application_dir(
        spark, get_shared_dir(spark)
    )
    return f"{scratch_dir}/{uuid.uuid4().hex}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized inside the ``with`` block when it exits, rather than at application exit."""
    with FileSystem(spark).folder_for_block(get_shared_dir(spark)) as scratch_dir:
        token = _scoped_scratch_dir.set(scratch_dir)
        try:
            yield
        finally:
            _scoped_scratch_dir.reset(token)


def materialize(
    rows: DataFrame, spark: SparkSession | None = None, path: str | None = None
) -> DataFrame:
    """Write ``rows`` to Parquet and read them back using ``spark``, which defaults to their own session.

    Like a checkpoint, this truncates the lineage. Parquet also enables column pruning downstream
    and gives the optimizer accurate size statistics for broadcast join decisions.
    """
    spark = spark or rows.sparkSession
    path = path or new_scratch_path(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return aggregate metrics observed during the write."""
    observed_df, observation = observe_metrics(rows, **metrics)
    return materialize(observed_df), observation.get
