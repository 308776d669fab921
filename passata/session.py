"""Build the SparkSession for the CLI.

Jobs can run in any session. These settings are defaults; those passed to ``spark-submit`` take precedence.
"""

import os
from collections.abc import Mapping

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Allow shuffled hash joins on small key sets to avoid sorting the wide side of a merge.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # JSON compresses about 10x, so 1 MB of payloads takes seconds to process and is worth splitting.
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # A load generates more classes than the default cache size of 100, and streams reuse them in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every Column makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the value passed to ``spark-submit``."""
    if "PYSPARK_GATEWAY_PORT" in os.environ:
        # spark-submit has already started the JVM; its settings are visible once Python connects to the gateway.
        SparkContext._ensure_initialized()
    submit_conf = SparkConf()
    defaults = {
        name: value
        for name, value in DEFAULT_SPARK_CONF.items()
        if not submit_conf.contains(name)
    }
    builder = SparkSession.builder.appName("passata").config(
        map={**defaults, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
