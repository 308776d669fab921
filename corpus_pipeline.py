"""Pipeline that turns raw documents into balanced training shards.

Each stage consumes the previous stage's output. Results are materialized as Parquet in the cluster's
shared directory, so losing an executor reruns a few tasks instead of recomputing earlier stages.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from passata.llm.decontamination import drop_contaminated
from passata.llm.frames import materialize_with_cleanup
from passata.llm.mixing import mix_sources
from passata.llm.near_duplicates import drop_near_duplicates
from passata.llm.queries import (
    SHARDS,
    learn_toxic_lexicon,
    read_table,
    build_default_mix_config,
)
from passata.llm.sharding import assign_shards
from passata.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity lexicon learned from ``labels``.

    Null and empty texts are kept. If there are no labels, all documents are kept.
    """
    return drop_toxic(
        docs, learn_toxic_lexicon(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Empty texts form one cluster. Rows with a null id or text are kept.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains ten consecutive words of a ``benchmark`` item, regardless of id."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to match the default mix. Null counts as its own source."""
    return mix_sources(docs, build_default_mix_config(docs)).corpus()


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a ``shard`` and ``slot`` to every row, including duplicates and nulls.

    Shard sizes differ by at most one row.
    """
    return assign_shards(docs, SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Extra columns pass through; empty input returns no rows."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs
