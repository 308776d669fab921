"""Queries that run each corpus operator with production settings on a directory of ``<table>.parquet`` tables.

The queries return reports with one row per input row; use the operators directly to get texts, spans and files.
"""

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from passata.llm import toxicity
from passata.llm.decontamination import build_contamination_report
from passata.llm.frames import (
    left_join_lookup,
    broadcast_if_small,
    collect_at_most,
    prefilter_by_bitmap,
    configure_document_batch_sizes,
    store,
)
from passata.llm.language_id import identify_language, train_language_model
from passata.llm.mixing import MixConfig, mix_sources
from passata.llm.near_duplicates import cluster_near_duplicates
from passata.llm.phrase_index import PhraseIndex
from passata.llm.pivot_search import PivotIndex
from passata.llm.sharding import assign_shards
from passata.llm.substrings import remove_repeated_passages
from passata.llm.web_archives import (
    locate_records,
    read_records,
    resolve_revisits,
    write_archives,
)
from passata.scratch import new_scratch_path

SHARDS = 16


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table. As a side effect, configure the session's batch sizes for wide rows."""
    configure_document_batch_sizes(spark)
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def build_default_mix_config(docs: DataFrame) -> MixConfig:
    """Cycle weights 5, 2, 1 over sources sorted by name (nulls last), with a 150% corpus budget and at most two copies."""
    sources_df = docs.select("source").distinct().orderBy(F.asc_nulls_last("source"))
    source_names = [
        row.source
        for row in collect_at_most(sources_df, MixConfig.max_patterns, "sources")
    ]
    return MixConfig(
        dict(zip(source_names, cycle((5, 2, 1)))), budget_share=1.5, max_copies=2
    )


def learn_toxic_lexicon(docs: DataFrame, labels: DataFrame) -> toxicity.Lexicon:
    """Train a toxicity lexicon on the labelled documents, holding out one third for evaluation."""
    train_labels_df = labels.filter(~_in_fold(1, of=3)).select("doc_id", "toxic")
    texts_df = prefilter_by_bitmap(
        docs.select("doc_id", "text"), train_labels_df, "doc_id"
    )
    return toxicity.learn_lexicon(
        texts_df.join(broadcast_if_small(train_labels_df), "doc_id")
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top five neighbors by inner product for every 50th embedding, after quantizing to steps of 1/256."""

    def quantize(component: Column) -> Column:
        scaled = component.cast("double") * 256
        return F.when(F.abs(scaled) < float("inf"), F.floor(scaled))

    vectors = read_table(spark, sf_dir, "embeddings").withColumn(
        "embedding", F.transform("embedding", quantize)
    )
    neighbors_df = PivotIndex.build(vectors).search(
        vectors.filter(F.col("vec_id") % 50 == 0), k=5
    )
    return neighbors_df.withColumnRenamed("id", "vec_id")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how many words the default mix samples from each document, with its source's size and target."""
    docs = read_table(spark, sf_dir, "documents")
    mix = mix_sources(docs, build_default_mix_config(docs))
    targets_df = mix.sources.select(
        F.array("source").alias("sources"), "source_size", "target"
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    report_df = left_join_lookup(
        mix.documents(),
        targets_df,
        {"sources": F.array(F.col("source").cast("string"))},
    )
    return report_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's shard and slot. The ``law`` column records that shards are balanced by row count."""
    content = F.coalesce("text", F.lit("")).cast("binary")
    metadata_columns = {
        "size": F.octet_length(content).cast("long") + 1,
        "text_crc32": F.crc32(content),
    }
    sharded_df = assign_shards(
        read_table(spark, sf_dir, "documents").withColumns(metadata_columns), SHARDS
    )
    balance_strategy = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id", "size", "text_crc32", balance_strategy, "shard", "slot", grown_shard
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster, with ``keep`` marking the cluster representative."""
    clusters_df = cluster_near_duplicates(read_table(spark, sf_dir, "documents"))
    return clusters_df.select(
        "doc_id",
        "class_id",
        F.col("doc_id").eqNullSafe(F.col("class_id")).alias("keep"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity using a lexicon trained without the ``held_out`` labels."""
    docs = read_table(spark, sf_dir, "documents")
    scored_df = toxicity.score_toxicity(
        docs, learn_toxic_lexicon(docs, read_table(spark, sf_dir, "labels"))
    )
    predicted = (F.col("toxicity") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id",
        _in_fold(1, of=3).alias("held_out"),
        F.col("toxicity").alias("score"),
        predicted,
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language using a model trained without the ``held_out`` quarter of the corpus."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _in_fold(2, of=4)
    predictions_df = identify_language(
        docs, train_language_model(docs.filter(~held_out))
    )
    return predictions_df.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("language").alias("lang_pred"),
        F.col("confidence").alias("score"),
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words each document loses as repeated passages of 50 or more, and a digest of the rest."""
    deduplicated_df = remove_repeated_passages(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    normalized_text = F.trim(
        F.regexp_replace("kept_text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    digest = F.sha2(F.coalesce(normalized_text, F.lit("")), 256).alias("kept_sha256")
    return deduplicated_df.select("doc_id", "n_words", "n_removed", digest)


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark 10-grams, and a digest of the matched item ids."""
    index = PhraseIndex.build(read_table(spark, sf_dir, "documents"))
    return build_contamination_report(
        index, read_table(spark, sf_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages to the shared scratch directory, then read them back and report each record."""
    archives = write_archives(
        read_table(spark, sf_dir, "pages"), new_scratch_path(spark)
    )
    columns = "page_id", "payload_bytes", "payload_digest", "record_type"
    records_df = store(
        read_records(locate_records(archives)).select(
            *columns, "record_id", "revisited_id"
        )
    )
    return resolve_revisits(records_df).select(*columns, "refers_to")


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
