"""Cluster near-duplicate documents, using Order MinHash to find candidates and banded alignment to verify them.

Texts with a matching sketch share a bucket. Clusters are connected components of similar texts. Every
similar pair that shares a bucket ends up in the same cluster, without enumerating the bucket's pairs:

1. Collapse exact duplicates (texts with the same words) into one node.
2. Align each bucket member with the bucket's most central member. This links a group of near
   duplicates of any size in linear time.
3. In buckets that still span several components, a text can match another component only if enough of
   its shingles occur outside its own. Counting those prunes texts that only share boilerplate.
4. Compare the few remaining texts outside their bucket's main component with the whole bucket, in
   bounded-size tiles that emit only the edges that merge components. This is the only step that can be
   quadratic, which happens when a large group of texts falls just below the similarity threshold.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from passata.llm.alignment import is_within_edit_distance
from passata.llm.arrays import list_sums, to_list_array
from passata.llm.census import (
    KEY_OCCURRENCES_SCHEMA,
    DuplicateKeyFinder,
    KeyOccurrences,
    estimate_block_count,
)
from passata.llm.frames import (
    left_join_lookup,
    prefilter_by_bitmap,
    split_by_key,
    store,
    materialize_with_cleanup,
    sanitize_utf8,
    anti_join,
)
from passata.llm.order_minhash import Shingles, compute_order_sketches
from passata.llm.words import iter_chunks
from passata.operators.components import connected_components
from passata.operators.joins import semi_join, join_lookup


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and candidate search settings for near-duplicate detection.

    Similarity is one minus the edit distance between two shingle sequences, normalized by the length
    of the longer one. At similarity 0.8, two texts match on a three-shingle sketch with probability
    about 0.3, so 24 sketches miss about 0.02% of such pairs, and far fewer at higher similarity.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    sketches: int = 24
    picks: int = 3
    tile_shingles: int = 200_000

    def edits_allowed(self, shingle_counts: np.ndarray) -> np.ndarray:
        return np.floor((1 - self.threshold) * shingle_counts + 1e-6).astype(np.int64)


def cluster_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``class_id``, the minimum id in each document's near-duplicate cluster.

    Texts of any length are split on ASCII whitespace and compared in full, ignoring case. Texts with
    no words are duplicates of each other, while a null text forms its own cluster. Rows with a null
    id are not clustered and get a null ``class_id``. Rows with the same id count as one document.
    """
    doc_id = F.col(id_column).cast("long")
    clustered = left_join_lookup(
        docs, _find_duplicates(docs, config, id_column, text_column), {"node": doc_id}
    )
    return clustered.withColumn("class_id", F.coalesce("class_id", doc_id))


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the document with the minimum id in each cluster found by :func:`cluster_near_duplicates`.

    Rows with a null id or text are kept. Rows with the same id are kept or dropped together.
    """
    duplicates = _find_duplicates(docs, config, id_column, text_column)
    return anti_join(docs, duplicates, {"node": F.col(id_column).cast("long")})


def _find_duplicates(
    docs: DataFrame, config: SimilarityConfig, id_column: str, text_column: str
) -> DataFrame:
    """Return ``node`` and ``class_id`` for every document except the one with the minimum id in its cluster."""
    texts = docs.filter(
        F.col(id_column).isNotNull() & F.col(text_column).isNotNull()
    ).select(
        F.col(id_column).cast("long").alias("node"),
        sanitize_utf8(text_column).alias("text"),
    )
    return materialize_with_cleanup(
        docs.sparkSession,
        lambda: _find_duplicate_components(texts, config).toDF("node", "class_id"),
    )


def _find_duplicate_components(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Run the four steps in the module docstring. Each block of code below is one step."""
    sketches = store(_compute_sketches(texts, config))
    texts = _deduplicate_node_texts(texts, sketches)
    representatives = store(
        sketches.groupBy("digest").agg(
            F.min("node").alias("node"),
            F.first("size").alias("size"),
            F.first("buckets").alias("buckets"),
        )
    )
    exact_matches = join_lookup(
        sketches,
        representatives.select("digest", F.col("node").alias("original")),
        ["digest"],
    )
    members = store(_find_shared_buckets(representatives))

    merged_buckets = store(
        _merge_buckets_by_centre(members.withColumn("component", F.col("node")))
    )
    tiled_texts = store(
        _assign_tiles(
            merged_buckets.filter("in_main"),
            merged_buckets.filter(~F.col("in_main")),
            texts,
            config,
        )
    )
    initial_components = connected_components(_find_verified_edges(tiled_texts, config))

    members = join_lookup(members, initial_components, ["node"]).withColumn(
        "component", F.coalesce("component", "node")
    )
    members = store(_find_multi_component_buckets(members).drop("centre"))
    candidates = store(
        _filter_cross_component_candidates(
            members, tiled_texts.select("node", "text"), config
        )
    )

    merged_buckets = store(
        _merge_buckets_by_centre(semi_join(members, candidates, "node"))
    )
    cross_edges = _find_verified_edges(
        _assign_tiles(
            merged_buckets.filter(~F.col("in_main")), merged_buckets, candidates, config
        ),
        config,
    )
    return connected_components(
        exact_matches.select("node", "original")
        .union(initial_components)
        .union(cross_edges)
    )


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_chunks(batch["text"])
        ):
            shingles = Shingles.of(chunk["text"], config.shingle_words)
            sketches = compute_order_sketches(shingles, config.sketches, config.picks)
            digests = [
                hashlib.sha256(shingles.of_text(row)).digest()[:16]
                for row in range(len(chunk))
            ]
            buckets = to_list_array(
                sketches.ravel(), np.arange(len(chunk) + 1) * config.sketches
            )
            columns = [chunk["node"], digests, shingles.counts, buckets]
            yield pa.record_batch(columns, ["node", "digest", "size", "buckets"])

    return texts.mapInArrow(
        sketch_batches, "node long, digest binary, size long, buckets array<long>"
    )


def _deduplicate_node_texts(texts: DataFrame, sketches: DataFrame) -> DataFrame:
    """Deduplicate each node's texts, since all its rows land in one tile. Only duplicate ids are shuffled."""
    duplicate_ids = sketches.groupBy("node").count().filter(F.col("count") > 1)
    if duplicate_ids.isEmpty():
        return texts
    duplicate_rows, unique_rows = split_by_key(texts, duplicate_ids, "node")
    return unique_rows.union(store(duplicate_rows.distinct()))


def _find_shared_buckets(representatives: DataFrame) -> DataFrame:
    """Return the members of buckets with multiple texts. ``centrality`` is the total size of a text's shared buckets."""
    members = representatives.select(
        F.explode("buckets").alias("bucket"), "node", "size"
    )
    shared_buckets = members.groupBy("bucket").count().filter(F.col("count") > 1)
    centrality = F.sum("count").over(Window.partitionBy("node"))
    return join_lookup(members, shared_buckets, ["bucket"], "inner").select(
        "bucket", "node", "size", centrality.alias("centrality")
    )


def _find_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Return the members of multi-component buckets, with each bucket's most central member as ``centre``."""
    buckets = members.groupBy("bucket").agg(
        F.max(F.struct("centrality", "node", "component")).alias("centre"),
        (F.min("component") != F.max("component")).alias("divided"),
    )
    return join_lookup(
        members, buckets.filter("divided").drop("divided"), ["bucket"], "inner"
    )


def _merge_buckets_by_centre(members: DataFrame) -> DataFrame:
    """Merge multi-component buckets with the same centre, so texts are compared once rather than once per sketch.

    ``in_main`` flags the members of the centre's component.
    """
    in_main = (F.col("component") == F.col("centre.component")).alias("in_main")
    bucket = F.col("centre.node").alias("bucket")
    return (
        _find_multi_component_buckets(members)
        .select(bucket, "node", "component", "size", in_main)
        .distinct()
    )


def _filter_cross_component_candidates(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the member texts that could be similar to a member of another component.

    Each shingle found in no other component costs one edit, which gives a lower bound on the edit distance.
    """
    texts = store(
        prefilter_by_bitmap(texts, members, "node").join(
            members.select("node", "component").distinct(), "node"
        )
    )
    finder = DuplicateKeyFinder(estimate_block_count(texts, F.octet_length("text")))

    def group_by_block():
        return texts.withColumn(
            "block", F.pmod(F.xxhash64("node"), F.lit(finder.buckets))
        ).groupBy("block")

    def extract_shingles(block: pa.Table) -> tuple[Shingles, KeyOccurrences]:
        shingles = Shingles.of(block["text"], config.shingle_words)
        component_ids = np.repeat(np.asarray(block["component"]), shingles.counts)
        return shingles, KeyOccurrences(shingles.hashes, component_ids, shingles.hashes)

    def emit_occurrences(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        return finder.offers(key[0], extract_shingles(block)[1])

    def filter_candidates(block: pa.Table, duplicate_keys: pa.Table) -> pa.Table:
        shingles, occurrences = extract_shingles(block)
        unshared_counts = list_sums(
            ~finder.rivalled(occurrences, duplicate_keys), shingles.offsets
        )
        return block.select(["node", "text"]).filter(
            unshared_counts <= config.edits_allowed(shingles.counts)
        )

    duplicate_keys = finder.replies(
        group_by_block().applyInArrow(emit_occurrences, KEY_OCCURRENCES_SCHEMA)
    )
    return (
        group_by_block()
        .cogroup(duplicate_keys.groupBy("block"))
        .applyInArrow(filter_candidates, "node long, text string")
    )


def _assign_tiles(
    probes: DataFrame, members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return probe and member texts with ``seats``, the buckets and sides each text is assigned to.

    Each side of a bucket is split into blocks of about ``tile_shingles`` shingles. ``rows`` is the
    number of probe blocks and ``columns`` is the number of member blocks.
    """
    columns = ("bucket", "node", "component", "size")
    is_probe = F.col("probe")
    assignments = probes.select(*columns, F.lit(True).alias("probe")).union(
        members.select(*columns, F.lit(False))
    )

    def count_blocks(is_on_side: Column) -> Column:
        return F.ceil(F.sum(F.when(is_on_side, F.col("size"))) / config.tile_shingles)

    block_counts = assignments.groupBy("bucket").agg(
        count_blocks(is_probe).alias("rows"), count_blocks(~is_probe).alias("columns")
    )
    # The list is bounded: a text has at most two assignments per sketch.
    assignment_list = F.collect_list(
        F.struct("bucket", "probe", "component", "rows", "columns")
    ).alias("seats")
    node_assignments = (
        join_lookup(assignments, block_counts, ["bucket"])
        .groupBy("node")
        .agg(assignment_list)
    )
    return prefilter_by_bitmap(texts, assignments, "node").join(
        node_assignments, "node"
    )


def _find_verified_edges(tiled_texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return enough edges between components to connect each probe to all similar members of its bucket.

    A task processes one tile at a time: one block of a bucket's probes and one block of its members.
    """

    def explode_block_ids(count_column: str, is_own_side: Column) -> Column:
        own_block = F.array(F.pmod(F.xxhash64("node"), count_column))
        return F.explode(
            F.when(is_own_side, own_block).otherwise(
                F.sequence(F.lit(0), F.col(count_column) - 1)
            )
        )

    def find_edges(tile: pa.Table) -> pa.Table:
        # The emitted edges depend on row order, so sort to keep task retries deterministic.
        tile = tile.sort_by(
            [(name, "ascending") for name in ("component", "probe", "text")]
        )
        edges = np.array(list(_find_tile_edges(tile, config)), np.int64).reshape(-1, 2)
        return pa.table({"one": edges[:, 0], "other": edges[:, 1]})

    tiles = (
        tiled_texts.select("node", "text", F.inline("seats"))
        .withColumn("row", explode_block_ids("rows", F.col("probe")))
        .withColumn("column", explode_block_ids("columns", ~F.col("probe")))
        .select("bucket", "row", "column", "probe", "component", "text")
    )
    return tiles.groupBy("bucket", "row", "column").applyInArrow(
        find_edges, "one long, other long"
    )


def _find_tile_edges(
    tile: pa.Table, config: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Yield edges that merge components, aligning only unconnected texts with enough shingle overlap."""
    shingles = Shingles.of(tile["text"], config.shingle_words)
    unique_hashes, codes = np.unique(shingles.hashes, return_inverse=True)
    encoded = Shingles(codes, shingles.offsets)
    sizes = shingles.counts
    is_probe = np.asarray(tile["probe"])
    components = np.asarray(tile["component"]).copy()
    for probe in np.flatnonzero(is_probe):
        in_probe = np.zeros(len(unique_hashes), np.int32)
        in_probe[encoded.of_text(probe)] = 1
        max_sizes = np.maximum(sizes, sizes[probe])
        max_edits = config.edits_allowed(max_sizes)
        is_candidate = (
            max_sizes - np.add.reduceat(in_probe[codes], encoded.offsets[:-1])
            <= max_edits
        )
        for member in np.flatnonzero(is_candidate & ~is_probe):
            src, dst = components[probe], components[member]
            if src != dst and is_within_edit_distance(
                encoded.of_text(probe), encoded.of_text(member), int(max_edits[member])
            ):
                components[components == dst] = src
                yield src, dst
