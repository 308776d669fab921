"""Group labels that differ by a single-character edit, without pairwise comparison.

A label's fingerprint is the XOR of one hash per (position, character). The fingerprints with a
character *masked* or *deleted* can be derived from it in constant time per position. Labels that
share a masked fingerprint differ by one substitution, and a deletion fingerprint that matches another
label's full fingerprint indicates an insertion. The work is therefore linear in the label length.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from passata.functions.text import trim
from passata.operators.components import connected_components
from passata.operators.joins import join_lookup
from passata.scratch import materialize

# Below this length, a single edit too often produces a different valid label.
MIN_LABEL_LENGTH = 6


def group_label_aliases(
    responses: DataFrame, min_length: int = MIN_LABEL_LENGTH
) -> DataFrame:
    """Return each trimmed, lowercased label with its group's most frequent label and the group size."""
    labels = materialize(
        responses.groupBy("label")
        .count()
        .groupBy(F.lower(trim("label")).alias("label"))
        .agg(F.sum("count").alias("response_count"))
        .withColumn("node", F.monotonically_increasing_id())
        .filter(F.length("label") >= min_length)
    )
    members = labels.join(
        connected_components(build_single_edit_edges(labels)), "node", "left"
    ).withColumn("component", F.coalesce("component", "node"))
    groups = members.groupBy("component").agg(
        F.min_by("label", F.struct(-F.col("response_count"), "label")).alias(
            "canonical_label"
        ),
        F.count("*").alias("group_size"),
    )
    return join_lookup(members, groups, ["component"]).select(
        "label", "response_count", "canonical_label", "group_size"
    )


def build_single_edit_edges(labels: DataFrame) -> DataFrame:
    """Return ``node`` id pairs that connect exactly the labels linked by chains of single edits.

    Labels that share a fingerprint are linked to one hub label instead of to each other. Every
    candidate pair is verified against the label text, so a hash collision cannot merge two groups.
    """
    fingerprints = materialize(_generate_fingerprints(labels))
    join_keys = ["length", "masked", "fingerprint"]
    hubs = (
        fingerprints.filter("can_lead")
        .groupBy(*join_keys)
        .agg(F.min("node").alias("hub"))
    )
    candidate_pairs = (
        join_lookup(fingerprints, hubs, join_keys, "inner")
        .filter(F.col("node") != F.col("hub"))
        .groupBy("node", "hub")
        .agg(F.min("position").alias("position"))
    )
    node_labels = labels.select("node", "label")
    labeled_pairs = join_lookup(
        join_lookup(candidate_pairs, node_labels, ["node"], "inner"),
        node_labels.toDF("hub", "hub_label"),
        ["hub"],
        "inner",
    )

    # Spark's levenshtein is quadratic in the length even with a threshold, so use the known edit position instead.
    label_without_char, hub_without_char = (
        F.overlay(col_name, F.lit(""), F.col("position") + 1, 1)
        for col_name in ("label", "hub_label")
    )
    return labeled_pairs.filter(
        label_without_char.isin(F.col("hub_label"), hub_without_char)
    ).select("node", "hub")


def _generate_fingerprints(labels: DataFrame) -> DataFrame:
    position = F.col("position")
    length = F.col("length")
    characters = labels.repartition("node").select(
        "node",
        F.length("label").alias("length"),
        F.posexplode(F.split("label", "")).alias("position", "character"),
    )
    char_hash = F.xxhash64(position, "character")
    shifted_hash = F.xxhash64(position - 1, "character")
    prefix_window = (
        Window.partitionBy("node")
        .orderBy(position)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    label_window = prefix_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    partial_hashes = characters.select(
        "node",
        length,
        position,
        char_hash.alias("own"),
        F.bit_xor(char_hash).over(label_window).alias("whole"),
        F.bit_xor(char_hash).over(prefix_window).bitwiseXOR(char_hash).alias("head"),
        F.bit_xor(shifted_hash)
        .over(label_window)
        .bitwiseXOR(F.bit_xor(shifted_hash).over(prefix_window))
        .alias("tail"),
    )
    # Labels that share a deletion fingerprint can be two edits apart, so those rows are never chosen as hubs.
    stack_expr = """
        stack(3,
            length, -1, if(position = 0, whole, null), true,
            length, position, whole ^ own, true,
            length - 1, -1, head ^ tail, false
        ) AS (length, masked, fingerprint, can_lead)"""
    return partial_hashes.selectExpr("node", "position", stack_expr).filter(
        F.col("fingerprint").isNotNull()
    )
