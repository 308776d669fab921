"""Tests for near-duplicate detection, checked against brute-force pairwise edit distance."""

from itertools import combinations

import numpy as np
import pyarrow as pa

from passata.llm.alignment import is_within_edit_distance
from passata.llm.frames import prefilter_by_bitmap
from passata.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from passata.llm.order_minhash import Shingles, compute_order_sketches
from tests.llm.support import (
    RandomTextGenerator,
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tests.support import collect_rows


def edit_distance(left, right):
    offsets = np.arange(len(right) + 1)
    row = offsets
    for item in left:
        costs = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (np.asarray(right) != item))
        )
        row = np.minimum.accumulate(costs - offsets) + offsets
    return int(row[-1])


def brute_force_clusters(texts):
    def hash_shingles(text):
        words = text.lower().split()
        return [
            hash(tuple(words[start : start + 5]))
            for start in range(max(len(words) - 4, 1))
        ]

    sequences = list(map(hash_shingles, texts))
    cluster_ids = np.arange(len(texts))
    for (i, left), (j, right) in combinations(enumerate(sequences), 2):
        if cluster_ids[i] != cluster_ids[j] and 2 * len(set(left) & set(right)) >= len(
            set(left)
        ):
            if 5 * edit_distance(left, right) <= max(len(left), len(right)):
                cluster_ids[np.isin(cluster_ids, cluster_ids[[i, j]])] = cluster_ids[
                    [i, j]
                ].min()
    return dict(enumerate(cluster_ids.tolist()))


def test_banded_alignment_is_exact_at_distance_threshold():
    rng = np.random.default_rng(1)
    for _ in range(300):
        original = rng.integers(rng.choice([2, 50]), size=rng.integers(400))
        edited = original
        for _ in range(rng.integers(6)):
            start = rng.integers(len(edited) + 1)
            inserted = rng.integers(50, size=rng.integers(60))
            edited = np.concatenate(
                [edited[:start], inserted, edited[start + rng.integers(60) :]]
            )
        distance = edit_distance(original, edited)
        assert is_within_edit_distance(
            original, edited, distance
        ) and not is_within_edit_distance(edited, original, distance - 1)


def test_sketches_depend_on_order_and_repetition_but_not_batch_position():
    generator = RandomTextGenerator(2)
    parts = [generator.text(100) for _ in range(10)]
    text = " ".join(parts)
    texts = [
        text,
        generator.edited(text, 5),
        " ".join(reversed(parts)),
        f"{text} {text} {text}",
        text.upper(),
    ]
    sketches = compute_order_sketches(
        Shingles.of(pa.array(texts), 5), sketches=400, picks=3
    )
    _, edited, reordered, repeated, duplicate = (sketches == sketches[0]).mean(axis=1)
    assert duplicate == 1 and edited > 0.8 and reordered < 0.15 and repeated < 0.15


def test_clusters_match_brute_force(spark):
    generator, texts = RandomTextGenerator(3), []
    for size in (2, 3, 10, 120):
        base = generator.text(120)
        texts += [
            generator.edited(base, generator.randrange(1, 9)) for _ in range(size)
        ]
    for _ in range(30):
        texts.append(generator.edited(texts[-1], 4))
    boilerplate = generator.text(70)
    halves = [generator.text(80), generator.text(80)]
    texts += [
        f"{boilerplate} {generator.text(generator.randrange(5, 60))}" for _ in range(60)
    ]
    texts += [
        " ".join(halves),
        " ".join(reversed(halves)),
        *texts[::9],
        *(generator.text(50) for _ in range(20)),
    ]
    generator.shuffle(texts)
    # Use a small tile size so that the largest cluster spans many tiles.
    clusters = cluster_near_duplicates(
        documents(spark, enumerate(texts)), SimilarityConfig(tile_shingles=2000)
    )
    expected = brute_force_clusters(texts)
    assert dict(clusters.select("doc_id", "class_id").collect()) == expected
    assert 50 < len(set(expected.values())) < len(texts) - 100


def test_handles_edge_case_rows(spark):
    generator = RandomTextGenerator(4)
    text = generator.text(80)
    long_text = generator.text(60_000)
    rows = [
        *[
            (1, None, 1),
            (2, None, 2),
            (3, "", 3),
            (4, " \n", 3),
            (None, text, None),
            (7, text, -6),
            (7, text, -6),
        ],
        *[
            (-6, text.upper(), -6),
            (8, "two words", 8),
            (9, "Two  words", 8),
            (10, "two other", 10),
        ],
        *[
            (11, long_text, 11),
            (12, generator.edited(long_text, 300), 11),
            (13, long_text[:150_000], 13),
            (2**63 - 1, f"{text} x", -6),
        ],
        *[(14, "la " * 300, 14), (15, "la " * 290, 14), (16, "la " * 100, 16)],
    ]
    docs = with_conflicting_columns(
        documents(spark, rows, "doc_id long, text string, expected long")
    )
    result = collect_rows(
        cluster_near_duplicates(docs.selectExpr("*", "'old' AS class_id"))
    )
    assert len(result) == len(rows) and all(
        row["class_id"] == row["expected"] for row in result
    )
    assert_conflicting_columns_preserved(result)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert {row.doc_id for row in deduplicated_df.collect()} == {
        expected for _, _, expected in rows
    }


def test_bitmap_prefilter_keeps_all_matches_with_few_false_positives(spark):
    keys = [*range(-200, 200), -(2**63), 2**63 - 1, 2**40 + 1]
    lookup_keys = [-(2**63), -65, 63, 64, 2**63 - 1, 2**40 + 1]
    df, lookup_df = (
        documents(spark, zip(values), "node long") for values in (keys, lookup_keys)
    )
    assert {
        row.node for row in prefilter_by_bitmap(df, lookup_df, "node").collect()
    } == {*lookup_keys, -1, 0, 1}


def test_heavily_duplicated_rows_are_aligned_once(spark):
    generator = RandomTextGenerator(9)
    text = generator.text(100)
    distinct_df = documents(
        spark, [(1, text), (2, f"{text} more"), (3, generator.text(100))]
    )
    docs = distinct_df.selectExpr("*", "explode(sequence(1, 20000)) AS copy")
    counts_df = cluster_near_duplicates(docs).groupBy("doc_id", "class_id").count()
    assert sorted(counts_df.collect()) == [
        (1, 1, 20_000),
        (2, 1, 20_000),
        (3, 3, 20_000),
    ]
