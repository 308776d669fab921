"""Tests for repeated passage removal, checked against a brute-force comparison of all sliding windows."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from passata.llm.frames import store
from passata.llm.substrings import DifferenceCover, remove_repeated_passages
from tests.llm.support import (
    RandomTextGenerator,
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tests.support import collect_rows


def assert_matches_brute_force(result, rows, window):
    def tokenize(text):
        words = (text or "").encode().split()
        return words, [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    min_doc_id = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        min_doc_id.update(dict.fromkeys(tokenize(text)[1], doc_id))
    assert sorted(repr((row["doc_id"], row["text"])) for row in result) == sorted(
        map(repr, rows)
    )
    for row in result:
        words, ngrams = tokenize(row["text"])
        repeated = [
            start
            for start, key in enumerate(ngrams)
            if row["doc_id"] is not None and min_doc_id[key] < row["doc_id"]
        ]
        removed = {start + offset for start in repeated for offset in range(window)}
        assert (row["n_words"], row["n_removed"]) == (len(words), len(removed))
        assert {
            pos for span in row["removed"] for pos in range(span["start"], span["stop"])
        } == removed
        assert (row["kept_text"] or "").encode().split() == [
            w for pos, w in enumerate(words) if pos not in removed
        ]
        assert removed or row["kept_text"] == row["text"]


def test_detects_only_full_length_passages_at_every_offset_pair(spark):
    generator, rows = RandomTextGenerator(1), []
    for first_offset in range(31):
        for second_offset in range(31):
            passage = generator.words(50 if (first_offset + second_offset) % 7 else 49)
            for offset in (first_offset, second_offset):
                rows.append(
                    (
                        len(rows),
                        " ".join(
                            generator.words(offset)
                            + passage
                            + generator.words(offset % 3)
                        ),
                    )
                )
    result = collect_rows(remove_repeated_passages(documents(spark, rows)))
    assert_matches_brute_force(result, rows, 50)
    assert sum(row["n_removed"] > 0 for row in result) > 800


def test_handles_overlapping_matches_with_small_vocabulary(spark):
    generator = RandomTextGenerator(2)
    rows = [
        (
            generator.randrange(-50, 150),
            generator.text(generator.randrange(60), vocabulary=2),
        )
        for _ in range(200)
    ]
    result = remove_repeated_passages(
        documents(spark, rows), window=13, cover=DifferenceCover(7, (0, 1, 3))
    )
    assert_matches_brute_force(collect_rows(result), rows, 13)


def test_handles_edge_case_rows(spark):
    generator = RandomTextGenerator(3)
    passage = generator.text(60)
    long_text = generator.text(100_000)
    rows = [
        *[
            (1, None),
            (2, ""),
            (3, " \n "),
            (None, passage),
            (5, passage),
            (5, passage),
            (5, f"x {passage}"),
        ],
        *[
            (6, f"Start.\n\n{passage}\n\nEnd\xa0here."),
            (7, passage.upper()),
            (8, "same " * 500),
            (9, "same " * 50),
        ],
        *[
            (10, long_text),
            (11, f"{long_text[-2000:]} {passage.replace(' ', chr(9))}"),
            (2**63 - 1, passage),
        ],
    ]
    docs = with_conflicting_columns(documents(spark, rows)).selectExpr(
        "*", "'old' AS n_words"
    )
    result = collect_rows(remove_repeated_passages(docs))
    assert_matches_brute_force(result, rows, 50)
    assert_conflicting_columns_preserved(result)
    assert [row["kept_text"] for row in result if row["doc_id"] == 6] == [
        "Start.\n\nEnd\xa0here."
    ]


def test_duplicate_rows_exceeding_a_block_get_same_result_and_span_partitions(spark):
    generator = RandomTextGenerator(4)
    first = generator.text(400)
    second = generator.text(400)
    rows = [
        (1, first),
        (2, f"{first} {second}"),
        (3, second),
        (None, first),
        (None, None),
    ]
    repeat_counts = [1, 2_000, 2, 3_000, 70_000]
    base_df = documents(
        spark,
        ((*row, n) for row, n in zip(rows, repeat_counts)),
        "doc_id long, text string, times int",
    )
    duplicated_df = base_df.select(
        "doc_id", "text", F.explode(F.sequence(F.lit(1), "times")).alias("copy")
    )
    result = remove_repeated_passages(
        with_conflicting_columns(store(duplicated_df.repartition(8)))
    )
    result = store(result.withColumn("task", F.spark_partition_id()))
    group_columns = [
        f"`{name}`" for name in result.columns if name not in ("copy", "task")
    ]
    aggregations = F.count("*").alias("rows"), F.count_distinct("copy").alias("copies")
    distinct_rows = collect_rows(result.groupBy(*group_columns).agg(*aggregations))
    assert_matches_brute_force(distinct_rows, rows, 50)
    assert_conflicting_columns_preserved(distinct_rows)
    assert Counter((row["rows"], row["copies"]) for row in distinct_rows) == Counter(
        zip(repeat_counts, repeat_counts)
    )
    assert result.filter("doc_id = 2").select("task").distinct().count() > 1


def test_rejects_incomplete_difference_cover():
    with pytest.raises(ValueError, match="no difference cover"):
        DifferenceCover(7, (0, 1, 2))
