"""Tests for phrase search and decontamination, checked against a brute-force search of every document."""

from collections import defaultdict

import pytest

from passata.llm.decontamination import build_contamination_report, drop_contaminated
from passata.llm.phrase_index import PhraseIndex
from tests.llm.support import (
    RandomTextGenerator,
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tests.support import collect_rows


def find_match_positions(words, phrase, slop):
    for start in (start for start, word in enumerate(words) if word == phrase[0]):
        remaining = enumerate(words[start : start + len(phrase) + slop], start)
        positions = [
            next((pos for pos, word in remaining if word == term), None)
            for term in phrase
        ]
        if None not in positions:
            yield from range(start, positions[-1] + 1)


@pytest.fixture(scope="module")
def corpus(spark):
    generator = RandomTextGenerator(1)
    texts = [
        generator.text(generator.randrange(40), vocabulary=generator.choice([2, 5]))
        for _ in range(120)
    ]
    return texts, PhraseIndex.build(documents(spark, enumerate(texts)))


@pytest.mark.parametrize(
    ("window", "slop", "block_bytes"),
    [(None, 0, 200), (5, 0, 999), (None, 2, 999), (6, 1, 999)],
)
def test_search_matches_brute_force(spark, corpus, window, slop, block_bytes):
    (texts, index), generator = corpus, RandomTextGenerator(2)
    queries = [
        *(generator.words(generator.randrange(1, 10), vocabulary=4) for _ in range(25)),
        ["w1", "unseen"],
    ]
    expected = defaultdict(set)
    actual = defaultdict(set)
    for query_id, query in enumerate(queries):
        width = min(window or len(query), len(query))
        for doc_id, text in enumerate(texts):
            for start in range(len(query) - width + 1):
                for pos in find_match_positions(
                    text.split(), query[start : start + width], slop
                ):
                    expected[doc_id, str(query_id)].add(pos)
    queries_df = documents(
        spark, enumerate(map(" ".join, queries)), "query_id long, text string"
    )
    for match in collect_rows(index.search(queries_df, window, slop, block_bytes)):
        actual[match["doc_id"], match["query_id"]].update(
            range(match["start"], match["stop"])
        )
    assert len(expected) > 100 and actual == expected


def test_handles_edge_case_rows(spark):
    generator = RandomTextGenerator(3)
    item = generator.words(15)
    long_text = generator.text(200_000)
    ten_words = " ".join(item[2:12])
    nine_words = " ".join(item[:9])
    items = [
        (10, " ".join(item)),
        (9, " ".join(item[1:])),
        (9, "É, b"),
        (None, "lone"),
        (3, None),
        (4, "?!"),
        (5, ""),
    ]
    benchmark = documents(spark, items * 2, "item_id long, text string")
    rows = [
        *[
            (1, None, 0, 0, []),
            (2, "", 0, 0, []),
            (3, nine_words, 9, 0, []),
            (4, " ".join(item[9:]), 6, 0, []),
        ],
        *[(5, ten_words.upper().replace(" ", "_\n"), 10, 10, ["10", "9"])] * 2,
        *[
            (5, "clean", 1, 0, []),
            (None, "clean", 1, 0, []),
            (None, "É B é b", 4, 2, ["9"]),
            (6, "a lone", 2, 1, []),
        ],
        (7, f"{long_text} {' '.join(item)}", 200_015, 15, ["10", "9"]),
    ]
    docs = with_conflicting_columns(documents(spark, (row[:2] for row in rows)))
    report = collect_rows(
        build_contamination_report(PhraseIndex.build(docs), benchmark).drop("spans")
    )
    expected = [
        (doc_id, n_words, n_hit, item_ids, n_hit > 0)
        for doc_id, _, n_words, n_hit, item_ids in rows
    ]
    assert sorted(repr(tuple(row.values())) for row in report) == sorted(
        map(repr, expected)
    )
    clean_rows = collect_rows(drop_contaminated(docs, benchmark))
    assert {(row["doc_id"], row["text"]) for row in clean_rows} == {
        row[:2] for row in rows if not row[3]
    }
    assert_conflicting_columns_preserved(clean_rows)
    assert drop_contaminated(docs, benchmark.limit(0)).count() == len(rows)
