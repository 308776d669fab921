"""Tests for lexicon matching on hand-written examples and for lexicon training on held-out data.

The "abusive" words here are made up for the tests.
"""

import math
from itertools import product

import pytest

from passata.errors import JobError
from passata.llm.lexicon import Matcher, normalize_text
from passata.llm.toxicity import Lexicon, drop_toxic, learn_lexicon, score_toxicity
from tests.llm.support import (
    RandomTextGenerator,
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tests.support import collect_rows

BLOCKLIST_ENTRIES = ["slorpit", "grob*", "mud snake", "sos"]


@pytest.mark.parametrize(
    ("text", "found"),
    [
        ("A SLORPIT, a slorpit!!!", ["slorpit", "slorpit"]),
        ("sl0rp1t s1orpit $lorp!7", ["slorpit"] * 3),
        ("ѕlоrріt ｓｌｏｒｐｉｔ slor​pit “slorpit”", ["slorpit"] * 4),
        ("unslorpit slorpits slorpité", []),
        ("grob grobbler agrob", ["grob*", "grob*"]),
        ("mud \n snake, mud-snake", ["mud snake"] * 2),
        ("slorpit soup is for a slorpit", ["slorpit"]),
        ("slorpit soups", ["slorpit"]),
        ("505 5o5", ["sos"]),
        (None, []),
    ],
)
def test_matcher_finds_blocklist_entries(text, found):
    assert [
        BLOCKLIST_ENTRIES[index]
        for index in Matcher(BLOCKLIST_ENTRIES, ["slorpit soup"]).find(
            normalize_text(text)
        )
    ] == found


def test_scores_use_length_normalized_weight_of_full_text(spark):
    lexicon = Lexicon({"slorpit": 5.0, "grob*": 1.0}, bias=-3.0)
    rows = [
        *[
            (1, None, 0),
            (2, "", 0),
            (None, "slorpit grobs", 600 / 102),
            (4, "slorpit", 500 / 101),
        ]
        * 2,
        *[
            (5, "slorpit " + "fine " * 899, 0.5),
            (6, "fine " * 197_900 + "slorpit " * 2000, 5.0),
        ],
    ]
    docs = with_conflicting_columns(
        documents(spark, rows, "doc_id long, text string, load double")
    )
    scored = collect_rows(
        score_toxicity(docs.selectExpr("*", "'old' AS toxicity"), lexicon)
    )
    assert [row["toxicity"] for row in scored] == pytest.approx(
        [1 / (1 + math.exp(3 - density)) for *_, density in rows]
    )
    assert_conflicting_columns_preserved(scored)
    assert sorted(row.doc_id for row in drop_toxic(docs, lexicon).collect()) == [
        1,
        1,
        2,
        2,
        5,
    ]


def test_training_learns_toxic_terms_but_not_cooccurring_words(spark):
    generator = RandomTextGenerator(1)
    rows = [
        (generator.text(80, 300) + " slorpit" * 3 * toxic, toxic)
        for toxic in [0] * 700 + [1] * 100
    ]
    rows += [(f"{generator.text(80, 300)} bystander slorpit slorpit slorpit", 1)] * 20
    rows += [(None, 0), (None, 1), ("", 0), ("unlabelled " * 50, None)]
    lexicon = learn_lexicon(
        documents(spark, rows, "text string, toxic int"), max_examples=500
    )
    eval_texts = [
        f"{generator.text(80, 300)} {suffix}"
        for suffix in ("sl0rpit " * 3, "bystander", "unlabelled", "")
    ]
    scored = collect_rows(
        score_toxicity(documents(spark, enumerate(eval_texts)), lexicon)
    )
    assert [row["toxicity"] >= 0.7 for row in scored] == [True, False, False, False]


@pytest.mark.parametrize("labels", [[], [0, 0], [1, None]])
def test_training_without_both_classes_returns_empty_lexicon(spark, labels):
    examples = documents(
        spark, [("slorpit", label) for label in labels], "text string, toxic int"
    )
    assert learn_lexicon(examples).weights == {}


def make_labelled_texts(spark, extra_rows=()):
    """Build a synthetic training set in which toxic texts contain "slorpit", and append ``extra_rows``."""
    generator = RandomTextGenerator(2)
    rows = [
        (generator.text(40, 300) + " slorpit" * 3 * toxic, toxic)
        for toxic in [0] * 300 + [1] * 12
    ]
    return documents(spark, [*rows, *extra_rows], "text string, toxic int")


# Synthetic long text with 2,401 distinct words.
LONG_TEXT = " ".join(map("".join, product("bcdfghk", repeat=4)))


def test_higher_support_entries_do_not_displace_toxic_terms(spark):
    lexicon = learn_lexicon(
        make_labelled_texts(spark, [(f"{LONG_TEXT} {n}", 1) for n in range(30)])
    )
    eval_df = documents(spark, enumerate(["slorpit " * 3, "fine"]))
    assert [row.text for row in drop_toxic(eval_df, lexicon).collect()] == ["fine"]


def test_training_deduplicates_labelled_texts(spark):
    baseline, with_duplicates = (
        learn_lexicon(
            make_labelled_texts(spark, [(LONG_TEXT, 1)] * copies), max_examples=200
        )
        for copies in (1, 50)
    )
    assert baseline.weights and with_duplicates == baseline


@pytest.mark.parametrize("bound", ["max_entries", "max_matches"])
def test_training_raises_when_memory_limit_is_exceeded(spark, bound):
    with pytest.raises(JobError, match="more than 1 "):
        learn_lexicon(make_labelled_texts(spark), **{bound: 1})
