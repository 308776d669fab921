"""Tests for batch tokenization and hashing, checked against pure Python equivalents."""

import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from passata.llm.arrays import slice_by_size, merge_spans, ranges
from passata.llm.words import NOT_ALPHANUMERIC, Words, rolling_hashes

deterministic_settings = settings(deadline=None, database=None, derandomize=True)
texts = st.lists(
    st.text("ab \t\n\x0b\x00,é\xa0🍅", max_size=40).map(str.encode), max_size=6
)


@deterministic_settings
@given(texts)
def test_tokenization_and_vocabulary_encoding_match_python(batch):
    for words, expected in (
        (Words.split(batch), [text.split() for text in batch]),
        (
            Words.split(batch, NOT_ALPHANUMERIC),
            [re.findall(rb"[a-z\x80-\xff]+", text) for text in batch],
        ),
    ):
        vocabulary, codes = words.vocabulary()
        assert words.counts.tolist() == [len(tokens) for tokens in expected]
        assert vocabulary.take(codes).to_pylist() == [
            word.decode() for tokens in expected for word in tokens
        ]


@deterministic_settings
@given(texts)
def test_word_and_bigram_hashes_are_consistent_and_collision_free(batch):
    words = b" ".join(batch).split()
    hashes = Words.split(batch).hashes()
    starts = np.arange(max(len(words) - 1, 0))
    for items, keys in (
        (words, hashes),
        (list(zip(words, words[1:])), rolling_hashes(hashes, starts, starts + 2)),
    ):
        assert (
            len(set(items)) == len(set(keys)) == len(set(zip(items, keys, strict=True)))
        )


def test_long_word_hashes_depend_on_every_byte_and_chunk_order():
    long_words = [
        b"a" * 50_000 + middle + b"a" * 50_000 for middle in (b"", b"b", b"c")
    ]
    words = [*long_words, b"12345678abcdefgh", b"abcdefgh12345678", b"a", b"a\x00"]
    assert len(set(Words.split(words).hashes())) == len(words)


@deterministic_settings
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 20), st.integers(1, 5))))
def test_merged_spans_preserve_coverage_and_are_not_adjacent(spans):
    groups, starts, lengths = np.array(spans, np.int64).reshape(-1, 3).T
    groups, starts, stops = merge_spans(groups, starts, starts + lengths)
    covered = sorted(
        {
            100 * group + start + offset
            for group, start, length in spans
            for offset in range(length)
        }
    )
    assert ranges(100 * groups + starts, 100 * groups + stops).tolist() == covered
    assert len(groups) == sum(pos - 1 not in covered for pos in covered)


def test_slices_respect_size_limit_except_for_oversized_items():
    assert list(slice_by_size(np.array([3, 2, 9, 0, 5]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]
