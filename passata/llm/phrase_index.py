"""A positional inverted index over a corpus, with exact phrase and proximity search.

The index is a document-partitioned table, as in search engines: each segment covers a few
megabytes of whole documents and has one row of sorted positions per term. This bounds posting list
size by segment size, even for frequent terms, and lets segments be searched independently.
"""

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passata.llm.arrays import (
    slice_by_size,
    flatten_list_array,
    merge_spans,
    lengths_to_offsets,
    ragged_indices,
    to_list_array,
)
from passata.llm.frames import store, sanitize_utf8
from passata.llm.words import NOT_ALPHANUMERIC, Words, iter_chunks, to_utf8_bytes

QUERY_BLOCK_BYTES = 8 << 20

# Sentinel term that cannot collide with a word. Each document has one such row, holding its start and end offsets.
_DOCUMENT_TERM = ""
_INDEX_SCHEMA = (
    "segment long, term string, positions array<int>, doc_id long, text_hash long"
)
_MATCHES_SCHEMA = "doc_id long, text_hash long, query_id string, start long, stop long"
_WORKING_SET_SIZE = 1 << 19

_INDEX_WRITE_CONFIG = {
    # Each Arrow batch becomes one segment, so this limits the text per segment.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # Terms and positions are sorted and unique, so use delta encoding instead of dictionary encoding.
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "false",
    # Small pages and row groups keep reader and writer buffers small.
    "parquet.page.size": str(64 << 10),
    "parquet.block.size": str(8 << 20),
}


@dataclass(frozen=True)
class PhraseIndex:
    """A phrase index backed by ``table``, which can be saved and reloaded like any other DataFrame.

    Words are runs of ASCII letters, digits and non-ASCII characters; only A to Z are lowercased.
    Documents use the composite key ``(doc_id, text_hash)``, so ids may be null or duplicated.
    """

    table: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> "PhraseIndex":
        """Build the index in a single pass without a shuffle. Null texts are treated as empty."""
        texts_df = docs.select(
            F.col(id_column).cast("long").alias("doc_id"),
            F.xxhash64(text_column).alias("text_hash"),
            sanitize_utf8(text_column).alias("text"),
        )
        return cls(
            store(
                texts_df.mapInArrow(_build_segments, _INDEX_SCHEMA), _INDEX_WRITE_CONFIG
            )
        )

    def documents(self) -> DataFrame:
        """Return the ``doc_id``, ``text_hash`` and ``n_words`` of every indexed row."""
        word_count = (F.col("positions")[1] - F.col("positions")[0]).cast("long")
        return self.table.filter(F.col("term") == _DOCUMENT_TERM).select(
            "doc_id", "text_hash", word_count.alias("n_words")
        )

    def search(
        self,
        queries: DataFrame,
        window: int | None = None,
        slop: int = 0,
        block_bytes: int = QUERY_BLOCK_BYTES,
    ) -> DataFrame:
        """Search all documents for the ``text`` of each query, identified by its ``query_id``.

        With ``window``, any query n-gram of that many words counts as a match; shorter queries must
        match in full. With ``slop``, the words must appear in order with at most that many other
        words between them in total. A query without words matches nothing.

        Returns ``doc_id``, ``text_hash``, ``query_id`` as a string, and the half-open span of word
        positions ``[start, stop)``. Overlapping or adjacent matches of the same query are merged.
        Queries are processed in blocks of about ``block_bytes``, with one index scan per block.
        """
        queries = queries.select(
            F.col("query_id").cast("string"), sanitize_utf8("text").alias("text")
        )
        num_blocks = math.ceil(
            (queries.agg(F.sum(F.octet_length("text"))).first()[0] or 1) / block_bytes
        )
        block_id = F.pmod(F.xxhash64("query_id", "text"), F.lit(num_blocks))
        blocks = (
            queries.filter((block_id == i) & (F.col("text") != "")).toArrow()
            for i in range(num_blocks)
        )
        return functools.reduce(
            DataFrame.union,
            (self._matches(_Phrases.of(block, window), slop) for block in blocks),
        )

    def _matches(self, phrases: "_Phrases", slop: int) -> DataFrame:
        def search_segment(segment: pa.Table) -> pa.Table:
            return _Segment(segment, phrases, slop).matches()

        terms = pa.table(
            {"term": pa.concat_arrays([phrases.terms, pa.array([_DOCUMENT_TERM])])}
        )
        postings_df = self.table.join(
            F.broadcast(self.table.sparkSession.createDataFrame(terms)),
            "term",
            "left_semi",
        )
        return store(
            postings_df.groupBy("segment").applyInArrow(search_segment, _MATCHES_SCHEMA)
        )


def _tokenize(texts: pa.Array | pa.ChunkedArray) -> Words:
    return Words.split(
        [text.lower() for text in to_utf8_bytes(texts)], NOT_ALPHANUMERIC
    )


def _build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build one segment per batch of documents, yielding rows in ``_INDEX_SCHEMA``."""
    for segment_id, docs in enumerate(batches, TaskContext.get().partitionId() << 32):
        terms, positions, offsets = _build_postings(docs["text"])
        bounds = to_list_array(
            np.repeat(offsets, 2)[1:-1].astype(np.int32), 2 * np.arange(len(docs) + 1)
        )
        nulls = pa.nulls(len(terms), pa.int64())
        doc_columns = (
            pa.repeat(_DOCUMENT_TERM, len(docs)),
            bounds,
            docs["doc_id"],
            docs["text_hash"],
        )
        for columns in ((terms, positions, nulls, nulls), doc_columns):
            column_names = ["segment", "term", "positions", "doc_id", "text_hash"]
            yield from pa.table(
                [np.full(len(columns[0]), segment_id), *columns], column_names
            ).to_batches(10_000)


def _build_postings(texts: pa.Array) -> tuple[pa.Array, pa.ListArray, np.ndarray]:
    """Return the sorted terms, their positions in the concatenated texts, and each text's word offset."""
    tokens, word_counts = [], []
    for words in (_tokenize(texts[chunk]) for chunk in iter_chunks(texts)):
        tokens.append(words.strings())
        word_counts.append(words.counts)
    encoded = pa.concat_arrays(tokens).dictionary_encode()
    order = np.asarray(pc.sort_indices(encoded.dictionary))
    terms = encoded.dictionary.take(order)
    codes = np.argsort(order)[np.asarray(encoded.indices)]
    positions = np.sort(codes << 32 | np.arange(len(codes))).astype(np.int32)
    return (
        terms,
        to_list_array(positions, lengths_to_offsets(np.bincount(codes))),
        lengths_to_offsets(np.concatenate(word_counts)),
    )


@dataclass(frozen=True)
class _Phrases:
    """Dictionary-encoded phrases. Phrase ``i`` is ``codes[starts[i] : starts[i] + lengths[i]]``, from query ``queries[i]``."""

    query_ids: pa.ChunkedArray
    terms: pa.Array
    codes: np.ndarray
    queries: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, queries: pa.Table, window: int | None) -> "_Phrases":
        words = _tokenize(queries["text"])
        lengths = np.minimum(words.counts, window) if window else words.counts
        query_idx, word_offsets = ragged_indices(
            np.where(lengths > 0, words.counts - lengths + 1, 0)
        )
        return cls(
            queries["query_id"],
            *words.vocabulary(),
            query_idx,
            words.offsets[query_idx] + word_offsets,
            lengths[query_idx],
        )


class _Segment:
    """A segment's postings for the query terms, packed into one sorted array of ``term << 32 | position``."""

    def __init__(self, rows: pa.Table, phrases: _Phrases, slop: int):
        self.phrases, self.slop = phrases, slop
        documents = rows.filter(pc.field("term") == _DOCUMENT_TERM)
        postings = rows.filter(pc.field("term") != _DOCUMENT_TERM)
        bounds = flatten_list_array(documents["positions"])[0].reshape(-1, 2)
        order = np.lexsort(bounds.T)
        self.documents = documents.take(order)
        self.bounds = bounds[order]
        positions, lengths = flatten_list_array(postings["positions"])
        codes = np.repeat(
            np.asarray(pc.index_in(postings["term"], phrases.terms), np.int64), lengths
        )
        self.postings = np.append(
            np.sort(codes << 32 | positions), len(phrases.terms) + 1 << 32
        )
        self.term_offsets = lengths_to_offsets(
            np.bincount(codes, minlength=len(phrases.terms))
        )
        self.frequencies = np.diff(self.term_offsets)[phrases.codes]

    def matches(self) -> pa.Table:
        """Return the merged match spans for each document and query, in ``_MATCHES_SCHEMA``."""
        query_count = len(self.phrases.query_ids) or 1
        span_batches = [np.zeros((3, 0), np.int64)]
        for phrase_ids, starts, stops in self._occurrences():
            doc_idx = np.searchsorted(self.bounds[:, 1], starts, "right")
            in_bounds = stops <= self.bounds[doc_idx, 1]
            doc_starts = self.bounds[doc_idx, 0]
            pair_keys = doc_idx * query_count + self.phrases.queries[phrase_ids]
            span_batches.append(
                np.array(
                    merge_spans(
                        pair_keys[in_bounds],
                        (starts - doc_starts)[in_bounds],
                        (stops - doc_starts)[in_bounds],
                    )
                )
            )
        pair_keys, starts, stops = merge_spans(*np.concatenate(span_batches, axis=1))
        doc_idx, query_idx = np.divmod(pair_keys, query_count)
        documents = self.documents.take(doc_idx)
        query_ids = self.phrases.query_ids.take(query_idx)
        columns = [
            documents["doc_id"],
            documents["text_hash"],
            query_ids,
            starts,
            stops,
        ]
        return pa.table(columns, ["doc_id", "text_hash", "query_id", "start", "stop"])

    def _occurrences(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield phrase ids and their match spans, processing candidates in batches of bounded size."""
        starts = self.phrases.starts
        lengths = self.phrases.lengths
        missing_cumsum = lengths_to_offsets(self.frequencies == 0)
        matchable_ids = np.flatnonzero(
            missing_cumsum[starts + lengths] == missing_cumsum[starts]
        )
        for batch in slice_by_size(lengths[matchable_ids], _WORKING_SET_SIZE):
            phrase_ids = matchable_ids[batch]
            phrase_idx, word_offsets = ragged_indices(lengths[phrase_ids])
            offsets_by_freq = word_offsets[
                np.lexsort(
                    (
                        self.frequencies[starts[phrase_ids][phrase_idx] + word_offsets],
                        phrase_idx,
                    )
                )
            ]
            rarest_idx = lengths_to_offsets(lengths[phrase_ids])[:-1]
            candidate_counts = self.frequencies[
                starts[phrase_ids] + offsets_by_freq[rarest_idx]
            ] * (self.slop + 1)
            for sub_batch in slice_by_size(candidate_counts, _WORKING_SET_SIZE):
                yield self._in_order(
                    *self._intersect(
                        phrase_ids[sub_batch], offsets_by_freq, rarest_idx[sub_batch]
                    )
                )

    def _intersect(
        self,
        phrase_ids: np.ndarray,
        offsets_by_freq: np.ndarray,
        rarest_idx: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Find candidate starts by intersecting posting lists, each shifted by its word's offset in the phrase.

        ``offsets_by_freq[rarest_idx[i] + n]`` is the offset of the n-th rarest word of ``phrase_ids[i]``.
        """
        codes = self.phrases.codes
        phrase_starts = self.phrases.starts[phrase_ids]
        lengths = self.phrases.lengths[phrase_ids]
        word_offsets = offsets_by_freq[rarest_idx]
        phrase_idx, candidate_idx = ragged_indices(
            self.frequencies[phrase_starts + word_offsets] * (self.slop + 1)
        )
        postings = self.postings[
            self.term_offsets[codes[phrase_starts + word_offsets]][phrase_idx]
            + candidate_idx // (self.slop + 1)
        ]
        starts = (
            (postings & 0xFFFFFFFF)
            - word_offsets[phrase_idx]
            - candidate_idx % (self.slop + 1)
        )
        phrase_idx = phrase_idx[starts >= 0]
        starts = starts[starts >= 0]
        rank = 1
        while rank < lengths[phrase_idx].max(initial=0):
            word_offsets = offsets_by_freq[
                rarest_idx[phrase_idx] + np.minimum(rank, lengths[phrase_idx] - 1)
            ]
            has_term = (
                self._next(
                    codes[phrase_starts[phrase_idx] + word_offsets],
                    starts + word_offsets,
                )
                <= starts + word_offsets + self.slop
            )
            phrase_idx = phrase_idx[has_term]
            starts = starts[has_term]
            rank = rank + 1
        return phrase_ids[phrase_idx], starts

    def _in_order(
        self, phrase_ids: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Keep candidates whose words occur in order within the slop, and compute their stop positions."""
        codes = self.phrases.codes
        phrase_starts = self.phrases.starts[phrase_ids]
        lengths = self.phrases.lengths[phrase_ids]
        max_stops = starts + lengths + self.slop
        if not self.slop:
            return phrase_ids, starts, max_stops
        stops = starts.copy()
        for word_offset in range(lengths.max(initial=0)):
            active = (word_offset < lengths) & (stops <= max_stops)
            stops[active] = (
                self._next(codes[phrase_starts[active] + word_offset], stops[active])
                + 1
            )
        is_match = (stops <= max_stops) & (
            self._next(codes[phrase_starts], starts) == starts
        )
        return phrase_ids[is_match], starts[is_match], stops[is_match]

    def _next(self, codes: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after the given one, or a value past any segment's end if none exists."""
        return self.postings[
            np.searchsorted(self.postings, codes << 32 | positions)
        ] - (codes << 32)
