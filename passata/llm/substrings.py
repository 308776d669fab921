"""Exact substring deduplication: remove long passages found in an earlier document, using difference-cover anchors.

A difference cover is a set of residues such that, for any two positions, some common shift smaller
than the period maps both into the set. Short anchors are hashed only at those residues, about a
fifth of all positions, yet any two identical windows contain an anchor at the same offset.

Anchors shared by multiple documents are then expanded in both directions to the windows containing
them. Windows are compared by hash against the lowest-id document that has them instead of pairwise,
so a very frequent passage costs no more per occurrence than one that occurs twice.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from passata.llm.arrays import (
    list_sums,
    merge_spans,
    ragged_indices,
    ranges,
    to_list_array,
)
from passata.llm.census import (
    BLOCK_BYTES,
    KEY_OCCURRENCES_SCHEMA,
    DuplicateKeyFinder,
    KeyOccurrences,
    estimate_block_count,
)
from passata.llm.frames import (
    get_unused_column_names,
    split_by_key,
    store,
    expand_struct,
)
from passata.llm.words import Words, rolling_hashes, to_utf8_bytes
from passata.operators.joins import join_lookup

_RESULT_SCHEMA = "n_words long, n_removed long, removed array<struct<start: long, stop: long>>, kept_text string"
_SECOND_HASH_BASE = 0xD1342543DE82EF95
# Per-row overhead added to the text size, so that rows without text still count toward the block size.
_ROW_BYTES = 64


@dataclass(frozen=True)
class DifferenceCover:
    """Residues whose pairwise differences cover every residue modulo the period. The default is a perfect difference set."""

    period: int = 31
    residues: tuple[int, ...] = (0, 1, 3, 8, 12, 18)

    def __post_init__(self):
        if (
            len({(a - b) % self.period for a in self.residues for b in self.residues})
            < self.period
        ):
            raise ValueError(
                f"{self.residues} is no difference cover modulo {self.period}"
            )

    def holds(self, positions: np.ndarray) -> np.ndarray:
        return np.isin(np.arange(self.period), np.mod(self.residues, self.period))[
            positions % self.period
        ]


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 50,
    cover: DifferenceCover = DifferenceCover(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every run of ``window`` consecutive words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared against the input texts without normalization.
    Adds ``n_words``, ``n_removed``, ``removed`` (half-open spans of zero-based word positions) and
    ``kept_text``, which preserves the original whitespace between the remaining words.

    A null text has no words and stays null. Rows with a null id are left intact and do not affect other
    rows. Rows with the same id are never deduplicated against each other, so duplicate rows get the same
    result; a row whose duplicates would overflow a block is processed only once. Texts are never truncated.
    """
    if window < cover.period:
        raise ValueError("the window must be at least as long as the cover's period")
    key_column, result_column = get_unused_column_names(docs, "key", "result")
    keyed_df = docs.withColumn(
        key_column,
        F.struct(
            F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash")
        ),
    )
    size, row_count = F.col("size"), F.col("count")
    row_bytes = F.zeroifnull(F.octet_length(text_column)).cast("long") + _ROW_BYTES
    key_counts_df = store(keyed_df.groupBy(key_column, row_bytes.alias("size")).count())
    is_hot_key = (row_count > 1) & (row_count * size > BLOCK_BYTES)
    num_blocks = estimate_block_count(
        key_counts_df, F.when(is_hot_key, size).otherwise(row_count * size)
    )

    def add_result_column(df: DataFrame) -> DataFrame:
        return _remove_passages_by_block(
            df, num_blocks, window, cover, id_column, text_column
        ).toDF(*df.columns, result_column)

    hot_keys_df = key_counts_df.filter(is_hot_key)
    if hot_keys_df.isEmpty():
        return expand_struct(add_result_column(docs), F.col(result_column)).drop(
            result_column
        )
    skewed_df, regular_df = split_by_key(keyed_df, hot_keys_df, key_column)
    hot_results_df, regular_df = split_by_key(
        store(
            add_result_column(regular_df.union(skewed_df.dropDuplicates([key_column])))
        ),
        hot_keys_df,
        key_column,
    )
    result_df = regular_df.union(
        join_lookup(
            skewed_df, hot_results_df.select(key_column, result_column), [key_column]
        )
    )
    return expand_struct(result_df, F.col(result_column)).drop(
        key_column, result_column
    )


def _remove_passages_by_block(
    docs: DataFrame,
    num_blocks: int,
    window: int,
    cover: DifferenceCover,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return the columns of ``docs`` under positional names, followed by a ``_RESULT_SCHEMA`` struct."""
    aliases = [f"column_{i}" for i in range(len(docs.columns))]
    id_alias, text_alias = (
        aliases[docs.columns.index(column)] for column in (id_column, text_column)
    )
    renamed_df = docs.toDF(*aliases)
    anchor_finder = DuplicateKeyFinder(num_blocks)
    window_finder = DuplicateKeyFinder(num_blocks, smaller_only=True)

    def group_by_block():
        return renamed_df.select(
            F.pmod(F.xxhash64(id_alias, text_alias), F.lit(num_blocks)).alias("block"),
            "*",
        ).groupBy("block")

    def parse_block(table: pa.Table) -> _DocumentBlock:
        return _DocumentBlock(table[id_alias], table[text_alias], window, cover)

    def find_candidate_windows(
        block: _DocumentBlock, anchor_duplicates: pa.Table
    ) -> np.ndarray:
        return block.windows_around(
            anchor_finder.rivalled(block.anchor_claims(), anchor_duplicates)
        )

    def emit_anchor_keys(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        return anchor_finder.offers(key[0], parse_block(table).anchor_claims())

    def emit_window_keys(
        key: tuple[pa.Scalar, ...], table: pa.Table, anchor_duplicates: pa.Table
    ) -> pa.Table:
        block = parse_block(table)
        return window_finder.offers(
            key[0],
            block.window_claims(find_candidate_windows(block, anchor_duplicates)),
        )

    def remove_duplicate_windows(table: pa.Table, duplicates: pa.Table) -> pa.Table:
        block = parse_block(table)
        starts = find_candidate_windows(
            block, duplicates.filter(duplicates["of_anchors"])
        )
        window_duplicates = duplicates.filter(pc.invert(duplicates["of_anchors"]))
        duplicate_starts = starts[
            window_finder.rivalled(block.window_claims(starts), window_duplicates)
        ]
        return table.select(aliases).append_column(
            "result", block.without_windows(duplicate_starts)
        )

    anchor_duplicates_df = anchor_finder.replies(
        group_by_block().applyInArrow(emit_anchor_keys, KEY_OCCURRENCES_SCHEMA)
    )
    window_duplicates_df = window_finder.replies(
        group_by_block()
        .cogroup(anchor_duplicates_df.groupBy("block"))
        .applyInArrow(emit_window_keys, KEY_OCCURRENCES_SCHEMA)
    )
    duplicates_df = anchor_duplicates_df.withColumn("of_anchors", F.lit(True)).union(
        window_duplicates_df.withColumn("of_anchors", F.lit(False))
    )
    schema = StructType(
        [*renamed_df.schema, StructField("result", StructType.fromDDL(_RESULT_SCHEMA))]
    )
    return (
        group_by_block()
        .cogroup(duplicates_df.groupBy("block"))
        .applyInArrow(remove_duplicate_windows, schema)
    )


class _DocumentBlock:
    """The tokenized documents of one block. Positions are word offsets into the concatenated documents."""

    def __init__(
        self,
        ids: pa.ChunkedArray,
        texts: pa.ChunkedArray,
        window: int,
        cover: DifferenceCover,
    ):
        self.texts = texts
        self.window = window
        self.anchor_length = window - cover.period + 1
        self.ids = np.asarray(ids.cast(pa.int64()).fill_null(0))
        self.words = Words.split(to_utf8_bytes(texts))
        self.hashes = self.words.hashes()
        word_counts = self.words.counts
        self.rows, word_offsets = ragged_indices(word_counts)
        is_eligible = np.asarray(ids.is_valid()) & (word_counts >= window)
        max_anchor_offsets = np.where(is_eligible, word_counts - self.anchor_length, -1)
        self.anchors = np.flatnonzero(
            cover.holds(word_offsets) & (word_offsets <= max_anchor_offsets[self.rows])
        )

    def anchor_claims(self) -> KeyOccurrences:
        keys = rolling_hashes(
            self.hashes, self.anchors, self.anchors + self.anchor_length
        )
        return KeyOccurrences(keys, self.ids[self.rows[self.anchors]], keys)

    def windows_around(self, selected: np.ndarray) -> np.ndarray:
        """Return the start positions of all windows that contain a selected anchor."""
        anchors = self.anchors[selected]
        rows = self.rows[anchors]
        min_starts = np.maximum(
            anchors + self.anchor_length - self.window, self.words.offsets[rows]
        )
        max_starts = np.minimum(anchors, self.words.offsets[rows + 1] - self.window)
        return ranges(*merge_spans(rows, min_starts, max_starts + 1)[1:])

    def window_claims(self, starts: np.ndarray) -> KeyOccurrences:
        stops = starts + self.window
        routing_hashes = rolling_hashes(self.hashes, starts, stops, _SECOND_HASH_BASE)
        return KeyOccurrences(
            rolling_hashes(self.hashes, starts, stops),
            self.ids[self.rows[starts]],
            routing_hashes,
        )

    def without_windows(self, starts: np.ndarray) -> pa.StructArray:
        """Remove the windows at ``starts`` and return one ``_RESULT_SCHEMA`` struct per document."""
        words = self.words
        rows, starts, stops = merge_spans(
            self.rows[starts], starts, starts + self.window
        )
        span_offsets = np.searchsorted(rows, np.arange(len(self.ids) + 1))
        doc_starts = words.offsets[rows]
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, stops - doc_starts], ["start", "stop"]
        )
        byte_starts = words.starts[starts].tolist()
        byte_stops = words.stops[stops - 1].tolist()
        cleaned_texts = []
        for row in range(len(self.ids)):
            row_spans = slice(span_offsets[row], span_offsets[row + 1])
            keep_starts, keep_stops = [
                words.text_starts[row],
                *byte_stops[row_spans],
            ], [*byte_starts[row_spans], words.text_starts[row + 1] - 1]
            head, *rest = (
                words.data[start:stop]
                for start, stop in zip(keep_starts, keep_stops, strict=True)
            )
            cleaned_texts.append(
                b"".join([head, *(fragment.lstrip() for fragment in rest)]).decode(
                    errors="replace"
                )
            )
        kept_texts = pa.array(
            cleaned_texts, pa.string(), mask=np.asarray(self.texts.is_null())
        )
        fields = [
            words.counts,
            list_sums(stops - starts, span_offsets),
            to_list_array(spans, span_offsets),
            kept_texts,
        ]
        return pa.StructArray.from_arrays(
            fields, ["n_words", "n_removed", "removed", "kept_text"]
        )
