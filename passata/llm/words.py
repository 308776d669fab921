"""Vectorized word tokenization and hashing for batches of texts, without a Python object per word."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from passata.llm.arrays import slice_by_size, lengths_to_offsets, ragged_indices

# Word separator bytes. Every set must include the space and be ASCII-only, so words stay valid UTF-8.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
NOT_ALPHABETIC = bytes(code for code in range(128) if not chr(code).isalpha())

# Intermediate arrays are about 20x the size of the input text, so tasks process it in chunks of this size.
CHUNK_BYTES = 2 << 20

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts. The words of text ``i`` have indices ``offsets[i]:offsets[i + 1]``."""

    data: bytes
    separators: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: Sequence[bytes], separators: bytes = WHITE_SPACE) -> "Words":
        # The padding lets span_hashes read eight bytes from any position.
        data = b" ".join([b"", *texts, b" " * 8])
        is_word_byte = np.frombuffer(
            data.translate(_build_word_byte_table(separators)), bool
        )
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        starts = boundaries[0::2].copy()
        stops = boundaries[1::2].copy()
        text_starts = lengths_to_offsets(np.fromiter(map(len, texts), np.int64) + 1) + 1
        return cls(
            data,
            separators,
            text_starts,
            starts,
            stops,
            np.searchsorted(starts, text_starts),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.stops)

    def strings(self) -> pa.Array:
        offsets = lengths_to_offsets(self.stops - self.starts)
        word_bytes = self.data.translate(None, self.separators)
        words = pa.LargeStringArray.from_buffers(
            len(self.starts), pa.py_buffer(offsets), pa.py_buffer(word_bytes)
        )
        return words.cast(pa.string())

    def vocabulary(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct words and each word's index into them."""
        encoded = self.strings().dictionary_encode()
        return encoded.dictionary, np.asarray(encoded.indices, np.int64)


def to_utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Return the UTF-8 bytes of each text. Nulls become empty bytes."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def iter_chunks(
    texts: pa.Array | pa.ChunkedArray, max_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices of whole texts totalling at most ``max_bytes``. An oversized text gets its own slice."""
    return slice_by_size(np.asarray(pc.binary_length(texts).fill_null(0)), max_bytes)


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace. Returns 0 for a null."""

    @F.arrow_udf("long")
    def count_words(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    Words.split(to_utf8_bytes(texts[chunk])).counts
                    for chunk in iter_chunks(texts)
                ]
            )
        )

    return count_words(text.cast("string"))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def combine_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Combine each hash with the corresponding integer value into a new hash."""
    return mix64(hashes + values.astype(np.uint64) * _HASH_MULTIPLIER)


def span_hashes(data: bytes, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Compute 64-bit hashes of byte spans of any length. ``data`` must extend seven bytes past each span."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)

    def hash_blocks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        return combine_hashes(
            mix64(uint64_view[positions] & _BYTE_MASKS[np.minimum(remaining_bytes, 8)]),
            remaining_bytes,
        )

    lengths = stops - starts
    hashes = hash_blocks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    extra_block_counts = (lengths[long_spans] - 1) // 8
    span_indices, block_indices = ragged_indices(extra_block_counts)
    positions = starts[long_spans][span_indices] + 8 * (block_indices + 1)
    hashes[long_spans] += np.add.reduceat(
        hash_blocks(positions, stops[long_spans][span_indices] - positions),
        lengths_to_offsets(extra_block_counts)[:-1],
    )
    return hashes


def rolling_hashes(
    hashes: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    base: int = _HASH_MULTIPLIER,
) -> np.ndarray:
    """Compute the rolling hash of each ``hashes[start:stop]``. A different odd ``base`` gives a different hash function."""
    powers = np.cumprod(np.full(len(hashes) + 1, base, np.uint64))
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers[:-1], out=prefix_sums[1:])
    inverse_powers = np.cumprod(
        np.full(len(hashes) + 1, pow(base, -1, 1 << 64), np.uint64), out=powers
    )
    return mix64((prefix_sums[stops] - prefix_sums[starts]) * inverse_powers[starts])


def _build_word_byte_table(separators: bytes) -> bytes:
    flags = np.ones(256, bool)
    flags[np.frombuffer(separators, np.uint8)] = False
    return flags.tobytes()
