"""Order MinHash sketches of word shingles.

Based on Marçais et al., "Locality-sensitive hashing for the edit distance" (2019). Each shingle is
labeled with its occurrence number within the text. A sketch selects the few labeled shingles with the
smallest values under one hash function and keeps them in text order. Two texts therefore have the same
sketch only if they share those shingles, with the same multiplicity and in the same order.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from passata.llm.arrays import lengths_to_offsets, ragged_indices, run_offsets
from passata.llm.words import (
    Words,
    combine_hashes,
    mix64,
    rolling_hashes,
    to_utf8_bytes,
)

_POSITION_MASK = np.uint64(0xFFFFFFFF)
_RANK_MASK = ~_POSITION_MASK


class Shingles(NamedTuple):
    """Shingle hashes for a batch of texts, stored as a flat array in text order with per-text offsets."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray, width: int) -> "Shingles":
        """Build shingles of ``width`` lowercased words. A shorter or empty text produces a single shingle."""
        words = Words.split(to_utf8_bytes(pc.utf8_lower(texts)))
        counts = np.maximum(words.counts - width + 1, 1)
        rows, positions = ragged_indices(counts)
        starts = words.offsets[rows] + positions
        stops = np.minimum(starts + width, words.offsets[rows + 1])
        return cls(
            rolling_hashes(words.hashes(), starts, stops), lengths_to_offsets(counts)
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def of_text(self, index: int) -> np.ndarray:
        return self.hashes[self.offsets[index] : self.offsets[index + 1]]


def compute_order_sketches(shingles: Shingles, sketches: int, picks: int) -> np.ndarray:
    """Return ``sketches`` hashes per text, each combining the ``picks`` lowest-ranked shingles in text order."""
    labeled_hashes = combine_hashes(shingles.hashes, _occurrence_numbers(shingles))
    labels = labeled_hashes & _RANK_MASK
    positions = np.arange(len(labeled_hashes), dtype=np.uint64)
    seeds = mix64(np.arange(1, sketches + 1, dtype=np.uint64)) | 1
    signatures = np.tile(seeds, (len(shingles.counts), 1))
    for sketch_index, seed in enumerate(seeds):
        # Pack the rank into the high bits and the position into the low bits, so one min per text yields both.
        packed = labels * seed | positions
        min_positions = []
        for _ in range(picks):
            min_positions.append(
                np.minimum.reduceat(packed, shingles.offsets[:-1]) & _POSITION_MASK
            )
            packed[min_positions[-1]] |= _RANK_MASK
        for pick_positions in np.sort(min_positions, axis=0):
            signatures[:, sketch_index] = combine_hashes(
                signatures[:, sketch_index], shingles.hashes[pick_positions]
            )
    return signatures.view(np.int64)


def _occurrence_numbers(shingles: Shingles) -> np.ndarray:
    """Return the number of earlier occurrences of each shingle within its own text."""
    text_shingle_keys = combine_hashes(
        shingles.hashes, np.repeat(np.arange(len(shingles.counts)), shingles.counts)
    )
    order = np.argsort(text_shingle_keys, kind="stable")
    occurrences = np.empty(len(order), np.int64)
    occurrences[order] = ragged_indices(np.diff(run_offsets(text_shingle_keys[order])))[
        1
    ]
    return occurrences
