"""Banded edit distance between two integer sequences.

Each column of the dynamic programming matrix is stored as two bit vectors, ``vp`` and ``vn``, marking
the rows with positive and negative vertical deltas, as in Myers, "A fast bit-vector algorithm for
approximate string matching" (1999).
"""

import numpy as np

_STRIP_SIZE = 64
_INITIAL_BAND_MARGIN = 16


def is_within_edit_distance(
    first: np.ndarray, second: np.ndarray, max_distance: int
) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most ``max_distance``.

    The band starts narrow, which is enough for most near duplicates, and widens until it covers
    every alignment that could be within ``max_distance``, so the result is exact.
    """
    shorter, longer = sorted(_strip_common_affixes(first, second), key=len)
    max_margin = (max_distance - len(longer) + len(shorter)) // 2
    if max_margin < 0:
        return False
    margin = min(_INITIAL_BAND_MARGIN, max_margin)
    while _banded_edit_distance(longer, shorter, margin) > max_distance:
        if margin == max_margin:
            return False
        margin = min(8 * margin, max_margin)
    return True


def _strip_common_affixes(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    for _ in range(2):
        length = min(len(first), len(second))
        prefix_length = np.append(first[:length] == second[:length], False).argmin()
        first = first[prefix_length:][::-1]
        second = second[prefix_length:][::-1]
    return first, second


def _banded_edit_distance(rows: np.ndarray, columns: np.ndarray, margin: int) -> int:
    """Return an upper bound on the edit distance.

    The bound is exact if an optimal alignment stays within ``margin`` diagonals of the matrix corners.
    """
    lower_bandwidth = len(rows) - len(columns) + margin
    top = bottom = vp = vn = cost_at_top = 0
    for start in range(0, len(columns), _STRIP_SIZE):
        strip = columns[start : start + _STRIP_SIZE]
        new_top = max(0, start - margin)
        new_bottom = min(len(rows), start + len(strip) + lower_bandwidth)
        vp |= ((1 << new_bottom - bottom) - 1) << bottom - top
        dropped_mask = (1 << new_top - top) - 1
        cost_at_top += (
            (vp & dropped_mask).bit_count()
            - (vn & dropped_mask).bit_count()
            + len(strip)
        )
        vp = vp >> new_top - top
        vn = vn >> new_top - top
        top = new_top
        bottom = new_bottom
        band_mask = (1 << bottom - top) - 1
        for match_bits in np.packbits(
            strip[:, None] == rows[top:bottom], axis=1, bitorder="little"
        ):
            xv = int.from_bytes(match_bits.tobytes(), "little") | vn
            d0 = ((xv & vp) + vp ^ vp) | xv
            hp = (vn | ~(d0 | vp)) << 1 | 1
            vp = ((vp & d0) << 1 | ~(d0 | hp)) & band_mask
            vn = hp & d0 & band_mask
    return cost_at_top + vp.bit_count() - vn.bit_count() + len(rows) - bottom
