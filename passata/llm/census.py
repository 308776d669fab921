"""Find n-gram hashes shared by multiple owners, when each document has hundreds of them.

Documents are partitioned into blocks of a few megabytes. Each block deduplicates its keys before
shuffling them to buckets, so even a hot key reaches its bucket only once per block. Each bucket then
tells the blocks which of their keys are duplicated in other blocks. Keys are shuffled as one array per
block and bucket. Every step depends only on the set of rows in its group, so task retries are deterministic.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passata.llm.arrays import flatten_list_array, run_offsets, to_list_array

KEY_OCCURRENCES_SCHEMA = "bucket long, block long, keys array<long>, owners array<long>"
_DUPLICATE_KEYS_SCHEMA = "block long, keys array<long>"

BLOCK_BYTES = 4 << 20
_MULTIPLE_OWNERS = np.iinfo(np.int64).min


class KeyOccurrences(NamedTuple):
    """Key occurrences. ``routes`` selects each key's bucket and, as a second hash, reduces collisions."""

    keys: np.ndarray
    owners: np.ndarray
    routes: np.ndarray


@dataclass(frozen=True)
class DuplicateKeyFinder:
    """Find occurrences whose key also has another owner or, with ``smaller_only``, a smaller owner."""

    buckets: int
    smaller_only: bool = False

    def offers(self, block: pa.Scalar, occurrences: KeyOccurrences) -> pa.Table:
        """Return a block's distinct keys, grouped by bucket, as rows of ``KEY_OCCURRENCES_SCHEMA``."""
        groups = _KeyGroups.of(occurrences.keys, occurrences.owners)
        owners = (
            groups.least
            if self.smaller_only
            else np.where(groups.mixed, _MULTIPLE_OWNERS, groups.least)
        )
        # Sort by owner, because runs of the same owner compress very well in the shuffle.
        owner_order = np.argsort(owners)
        indices = groups.samples[owner_order]
        buckets = (occurrences.routes[indices] % self.buckets).astype(np.int64)
        packed = _pack_by_target(
            "bucket",
            buckets,
            keys=occurrences.keys[indices].view(np.int64),
            owners=owners[owner_order],
        )
        return packed.add_column(1, "block", pa.repeat(block, len(packed)))

    def replies(self, occurrences_df: DataFrame) -> DataFrame:
        """Return rows of a ``block`` and those of its ``keys`` that are duplicated in another block."""

        def find_duplicate_keys(bucket: pa.Table) -> pa.Table:
            (keys, lengths), (owners, _) = flatten_list_array(
                bucket["keys"]
            ), flatten_list_array(bucket["owners"])
            is_duplicate = self._rivalled(_KeyGroups.of(keys, owners), owners)
            return _pack_by_target(
                "block",
                np.repeat(np.asarray(bucket["block"]), lengths)[is_duplicate],
                keys=keys[is_duplicate],
            )

        return occurrences_df.groupBy("bucket").applyInArrow(
            find_duplicate_keys, _DUPLICATE_KEYS_SCHEMA
        )

    def rivalled(
        self, occurrences: KeyOccurrences, duplicate_keys: pa.Table
    ) -> np.ndarray:
        """Return a mask of a block's occurrences that are duplicated in the same or another block.

        ``duplicate_keys`` holds this block's rows from :meth:`replies`.
        """
        groups = _KeyGroups.of(occurrences.keys, occurrences.owners)
        in_other_block = pc.is_in(
            occurrences.keys[groups.samples].view(np.int64),
            pc.list_flatten(duplicate_keys["keys"]),
        )
        return np.asarray(in_other_block)[groups.numbers] | self._rivalled(
            groups, occurrences.owners
        )

    def _rivalled(self, groups: "_KeyGroups", owners: np.ndarray) -> np.ndarray:
        return (
            owners > groups.least[groups.numbers]
            if self.smaller_only
            else groups.mixed[groups.numbers]
        )


def estimate_block_count(df: DataFrame, row_bytes: Column) -> int:
    """Return a block count that keeps all cores busy and limits blocks to about ``BLOCK_BYTES`` each."""
    total_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    return max(
        4 * df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_bytes / BLOCK_BYTES),
    )


class _KeyGroups(NamedTuple):
    """Occurrences grouped by key.

    ``numbers`` is the group id of each occurrence. For each group, ``samples`` is the index of one
    occurrence, ``least`` is the minimum owner and ``mixed`` is whether it has multiple owners.
    """

    numbers: np.ndarray
    samples: np.ndarray
    least: np.ndarray
    mixed: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, owners: np.ndarray) -> "_KeyGroups":
        order = np.argsort(keys)
        offsets = run_offsets(keys[order])
        starts, owners = offsets[:-1], owners[order]
        group_ids = np.empty(len(keys), np.int64)
        group_ids[order] = np.repeat(np.arange(len(starts)), np.diff(offsets))
        min_owners = np.minimum.reduceat(owners, starts)
        return cls(
            group_ids,
            order[starts],
            min_owners,
            np.maximum.reduceat(owners, starts) != min_owners,
        )


def _pack_by_target(
    target_column: str, targets: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    """Return one row per distinct target, with each column's values collected into an array."""
    order = np.argsort(targets, kind="stable")
    offsets = run_offsets(targets[order])
    list_columns = {
        column: to_list_array(values[order], offsets)
        for column, values in columns.items()
    }
    return pa.table({target_column: targets[order[offsets[:-1]]], **list_columns})
