"""Shard documents on a consistent-hash ring with virtual nodes and bounded loads.

The method is from Mirrokni, Thorup and Zadimoghaddam, "Consistent Hashing with Bounded Loads" (2018).
All keys on the arc between two adjacent virtual nodes share the same probe sequence, so assignment
is planned from per-arc row counts, and each row then looks up its shard by its rank within its arc.
"""

import hashlib
import math
from collections import deque
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passata.llm.frames import create_local_df
from passata.llm.lineup import BucketedPrefixSum, find_interval

_PLANS_SCHEMA = "arc long, plan array<struct<start: long, stop: long, shard: int, first_slot: long>>"


@dataclass(frozen=True)
class Ring:
    """A hash ring of sorted virtual nodes and their shards. Arc ``i`` is the hash range ending at node ``i``."""

    nodes: np.ndarray
    shards: list[int]

    @classmethod
    def of(cls, num_shards: int, virtual_nodes: int, seed: int) -> "Ring":
        """Build a ring. Each shard's nodes are hashed independently, so adding a shard never moves existing nodes."""
        node_keys = (
            f"{seed}/{shard}/{node}".encode()
            for shard in range(num_shards)
            for node in range(virtual_nodes)
        )
        nodes = np.frombuffer(
            b"".join(hashlib.sha256(key).digest()[:8] for key in node_keys), "<i8"
        )
        order = np.argsort(nodes)
        return cls(nodes[order], (order // virtual_nodes).tolist())

    def arc_of(self, position: Column) -> Column:
        nodes = self.nodes

        @F.arrow_udf("long")
        def find_next_node(positions: pa.Array) -> pa.Array:
            return pa.array(np.searchsorted(nodes, np.asarray(positions)) % len(nodes))

        return find_next_node(position)

    def walk(
        self, arc_counts: Mapping[int, int], capacities: list[int]
    ) -> dict[int, list[tuple[int, int, int, int]]]:
        """Assign each arc's row ranks to shards, as ``(start, stop, shard, first_slot)`` intervals.

        All arcs probe clockwise in lockstep, so overflow never displaces a row from its primary shard.
        """
        plans = {arc: [] for arc in arc_counts}
        loads = [0] * len(capacities)
        pending = deque((arc, arc, 0) for arc in sorted(arc_counts))
        while pending:
            arc, node, num_assigned = pending.popleft()
            shard = self.shards[node]
            num_to_assign = min(
                arc_counts[arc] - num_assigned, capacities[shard] - loads[shard]
            )
            if num_to_assign:
                plans[arc].append(
                    (num_assigned, num_assigned + num_to_assign, shard, loads[shard])
                )
                loads[shard] += num_to_assign
            if num_assigned + num_to_assign < arc_counts[arc]:
                pending.append(
                    (arc, (node + 1) % len(self.shards), num_assigned + num_to_assign)
                )
        return plans


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    slack: float = 0.0,
    virtual_nodes: int = 256,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add a zero-based ``shard`` column and a ``slot`` column that numbers each shard's rows consecutively from 0.

    Each row is hashed onto the ring by id and assigned to the first shard clockwise with spare capacity.
    Without ``slack``, shard row counts differ by at most one. With it, shard capacity is
    ``1 + slack`` times the mean, rounded up, and fewer rows move when rows or shards are added.

    Every row is assigned regardless of its text, and null ids share one hash. Duplicate rows each get a
    slot and may overflow into different shards. The result is deterministic for any input partitioning.
    """
    if num_shards < 1 or slack < 0:
        raise ValueError(
            "there must be at least one shard, and the slack must not be negative"
        )
    ring = Ring.of(num_shards, virtual_nodes, seed)
    position = F.xxhash64(F.lit(seed), id_column)
    prefix_sum = BucketedPrefixSum(
        docs, ring.arc_of(position), F.lit(1), F.xxhash64(position, text_column)
    )
    arc_counts = dict(prefix_sum.totals().collect())
    plans = ring.walk(
        arc_counts, _shard_capacities(sum(arc_counts.values()), num_shards, slack)
    )

    def assign_slot(plan: Column, rank: Column, _: Column) -> Column:
        interval = find_interval(plan, rank)
        slot = interval["first_slot"] + rank - interval["start"]
        return F.struct(interval["shard"].alias("shard"), slot.alias("slot"))

    return prefix_sum.share_out(
        create_local_df(docs.sparkSession, plans.items(), _PLANS_SCHEMA), assign_slot
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet table partitioned by shard. Reading a shard's files in name order gives slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _shard_capacities(num_rows: int, num_shards: int, slack: float) -> list[int]:
    if slack:
        return [math.ceil((1 + slack) * num_rows / num_shards)] * num_shards
    return [
        num_rows // num_shards + (shard < num_rows % num_shards)
        for shard in range(num_shards)
    ]
