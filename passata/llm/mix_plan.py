"""Plan a data mix from token totals: compute per-source targets and a min-cost flow that meets them.

A *pattern* is the set of sources that a document belongs to. Plan size scales with the number of
patterns, not with the size of the corpus.
"""

import math
from collections import Counter, defaultdict, deque
from collections.abc import Mapping

Source = str | None
SourceSet = tuple[Source, ...]

_STEPS_PER_PASS = 16


def allocate_capped_budget(
    weights: Mapping[Source, float], caps: Mapping[Source, float], budget: float
) -> dict[Source, float]:
    """Allocate the budget by weight, redistributing anything above a source's cap to the other sources."""
    targets = dict.fromkeys(caps, 0.0)
    weighted_sources = sorted(
        (source for source in caps if weights.get(source, 0) > 0),
        key=lambda s: caps[s] / weights[s],
    )
    remaining_weight = sum(weights[source] for source in weighted_sources)
    for source in weighted_sources:
        targets[source] = float(
            min(
                caps[source],
                budget * weights[source] / max(remaining_weight, weights[source]),
            )
        )
        budget = budget - targets[source]
        remaining_weight = remaining_weight - weights[source]
    return targets


def solve_min_cost_flow(
    sizes: Mapping[SourceSet, int], quotas: Mapping[Source, int], max_passes: float
) -> dict[SourceSet, dict[Source, int]]:
    """Return the tokens routed from each pattern to its sources, filling quotas with minimal repetition.

    Each pattern is supplied by parallel arcs of increasing cost, each with a capacity of 1/16 of a
    pass over its documents, so the cost of repetition is convex. All other arcs have zero cost. The
    successive shortest path algorithm therefore reduces to saturating those arcs in cost order, using
    augmenting paths that may reroute earlier flow from one source to another.
    """
    network = _ResidualNetwork(quotas)
    routed = Counter()
    for step in range(1, math.ceil(max_passes * _STEPS_PER_PASS) + 1):
        passes = min(step / _STEPS_PER_PASS, max_passes)
        for pattern, size in sizes.items():
            while pushed := network.augment(
                pattern, math.floor(size * passes) - routed[pattern]
            ):
                routed[pattern] += pushed
    flows = network.flows
    return {
        pattern: {s: flows[s][pattern] for s in pattern if flows[s][pattern]}
        for pattern in sizes
    }


class _ResidualNetwork:
    """The residual network between patterns and sources."""

    def __init__(self, quotas: Mapping[Source, int]):
        self.flows: dict[Source, Counter[SourceSet]] = defaultdict(Counter)
        self._unmet = Counter(quotas)
        self._dead_ends: set[Source] = set()

    def augment(self, pattern: SourceSet, supply: int) -> int:
        """Push up to ``supply`` along one augmenting path to an unmet quota and return the amount pushed."""
        path = self._path_from(pattern) if supply > 0 else []
        if not path:
            return 0
        # Each pattern after the first cancels flow to the preceding source on the path.
        reverse_arcs = [
            (supplier, source) for (_, source), (supplier, _) in zip(path, path[1:])
        ]
        sink = path[-1][1]
        amount = min(
            supply,
            self._unmet[sink],
            *(self.flows[source][supplier] for supplier, source in reverse_arcs),
        )
        for supplier, source in path:
            self.flows[source][supplier] += amount
        for supplier, source in reverse_arcs:
            self.flows[source][supplier] -= amount
        self._unmet[sink] -= amount
        return amount

    def _path_from(self, pattern: SourceSet) -> list[tuple[SourceSet, Source]]:
        """Return the forward arcs of a shortest path (BFS) to an unmet quota, or an empty list if none exists."""
        visited, queue = set(), deque([(pattern, [])])
        while queue:
            supplier, path = queue.popleft()
            unvisited = [
                source
                for source in supplier
                if source not in visited and source not in self._dead_ends
            ]
            for source in unvisited:
                if self._unmet[source] > 0:
                    return [*path, (supplier, source)]
            visited.update(unvisited)
            for source in unvisited:
                extended_path = [*path, (supplier, source)]
                queue.extend(
                    (neighbor, extended_path)
                    for neighbor, amount in self.flows[source].items()
                    if amount
                )
        self._dead_ends |= visited
        return []
