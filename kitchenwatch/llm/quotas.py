"""Compute per-source quotas for a data mix and allocate document words to fill them.

Both steps operate on aggregates, with one total per source or set of sources.
"""

import math
from collections import defaultdict, deque
from collections.abc import Mapping

Source = str | None
# The sources that a document belongs to.
Pattern = tuple[Source, ...]

# Number of increasing cost tiers in each epoch over a pattern's words.
STEPS_PER_EPOCH = 16
_WORD_TOLERANCE = 1e-6


def source_order(source: Source) -> tuple[bool, str]:
    """Return a sort key that orders sources by code point, with nulls last."""
    return source is None, source or ""


def allocate_budget(
    budget: float, weights: Mapping[Source, float], limits: Mapping[Source, float]
) -> dict[Source, float]:
    """Split ``budget`` by weight, redistributing any excess over a source's limit the same way.

    Sources without a weight get a zero quota, and weights for unknown sources are ignored.
    """
    quotas = dict.fromkeys(limits, 0.0)
    weighted_sources = [source for source in limits if weights.get(source, 0) > 0]
    remaining_weight = math.fsum(weights[source] for source in weighted_sources)
    for source in sorted(
        weighted_sources, key=lambda source: limits[source] / weights[source]
    ):
        fraction = weights[source] / max(remaining_weight, weights[source])
        quotas[source] = float(min(limits[source], budget * fraction))
        budget = budget - quotas[source]
        remaining_weight = remaining_weight - weights[source]
    return quotas


def solve_word_flow(
    pattern_sizes: Mapping[Pattern, int],
    quotas: Mapping[Source, float],
    max_epochs: int,
) -> dict[Pattern, dict[Source, float]]:
    """Allocate each pattern's words to its sources by solving a min-cost max-flow problem.

    A pattern supplies its words up to ``max_epochs`` times, in tiers of increasing cost. There are
    no other costs, so the shortest augmenting path always starts at the cheapest tier with spare
    capacity. Processing the tiers in order is therefore optimal for any convex repetition cost.
    A quota is left partly unfilled if the patterns cannot supply enough words.
    """
    network = _FlowNetwork(quotas)
    for _ in range(max_epochs * STEPS_PER_EPOCH):
        for pattern, size in pattern_sizes.items():
            network.offer(pattern, size / STEPS_PER_EPOCH)
    return {
        pattern: {
            source: network.inflows[source][pattern]
            for source in pattern
            if network.inflows[source].get(pattern, 0) > _WORD_TOLERANCE
        }
        for pattern in pattern_sizes
    }


class _FlowNetwork:
    """The current flow from patterns to sources, and each source's remaining quota."""

    def __init__(self, quotas: Mapping[Source, float]):
        self.open_quotas = defaultdict(float, quotas)
        self.inflows: dict[Source, dict[Pattern, float]] = defaultdict(
            lambda: defaultdict(float)
        )
        # Sources with no path to an unfilled quota. Adding flow never creates such a path.
        self.saturated: set[Source] = set()

    def offer(self, pattern: Pattern, supply: float) -> None:
        """Push as much of a pattern's ``supply`` as possible, rerouting existing flow as needed."""
        while supply > _WORD_TOLERANCE and (path := self._path_from(pattern)):
            target = path[-1][1]
            reverse_edges = [
                (rerouted, old_source)
                for (_, old_source), (rerouted, _) in zip(path, path[1:])
            ]
            capacities = (
                self.inflows[old_source][rerouted]
                for rerouted, old_source in reverse_edges
            )
            path_flow = min(supply, self.open_quotas[target], *capacities)
            for supplier, source in path:
                self.inflows[source][supplier] += path_flow
            for rerouted, old_source in reverse_edges:
                self.inflows[old_source][rerouted] -= path_flow
            self.open_quotas[target] -= path_flow
            supply -= path_flow

    def _path_from(self, pattern: Pattern) -> list[tuple[Pattern, Source]]:
        """Find the shortest augmenting path to an unfilled quota by breadth-first search."""
        paths = {
            source: [(pattern, source)]
            for source in pattern
            if source not in self.saturated
        }
        queue = deque(paths)
        while queue:
            source = queue.popleft()
            if self.open_quotas[source] > _WORD_TOLERANCE:
                return paths[source]
            for supplier, flow in self.inflows[source].items():
                for neighbour in supplier if flow > _WORD_TOLERANCE else ():
                    if neighbour not in paths and neighbour not in self.saturated:
                        paths[neighbour] = [*paths[source], (supplier, neighbour)]
                        queue.append(neighbour)
        self.saturated.update(paths)
        return []
