"""Minimum-cost maximum flow on a shard network, augmenting along all shortest paths per phase."""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Hashable, Iterable, Iterator
from typing import NamedTuple


class Arc(NamedTuple):
    tail: Hashable
    head: Hashable
    capacity: int
    cost: int = 0


def min_cost_flow(
    arcs: Iterable[Arc], source: Hashable, sink: Hashable
) -> list[tuple[list[Hashable], int]]:
    """Return a minimum-cost maximum flow as (path, amount) pairs. Paths omit the source and sink.

    Every cycle must have a strictly positive cost.
    """
    network = _ResidualGraph(arcs, source, sink)
    while admissible_arcs := network.cheapest_arcs():
        deque(network.saturate(admissible_arcs), maxlen=0)

    # An arc's flow is its reverse's residual capacity. Saturate those to decompose it into paths.
    network.room[::2] = network.room[1::2]
    return list(network.saturate(range(0, len(network.room), 2)))


class _ResidualGraph:
    """Indexed arcs with their residual capacities (`room`). The reverse of arc `n` is `n ^ 1`."""

    def __init__(self, arcs: Iterable[Arc], source: Hashable, sink: Hashable):
        self.source, self.sink = source, sink
        self.heads, self.room, self.costs = [], [], []
        for arc in arcs:
            self.heads += [arc.head, arc.tail]
            self.room += [arc.capacity, 0]
            self.costs += [arc.cost, -arc.cost]

    def cheapest_arcs(self) -> list[int]:
        """Return residual arcs on shortest paths by (cost, hops), or [] if the sink is unreachable."""
        residual_arcs = [arc for arc, capacity in enumerate(self.room) if capacity]
        outgoing = self._by_tail(residual_arcs)
        distances = {self.source: (0, 0)}
        queue = deque([self.source])

        def distance_via(arc: int) -> tuple[int, int]:
            cost, hops = distances[self.heads[arc ^ 1]]
            return cost + self.costs[arc], hops + 1

        while queue:
            for arc in outgoing[queue.popleft()]:
                head = self.heads[arc]
                if head not in distances or distance_via(arc) < distances[head]:
                    distances[head] = distance_via(arc)
                    queue.append(head)
        if self.sink not in distances:
            return []
        reachable_arcs = (
            arc for arc in residual_arcs if self.heads[arc ^ 1] in distances
        )
        return [
            arc
            for arc in reachable_arcs
            if distance_via(arc) == distances[self.heads[arc]]
        ]

    def saturate(self, arcs: Iterable[int]) -> Iterator[tuple[list[Hashable], int]]:
        """Push a blocking flow through acyclic `arcs`, yielding each augmenting path and amount."""
        remaining_arcs, path = self._by_tail(arcs), []
        while path or remaining_arcs[self.source]:
            node = self.heads[path[-1]] if path else self.source
            if node == self.sink:
                amount = min(self.room[arc] for arc in path)
                for arc in path:
                    self.room[arc] -= amount
                    self.room[arc ^ 1] += amount
                yield [self.heads[arc] for arc in path[:-1]], amount
                path = []
            elif not remaining_arcs[node]:
                remaining_arcs[self.heads[path.pop() ^ 1]].pop()
            elif self.room[remaining_arcs[node][-1]]:
                path.append(remaining_arcs[node][-1])
            else:
                remaining_arcs[node].pop()

    def _by_tail(self, arcs: Iterable[int]) -> dict[Hashable, list[int]]:
        outgoing = defaultdict(list)
        for arc in arcs:
            outgoing[self.heads[arc ^ 1]].append(arc)
        return outgoing
