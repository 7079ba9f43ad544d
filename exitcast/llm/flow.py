"""Plan data transfers between shards by solving a minimum-cost flow problem."""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Callable, Hashable, Mapping, Sequence
from typing import NamedTuple

SOURCE, SINK = "source", "sink"


class Transfer(NamedTuple):
    """A transfer of bytes from an old shard to a new one. No data moves if ``old == new``."""

    old: int
    new: int
    n_bytes: int


class _ResidualGraph:
    """A residual graph. Arc ``a ^ 1`` is the reverse of arc ``a``, and its residual capacity is the flow on ``a``."""

    def __init__(self) -> None:
        self.leaving: dict[Hashable, list[int]] = defaultdict(list)
        self.heads: list[Hashable] = []
        self.room: list[int] = []
        self.costs: list[int] = []

    def add(self, tail: Hashable, head: Hashable, capacity: int, cost: int) -> int:
        for start, end, residual_capacity, arc_cost in (
            (tail, head, capacity, cost),
            (head, tail, 0, -cost),
        ):
            self.leaving[start].append(len(self.heads))
            self.heads.append(end)
            self.room.append(residual_capacity)
            self.costs.append(arc_cost)
        return len(self.heads) - 2

    def _distances(
        self, potentials: Mapping[Hashable, int]
    ) -> dict[Hashable, tuple[int, int]]:
        """Run Dijkstra from the source and return each reachable node's minimum (reduced cost, arc count)."""
        distances, heap = {}, [(0, 0, -1)]
        while heap:
            cost, n_arcs, arc = heapq.heappop(heap)
            node = self.heads[arc] if arc >= 0 else SOURCE
            if node not in distances:
                distances[node] = (cost, n_arcs)
                for next_arc in self.leaving[node]:
                    if (
                        self.room[next_arc]
                        and (head := self.heads[next_arc]) not in distances
                    ):
                        reduced_cost = (
                            self.costs[next_arc] + potentials[node] - potentials[head]
                        )
                        heapq.heappush(
                            heap, (cost + reduced_cost, n_arcs + 1, next_arc)
                        )
        return distances

    def _saturate(self, admissible_arcs: Mapping[Hashable, list[int]]) -> None:
        """Push a blocking flow through an acyclic set of arcs, augmenting until no path to the sink remains."""
        path: list[int] = []
        while path or admissible_arcs[SOURCE]:
            node = self.heads[path[-1]] if path else SOURCE
            if node == SINK:
                bottleneck = min(self.room[arc] for arc in path)
                for arc in path:
                    self.room[arc] -= bottleneck
                    self.room[arc ^ 1] += bottleneck
                path.clear()
            elif not admissible_arcs[node]:
                admissible_arcs[self.heads[path.pop() ^ 1]].pop()
            elif self.room[admissible_arcs[node][-1]]:
                path.append(admissible_arcs[node][-1])
            else:
                admissible_arcs[node].pop()

    def solve(self) -> None:
        """Compute the flow by successive shortest paths, reusing each search for all paths of the same length."""
        potentials: dict[Hashable, int] = defaultdict(int)
        while SINK in (distances := self._distances(potentials)):
            for node, (cost, _) in distances.items():
                potentials[node] += cost
            self._saturate(
                {
                    node: [
                        arc
                        for arc in reversed(self.leaving[node])
                        if distances.get(self.heads[arc], (0, 0))[1] == n_arcs + 1
                        and self.costs[arc] + potentials[node]
                        == potentials[self.heads[arc]]
                    ]
                    for node, (_, n_arcs) in distances.items()
                }
            )


def plan_transfers(
    sizes: Mapping[int, int],
    capacities: Sequence[int],
    get_zone: Callable[[int], Hashable] = lambda shard: None,
    remote_cost: int = 2,
) -> list[Transfer]:
    """Plan minimal data movement from old shards with ``sizes`` to new shards 0, 1, ... with ``capacities``.

    The cost per byte is 0 on the same shard, 1 within a zone and ``remote_cost`` across zones.
    Transfers are routed through one hub per zone, so the graph is linear rather than quadratic in
    the number of shards. Each old shard's in-place transfer is listed first.
    """
    if sum(sizes.values()) > sum(capacities) or min(capacities, default=0) < 0:
        raise ValueError("The new shards cannot hold the old ones")
    network = _ResidualGraph()
    zones = list(dict.fromkeys(map(get_zone, range(len(capacities)))))
    in_place_arcs = {}
    senders = defaultdict(list)
    receivers = defaultdict(list)
    for old, size in sorted(sizes.items()):
        network.add(SOURCE, ("old", old), size, 0)
        if 0 <= old < len(capacities):
            in_place_arcs[old] = network.add(("old", old), ("new", old), size, 0)
        for zone in zones:
            cost = 1 if zone == get_zone(old) else remote_cost
            senders[zone].append(
                (old, network.add(("old", old), ("hub", zone), size, cost))
            )
    for new, capacity in enumerate(capacities):
        receivers[get_zone(new)].append(
            (new, network.add(("hub", get_zone(new)), ("new", new), capacity, 0))
        )
        network.add(("new", new), SINK, capacity, 0)
    network.solve()

    transfers = [
        Transfer(old, old, network.room[arc ^ 1]) for old, arc in in_place_arcs.items()
    ]
    for zone in zones:
        pending_receivers = iter(receivers[zone])
        demand = 0
        for old, arc in senders[zone]:
            supply = network.room[arc ^ 1]
            while supply:
                while not demand:
                    new, inbound_arc = next(pending_receivers)
                    demand = network.room[inbound_arc ^ 1]
                transfers.append(Transfer(old, new, n_bytes := min(supply, demand)))
                supply = supply - n_bytes
                demand = demand - n_bytes
    return sorted(
        (transfer for transfer in transfers if transfer.n_bytes),
        key=lambda transfer: (transfer.old, transfer.old != transfer.new),
    )
