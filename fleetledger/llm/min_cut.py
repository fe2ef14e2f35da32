"""Minimum-cost binary labelling of a small graph via maximum flow (Greig et al., 1989)."""

from collections import Counter, deque
from collections.abc import Iterable, Sequence


def find_source_side(
    gains: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> set[int]:
    """Return the smallest node set that maximises total gain minus the weight of the cut edges.

    A positive gain is a source-to-node capacity, and a negative gain is a node-to-sink capacity.
    Flow is pushed along shortest augmenting paths. Nodes that can no longer reach the sink are
    permanently assigned to the source side and skipped in later searches.
    """
    supply = list(gains)
    residual: list[Counter] = [Counter() for _ in gains]
    for u, v, weight in edges:
        residual[u][v] += weight
        residual[v][u] += weight

    source_side: set[int] = set()
    for start in range(len(supply)):
        while supply[start] > 0 and start not in source_side:
            end, predecessors = _find_augmenting_path(
                start, supply, residual, source_side
            )
            if end is None:
                source_side.update(predecessors)
                break
            path, node = [], end
            while node != start:
                path.append((predecessors[node], node))
                node = predecessors[node]
            flow = min(supply[start], -supply[end], *(residual[a][b] for a, b in path))
            supply[start] -= flow
            supply[end] += flow
            for a, b in path:
                residual[a][b] -= flow
                residual[b][a] += flow
    return source_side


def _find_augmenting_path(
    start: int, supply: list[int], residual: list[Counter], excluded: set[int]
) -> tuple[int | None, dict[int, int]]:
    """Return the nearest node with residual sink capacity (or None) and the BFS predecessor map."""
    predecessors = {start: start}
    queue = deque([start])
    while queue:
        node = queue.popleft()
        if supply[node] < 0:
            return node, predecessors
        for neighbour, capacity in residual[node].items():
            if capacity and neighbour not in predecessors and neighbour not in excluded:
                predecessors[neighbour] = node
                queue.append(neighbour)
    return None, predecessors
