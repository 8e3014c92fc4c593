"""Minimum-cost binary labelling of graph nodes using max-flow/min-cut."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Sequence


def min_cut_labels(
    unary_costs: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Label nodes true or false at minimum total cost (Greig, Porteous and Seheult, 1989).

    A positive unary cost penalises labelling its node false and becomes the capacity from the
    source. A negative one penalises true and becomes the capacity to the sink. An edge
    `(a, b, cost)` adds its cost if the two labels differ. Nodes reachable from the source in the
    final residual graph are true, so ties resolve to the labelling with the fewest true nodes.
    """
    excess = list(unary_costs)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for a, b, cost in edges:
        residual[a][b] = residual[b][a] = residual[a].get(b, 0) + cost
    source_side = [False] * len(excess)
    for start in range(len(excess)):
        while excess[start] > 0 and not source_side[start]:
            _augment(start, excess, residual, source_side)
    return source_side


def _augment(
    start: int,
    excess: list[int],
    residual: list[dict[int, int]],
    source_side: list[bool],
) -> None:
    """Push flow along a shortest augmenting path from `start` to the sink.

    If there is none, mark the visited nodes as source-side: no later path can pass through them.
    """
    parents, queue = {start: start}, deque([start])
    while queue and excess[queue[0]] >= 0:
        node = queue.popleft()
        for neighbour, capacity in residual[node].items():
            if capacity and neighbour not in parents and not source_side[neighbour]:
                parents[neighbour] = node
                queue.append(neighbour)
    if not queue:
        for node in parents:
            source_side[node] = True
        return

    path, node = [], queue[0]
    while node != start:
        path.append((parents[node], node))
        node = parents[node]
    flow = min(excess[start], -excess[queue[0]], *(residual[a][b] for a, b in path))
    excess[start] -= flow
    excess[queue[0]] += flow
    for a, b in path:
        residual[a][b] -= flow
        residual[b][a] += flow
