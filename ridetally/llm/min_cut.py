"""Optimal binary labelling of a small graph by minimum s-t cut (Greig et al., 1989)."""

from collections.abc import Iterable, Sequence


def label_by_min_cut(
    gains: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return labels that maximise the total gain of True nodes minus the weight of cut edges.

    A positive gain is the capacity from the source to its node, and a negative gain is the capacity
    from the node to the sink. Flow is pushed along shortest augmenting paths until none remain. The
    nodes still reachable from the source form one side of a minimum cut, the smallest if there is a
    tie.
    """
    excess = list(gains)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for u, v, weight in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + weight
    while True:
        queue = [node for node, capacity in enumerate(excess) if capacity > 0]
        parents: dict[int, int | None] = dict.fromkeys(queue)
        for node in queue:
            if excess[node] >= 0:
                for neighbour, capacity in residual[node].items():
                    if capacity and neighbour not in parents:
                        parents[neighbour] = node
                        queue.append(neighbour)
        sinks = [node for node in queue if excess[node] < 0]
        if not sinks:
            return [node in parents for node in range(len(excess))]
        for sink in sinks:
            _augment_path(sink, parents, excess, residual)


def _augment_path(
    sink: int,
    parents: dict[int, int | None],
    excess: list[int],
    residual: list[dict[int, int]],
) -> None:
    path, source = [], sink
    while (parent := parents[source]) is not None:
        path.append((parent, source))
        source = parent
    flow = min(
        excess[source], -excess[sink], *(residual[tail][head] for tail, head in path)
    )
    excess[source] -= flow
    excess[sink] += flow
    for tail, head in path:
        residual[tail][head] -= flow
        residual[head][tail] += flow
