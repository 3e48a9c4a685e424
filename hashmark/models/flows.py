"""Max-profit maximum flow (min-cost max-flow with negated costs) for small networks."""

from collections import defaultdict, deque
from collections.abc import Hashable, Sequence

# (tail, head, capacity, profit per unit of flow)
Arc = tuple[Hashable, Hashable, int, int]


def solve_max_profit_flow(
    arcs: Sequence[Arc], source: Hashable, sink: Hashable
) -> list[int]:
    """Return the flow on each arc. The network must be acyclic.

    Uses successive shortest paths: each iteration augments one unit along the most profitable
    residual path, which may cancel earlier flow. Runs in O(total flow * nodes * arcs) time.
    """
    # Residual edge 2i is the forward edge of arc i, and 2i + 1 is its reverse edge.
    residual_capacity = []
    adjacency = defaultdict(list)
    for tail, head, capacity, profit in arcs:
        adjacency[tail].append((len(residual_capacity), head, profit))
        adjacency[head].append((len(residual_capacity) + 1, tail, -profit))
        residual_capacity += [capacity, 0]
    while True:
        best = {source: 0}
        predecessors = {}
        queue = deque([source])
        while queue:
            node = queue.popleft()
            for edge, neighbour, profit in adjacency[node]:
                if residual_capacity[edge] and (
                    neighbour not in best or best[node] + profit > best[neighbour]
                ):
                    best[neighbour], predecessors[neighbour] = best[node] + profit, (
                        edge,
                        node,
                    )
                    if neighbour not in queue:
                        queue.append(neighbour)
        if sink not in best:
            return residual_capacity[1::2]
        node = sink
        while node != source:
            edge, node = predecessors[node]
            residual_capacity[edge] -= 1
            residual_capacity[edge ^ 1] += 1
