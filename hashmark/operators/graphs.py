"""Graph algorithms that traverse paths of any length in a logarithmic number of iterations."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hashmark.operators.joins import join_dimension
from hashmark.scratch import IterationState, materialize, write_and_reload

_BIDIRECTIONAL_EDGES_SQL = (
    "inline(array(named_struct('a', a, 'b', b), named_struct('a', b, 'b', a)))"
)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node in the edge list ``(a, b)`` with its connected ``component``.

    An edge with one null endpoint only declares a node. Each iteration contracts every node into
    the lowest-hashing of itself and its neighbours, which shrinks any graph by a constant factor on
    average (Boegeholz, Brand and Todor, "In-database connected component analysis", 2020). Fully
    contracted components drop out, and a high-degree node costs only a partial aggregate.
    """
    active_edges = edges.selectExpr(_BIDIRECTIONAL_EDGES_SQL).filter("a IS NOT NULL")
    mappings = []
    for seed in count():
        active_edges = write_and_reload(active_edges.distinct())
        if mappings and active_edges.isEmpty():
            break
        min_hash_node_sql = (
            f"if(b IS NULL OR xxhash64(a, {seed}) <= xxhash64(b, {seed}), a, b)"
        )
        mapping = materialize(
            active_edges.selectExpr("a AS node", f"{min_hash_node_sql} AS lower")
            .groupBy("node")
            .agg(expr(f"min_by(lower, xxhash64(lower, {seed})) AS component"))
        )
        mappings.append(mapping)
        active_edges = (
            active_edges.filter("a < b")
            .join(mapping.toDF("a", "new_a"), "a")
            .join(mapping.toDF("b", "new_b"), "b")
            .filter("new_a != new_b")
            .selectExpr("new_a AS a", "new_b AS b")
            .selectExpr(_BIDIRECTIONAL_EDGES_SQL)
        )

    # Compose the mappings in reverse order so that every join except the last stays small.
    components = mappings.pop()
    for mapping in reversed(mappings):
        components = mapping.join(
            components.toDF("component", "merged_into"), "component", "left"
        ).selectExpr("node", "coalesce(merged_into, component) AS component")
    return materialize(components)


def find_roots(parents: DataFrame) -> DataFrame:
    """Return the ``root`` and ``depth`` of each node in a forest of ``(node, parent)`` rows.

    Roots have a null parent, and every non-null parent must exist as a node. Uses pointer jumping:
    each iteration doubles the distance covered by following the current ancestor's own pointer.
    """
    state = IterationState(
        parents.selectExpr(
            "node", "coalesce(parent, node) AS root", "int(parent IS NOT NULL) AS depth"
        )
    )
    max_hops = 1
    # A node whose depth is less than ``max_hops`` has already reached its root.
    while not (pending := state.rows.filter(f"depth = {max_hops}")).isEmpty():
        ancestors = state.rows.toDF("root", "next_root", "further")
        updated = join_dimension(pending, ancestors, ["root"]).selectExpr(
            "node", "next_root AS root", "depth + further AS depth"
        )
        state.advance(updated.unionByName(state.rows.filter(f"depth < {max_hops}")))
        max_hops *= 2
    return state.rows
