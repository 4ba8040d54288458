"""Connected components of an edge list with ``node`` and ``neighbour`` columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mulescope.plans.scratch import (
    materialize,
    materialize_counted,
    materialize_unless_small,
)
from mulescope.plans.sizes import limit_partitions
from mulescope.plans.skew import lookup_join


def find_component_roots(links: DataFrame) -> DataFrame:
    """Label each node with the ``root`` of its connected component, using randomised contraction.

    Each iteration merges every node into the lowest-hash node among itself and its neighbours.
    The edge count shrinks geometrically, so even a long chain takes O(log n) iterations
    (Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020).
    """
    links, edge_count = materialize_counted(links)
    mappings = []
    while edge_count or not mappings:
        mapping = materialize(
            limit_partitions(_choose_roots(links, seed=len(mappings)), 2 * edge_count)
        )
        mappings.append(mapping)
        links, edge_count = materialize_counted(
            limit_partitions(_contract_edges(links, mapping), edge_count)
        )
    roots = mappings.pop()
    for mapping in reversed(mappings):
        final_roots = roots.selectExpr("node AS root", "root AS last_root")
        roots = lookup_join(mapping, final_roots, "root", "left").selectExpr(
            "node", "coalesce(last_root, root) AS root"
        )
        roots = materialize_unless_small(roots)
    return roots


def build_distinct_edges(rows: DataFrame, one: str, other: str) -> DataFrame:
    """Build deduplicated, undirected edges from two columns, excluding self-loops."""
    endpoints = [
        f"least({one}, {other}) AS node",
        f"greatest({one}, {other}) AS neighbour",
    ]
    return rows.filter(f"{one} != {other}").selectExpr(*endpoints).distinct()


def symmetrize_edges(links: DataFrame) -> DataFrame:
    """Return every edge in both directions."""
    return links.selectExpr(
        "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
    )


def _choose_roots(links: DataFrame, seed: int) -> DataFrame:
    def hash_expr(node: str) -> str:
        return f"xxhash64({seed}, {node})"

    candidate = f"if({hash_expr('node')} < {hash_expr('neighbour')}, node, neighbour)"
    root = F.expr(f"min_by({candidate}, {hash_expr(candidate)}) AS root")
    return symmetrize_edges(links).groupBy("node").agg(root)


def _contract_edges(links: DataFrame, roots: DataFrame) -> DataFrame:
    with_node_root = lookup_join(links, roots, "node")
    reversed_edges = with_node_root.selectExpr(
        "neighbour AS node", "root AS other_root"
    )
    return build_distinct_edges(
        lookup_join(reversed_edges, roots, "node"), "root", "other_root"
    )
