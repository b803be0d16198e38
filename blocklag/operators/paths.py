"""Ancestor traversal for trees and DAGs of any depth, in far fewer iterations than the path length.

The operators work on pointers: rows stating that `top` is an ancestor of `node` at distance `steps`. Any other
columns describe `top` and are propagated with it. Every iteration is materialized to shared scratch space, so
losing an executor costs only one iteration.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    coalesce,
    col,
    desc,
    explode,
    lit,
    row_number,
    struct,
    when,
)

from blocklag.operators.keyed import join_lookup_table, union_by_name
from blocklag.runtime import materialize

# Each iteration multiplies the distance a pointer covers by this factor.
_STRIDE = 4
# Only a cycle can hit this limit, as an acyclic path would need more rows than any table holds.
_MAX_PASSES = 24


def run_pointer_jumping(pointers: DataFrame) -> list[DataFrame]:
    """Resolve each node of a forest, given as one pointer per non-root node, to its root by pointer jumping.

    Returns `pointers` followed by a snapshot after each iteration; in the last, every `top` is a root. `pointers` is
    read several times, so it should be a cheap view of a materialized table. Resolved pointers are not rewritten.
    """
    pointer_count = pointers.count()
    snapshots = [pointers]
    resolved = []
    unresolved = pointers.withColumn("rooted", lit(False))
    for _ in range(_MAX_PASSES):
        extended = unresolved
        for _ in range(_STRIDE - 1):
            # A pointer with no match has reached a root. The others inherit `rooted` along with their new `top`.
            extended = _extend_pointers(
                unresolved.withColumn("rooted", lit(True)),
                union_by_name(extended, *resolved),
                pointer_count,
            )
        extended = materialize(extended, "pointers")
        unresolved = extended.filter("NOT rooted")
        snapshots.append(union_by_name(extended, *resolved).drop("rooted"))
        resolved.append(extended.filter("rooted"))
        if unresolved.isEmpty():
            return snapshots
    raise ValueError("the pointers contain a cycle")


def expand_to_ancestors(nodes: DataFrame, snapshots: list[DataFrame]) -> DataFrame:
    """Return the given nodes and all their ancestors, using the `snapshots` from `run_pointer_jumping`.

    The longest pointers are followed first, so the set stays small until the last iterations fill in the gaps.
    """
    for pointers in reversed(snapshots[:-1]):
        visited = nodes.select(array("node").alias("trail"), "node")
        for _ in range(_STRIDE - 1):
            visited = visited.join(
                pointers.select("node", "top"), "node", "left"
            ).select(
                array_append("trail", col("top")).alias("trail"),
                coalesce("top", "node").alias("node"),
            )
        nodes = visited.select(explode(array_compact("trail")).alias("node"))
    with_root = nodes.join(snapshots[-1].select("node", "top"), "node", "left")
    return with_root.select(
        explode(array_compact(array("node", "top"))).alias("node")
    ).distinct()


def find_longest_paths(edges: DataFrame) -> DataFrame:
    """Return the longest path to a root, as a pointer, for every node that has a parent.

    `edges` holds one pointer per (node, parent) pair of a DAG in which each node has a small number of parents.

    Single-parent chains are compressed once. Each node with several parents then selects one, the resulting
    forest is resolved to its roots, and the selections are updated until none improves (policy iteration).
    """
    columns = edges.columns
    with_parent_count = materialize(
        edges.selectExpr("*", "count(*) OVER (PARTITION BY node) AS parents"), "edges"
    )
    edge_count = with_parent_count.count()
    chains = run_pointer_jumping(
        with_parent_count.filter("parents = 1").select(columns)
    )[-1]
    multi_parent_edges = _extend_pointers(
        with_parent_count.filter("parents > 1").select(columns), chains, edge_count
    )

    candidates = _mark_best_candidates(
        multi_parent_edges.withColumns(
            {"option": struct(*columns), "chosen": lit(False)}
        )
    )
    resolved = chains.limit(0)
    while not candidates.filter("switched").isEmpty():
        resolved = run_pointer_jumping(candidates.filter("chosen").select("option.*"))[
            -1
        ]
        candidates = _mark_best_candidates(
            _extend_pointers(
                candidates.select("option.*", "option", "chosen"), resolved, edge_count
            )
        )
    return union_by_name(_extend_pointers(chains, resolved, edge_count), resolved)


def _mark_best_candidates(candidates: DataFrame) -> DataFrame:
    """Mark each node's best candidate. Ties keep the current choice, as switching can cost one iteration per step."""
    rank_window = Window.partitionBy("node").orderBy(
        desc("steps"), desc("chosen"), "option"
    )
    ranked = candidates.withColumn("is_best", row_number().over(rank_window) == 1)
    updated = ranked.selectExpr(
        "option", "is_best AND NOT chosen AS switched", "is_best AS chosen"
    )
    return materialize(updated, "options")


def _extend_pointers(
    pointers: DataFrame, next_hops: DataFrame, next_hop_count: int
) -> DataFrame:
    """Extend each pointer with the entry for its `top` in `next_hops`, if any. Any number of pointers may share a `top`."""
    next_hop = col("upper")
    extended_cols = {
        name: next_hop[name] for name in next_hops.columns if name != "node"
    }
    lookup = next_hops.select(
        col("node").alias("top"), struct(*extended_cols).alias("upper")
    )
    extended_cols["steps"] += col("steps")
    # A pointer holds two ids, so it counts twice towards the broadcast threshold.
    return join_lookup_table(
        pointers, lookup, ["top"], 2 * next_hop_count, "node"
    ).select(
        *(
            (
                when(next_hop.isNotNull(), extended_cols[name])
                .otherwise(col(name))
                .alias(name)
                if name in extended_cols
                else name
            )
            for name in pointers.columns
        )
    )
