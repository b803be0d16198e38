"""Find the nearest source ancestor of each node in a directed acyclic graph (DAG) of any depth.

An unresolved node holds pointers (`ways`): ancestors, with their distances, that together cover every unexplored path.
It also holds the best source `found` so far. Replacing a pointer with its target's own pointers preserves this
invariant, and a node with no pointers is resolved. Resolved nodes leave the loop, so each iteration writes only the
nodes that are still unresolved.

Initially, pointers jump only through nodes that have a single pointer, which resolves chains, trees and all shallow
subgraphs. The rest is deep and densely connected. It is split into depth bands that double in height each iteration,
so that a node keeps only the few pointers that leave its band. A narrow subgraph therefore takes O(log depth)
iterations. One that is both deep and wider than `_MAX_POINTERS` still gets an exact result, but may advance by as few
as two levels per iteration.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bool_or,
    call_function,
    col,
    collect_list,
    count,
    count_if,
    explode,
    explode_outer,
    flatten,
    get,
    greatest,
    least,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from blocklag.operators import paths
from blocklag.operators.keyed import (
    join_lookup_table,
    union_by_name,
    with_column_computed_once,
)
from blocklag.runtime import materialize

# A node defers a jump that would grow its pointer count past this limit, and waits for its ancestors to advance.
_MAX_POINTERS = 64
# Compute depths and switch to depth bands once an iteration changes less than this fraction of the unresolved nodes.
_SLOW_PROGRESS_RATIO = 0.25


def find_nearest_sources(nodes: DataFrame) -> DataFrame:
    """Return the nearest `source` and its distance in `steps` for each `node` that is a source or descends from one.

    Ties go to the lowest source id. `nodes` has the columns `node`, `parents` (a small array of distinct ids) and
    `is_source`. Parents missing from `nodes` are ignored.
    """
    pointers = transform("parents", lambda parent: _pointer_struct(parent, lit(1)))
    state = nodes.select(
        "node",
        lit(0).cast("long").alias("depth"),
        F.filter(pointers, lambda _: ~col("is_source")).alias("ways"),
        when(col("is_source"), _source_distance_struct(lit(0), col("node"))).alias(
            "found"
        ),
        lit(True).alias("moved"),
    )
    resolved, use_bands = [], False
    while True:
        state = materialize(state, "ways")
        resolved.append(
            state.filter("size(ways) = 0 AND found IS NOT NULL").select(
                "node", "found.*"
            )
        )
        node_count, changed_count, pointer_count = state.agg(
            count("*"), count_if("moved"), F.sum(size("ways"))
        ).first()
        if not pointer_count:
            return union_by_name(*resolved)
        if not use_bands and changed_count < _SLOW_PROGRESS_RATIO * node_count:
            state, use_bands = _with_depths(state), True

        id_count = 2 * node_count + pointer_count
        # Merge in results from resolved nodes first, so that pointers to them are not propagated.
        unresolved = state.filter("size(ways) > 0").withColumn("moved", lit(False))
        pruned = _advance_pointers(unresolved, state, id_count, lit(False))
        can_jump = _is_in_next_band() if use_bands else size("upper.ways") == 1
        state = _advance_pointers(pruned, pruned, id_count, can_jump).drop("band_bits")


def _pointer_struct(target: Column, steps: Column) -> Column:
    return struct(target.alias("top"), steps.cast("long").alias("steps"))


def _source_distance_struct(steps: Column, source: Column) -> Column:
    return struct(steps.cast("long").alias("steps"), source.alias("source"))


def _with_depths(state: DataFrame) -> DataFrame:
    edges = state.select(
        "node", explode("ways.top").alias("top"), lit(1).cast("long").alias("steps")
    )
    with_depth = state.join(paths.find_longest_paths(edges), "node").withColumn(
        "depth", col("steps")
    )
    return union_by_name(
        materialize(with_depth.select(state.columns), "ways"),
        state.filter("size(ways) = 0"),
    )


def _is_in_next_band() -> Column:
    """Check whether a pointer's target is in the smallest depth band that the node shares with any of its targets.

    The target's own pointers must also already lead out of its half of that band.
    """
    band_bits = col("band_bits")
    depth_xor = col("depth").bitwiseXOR(col("upper.depth"))
    return (call_function("shiftright", depth_xor, band_bits) == 0) & (
        col("upper.band_bits") >= band_bits
    )


def _advance_pointers(
    nodes: DataFrame, ancestors: DataFrame, id_count: int, can_jump: Column
) -> DataFrame:
    """Drop pointers to resolved nodes, and replace those matching `can_jump` with their targets' own pointers."""
    pointer = col("way")
    target = col("upper")
    current = col("own")
    candidates = col("passed")
    exploded = (
        nodes.withColumn("way", explode_outer("ways"))
        .withColumn("top", pointer["top"])
        .drop("ways")
    )
    lookup = ancestors.select(
        col("node").alias("top"), struct(*ancestors.drop("node").columns).alias("upper")
    )

    is_unresolved = zeroifnull(array_size(target["ways"])) > 0
    extended = transform(
        target["ways"],
        lambda hop: _pointer_struct(hop["top"], pointer["steps"] + hop["steps"]),
    )
    inherited = _source_distance_struct(
        pointer["steps"] + target["found"]["steps"], target["found"]["source"]
    )
    aggregated = (
        join_lookup_table(exploded, lookup, ["top"], id_count, "node")
        .groupBy("node", "depth")
        .agg(
            F.min(least("found", when(target["found"].isNotNull(), inherited))).alias(
                "found"
            ),
            collect_list(when(is_unresolved, pointer)).alias("own"),
            collect_list(
                when(is_unresolved, when(can_jump, extended).otherwise(array(pointer)))
            ).alias("offered"),
            bool_or(col("moved") | ~is_unresolved | can_jump).alias("moved"),
            length(
                F.bin(
                    col("depth").bitwiseXOR(F.max(when(is_unresolved, target["depth"])))
                )
            ).alias("band_bits"),
        )
    )
    shortest = F.filter(
        candidates, lambda x, i: ~x["top"].eqNullSafe(get(candidates, i - 1)["top"])
    )
    is_within_limit = size(shortest) <= greatest(size(current), lit(_MAX_POINTERS))
    return (
        with_column_computed_once(aggregated, "passed", sort_array(flatten("offered")))
        .withColumn("ways", when(is_within_limit, shortest).otherwise(current))
        .drop("own", "offered", "passed")
    )
