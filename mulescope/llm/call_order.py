"""Topologically sort tool calls, preserving the logged order as far as possible.

A call's position (``place``) is a turn and a depth within it. A call that does not follow one of
its dependencies is moved directly after it, and the update propagates to its own dependents. The
position's ``trail`` records the propagation path. A call ignores updates whose path already
includes it, which guarantees termination on cycles.

This takes one iteration per edge of the longest chain logged out of order. Normally, all of a
conversation's iterations run within a single row. Conversations with too many dependencies for one
row fall back to one join per iteration, which produces the same positions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mulescope.plans.scratch import materialize, materialize_counted

CALL_KEY = ["conversation", "call_id"]

_NEEDS_PER_ROW = 1_000

_PROPAGATED_POSITION_SQL = (
    "struct({0}.turn AS turn, {0}.depth + 1 AS depth, {0}.trail || array({1}) AS trail)"
)
_IS_AFTER_SQL = "array({0}.turn, {0}.depth) > array({1}.turn, {1}.depth)"


def resolve_call_positions(calls: DataFrame, dependencies: DataFrame) -> DataFrame:
    """Compute each call's position (``place``) from its ``turn`` and dependencies (``needed``)."""
    upstream_calls = calls.toDF("conversation", "needed", "needed_turn")
    dependencies = materialize(
        dependencies.join(calls, CALL_KEY).join(
            upstream_calls, ["conversation", "needed"]
        )
    )
    dependency_counts = dependencies.groupBy("conversation").count()
    large_conversations, large_count = materialize_counted(
        dependency_counts.filter(F.col("count") > _NEEDS_PER_ROW)
    )

    positions = calls.selectExpr(*CALL_KEY, "struct(turn, 0 AS depth) AS place")
    update_dfs = [
        _propagate_within_rows(
            dependencies.join(large_conversations, "conversation", "left_anti")
        )
    ]
    if large_count:
        update_dfs.append(
            _push_by_joins(
                dependencies.join(large_conversations, "conversation", "left_semi")
            )
        )
    for updates in update_dfs:
        positions = positions.union(
            updates.selectExpr(*CALL_KEY, "struct(place.turn, place.depth)")
        )
    return positions.groupBy(*CALL_KEY).agg(F.max("place").alias("place"))


def _propagate_within_rows(dependencies: DataFrame) -> DataFrame:
    """Propagate positions within one row per conversation, indexing calls in sorted ID order."""
    endpoint_structs = (
        "struct(call_id AS id, turn)",
        "struct(needed AS id, needed_turn AS turn)",
    )
    out_of_order_conversations = (
        dependencies.groupBy("conversation")
        .agg(
            F.expr(
                f"collect_list(struct({endpoint_structs[0]} AS call, {endpoint_structs[1]} AS needed)) AS links"
            )
        )
        .filter("exists(links, link -> link.needed.turn >= link.call.turn)")
        # Use a generator so the array is evaluated once rather than inside each lambda.
        .selectExpr(
            "*",
            "explode(array(sort_array(array_union(links.call, links.needed)))) calls",
        )
    )
    call_edges_sql = "filter(links, link -> link.call.id = call.id)"
    initial_state_sql = f"""transform(calls, (call, at) -> struct(
        transform({call_edges_sql}, link -> int(array_position(calls, link.needed)) - 1) AS needs,
        true AS has_moved,
        struct(call.turn AS turn, 0 AS depth, array(at) AS trail) AS place
    ))"""
    candidate_sql = _PROPAGATED_POSITION_SQL.format("state[other].place", "at")
    is_later_sql = _IS_AFTER_SQL.format(candidate_sql, "best.place")
    next_state_sql = f"""transform(state, (call, at) -> aggregate(
        call.needs,
        struct(call.needs AS needs, false AS has_moved, call.place AS place),
        (best, other) -> if(
            state[other].has_moved AND NOT array_contains(state[other].place.trail, at)
                AND if(best.has_moved, {candidate_sql} > best.place, {is_later_sql}),
            struct(call.needs AS needs, true AS has_moved, {candidate_sql} AS place),
            best
        )
    ))"""
    final_state_sql = f"""aggregate(
        calls, {initial_state_sql}, (state, unused) -> if(exists(state, call -> call.has_moved), {next_state_sql}, state)
    )"""
    positions_sql = f"zip_with(calls, {final_state_sql}, (call, last) -> struct(call.id AS call_id, last.place))"
    return out_of_order_conversations.selectExpr(
        "conversation", f"inline({positions_sql}) AS (call_id, place)"
    )


def _push_by_joins(dependencies: DataFrame) -> DataFrame:
    """Propagate positions by joining only newly moved calls, so an ordered log takes one pass."""
    endpoints = dependencies.selectExpr(
        "conversation", "stack(2, call_id, turn, needed, needed_turn)"
    )
    initial_position_sql = "struct(turn, 0 AS depth, array(call_id) AS trail) AS place"
    positions = materialize(
        endpoints.toDF(*CALL_KEY, "turn")
        .distinct()
        .selectExpr(*CALL_KEY, initial_position_sql)
    )
    frontier = positions
    while True:
        candidates = (
            dependencies.join(
                frontier.withColumnRenamed("call_id", "needed"),
                ["conversation", "needed"],
            )
            .filter("NOT array_contains(place.trail, call_id)")
            .groupBy(*CALL_KEY)
            .agg(
                F.expr(
                    f"max({_PROPAGATED_POSITION_SQL.format('place', 'call_id')}) AS offer"
                )
            )
        )
        updates = candidates.join(positions, CALL_KEY).filter(
            _IS_AFTER_SQL.format("offer", "place")
        )
        frontier, update_count = materialize_counted(
            updates.selectExpr(*CALL_KEY, "offer AS place")
        )
        if not update_count:
            return positions
        positions = materialize(
            positions.join(frontier, CALL_KEY, "left_anti").unionByName(frontier)
        )
