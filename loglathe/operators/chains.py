"""Traverse chains in a table where each row points to at most one other row, such as relay routes.

Chains may have any length and may contain cycles. Traversal uses pointer jumping: each pass replaces
a row's pointer with its target's pointer, so the distance covered multiplies and the number of passes
is logarithmic in the length of the longest chain. The table keeps one row per node throughout.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    posexplode,
    size,
    struct,
    try_sum,
    when,
)

from loglathe.operators.joins import lookup
from loglathe.plans.inspection import fits_broadcast
from loglathe.plans.reuse import materialized
from loglathe.sinks.inspection import observe_counters

BROADCAST_JUMPS_PER_PASS = 7


def _jumps_per_pass(nodes_df: DataFrame) -> range:
    """Return the range of jumps for one pass: several if the nodes can be broadcast, since jumps then need no shuffle."""
    return range(BROADCAST_JUMPS_PER_PASS if fits_broadcast(nodes_df) else 1)


def _build_jump_lookup(nodes_df: DataFrame, *columns: str) -> DataFrame:
    """Build a lookup table keyed by ``jump``, with the target node's ``columns`` in the ``there`` struct."""
    return nodes_df.select(col("node").alias("jump"), struct(*columns).alias("there"))


def _materialize_with_metrics(
    nodes_df: DataFrame, **counters: Column
) -> tuple[DataFrame, dict]:
    nodes_df, observation = observe_counters(nodes_df, **counters)
    return materialized(nodes_df), observation.get


def resolve_chains(df: DataFrame, node_col: str, pointer_col: str) -> DataFrame:
    """Return each node's terminal node (``last``), the number of ``hops`` to it, and the chain's ``ending``.

    ``ending`` is 'closed' for a null pointer, 'dangling' for a pointer to a missing node, and
    'loop' if the chain reaches a cycle, in which case ``last`` and ``hops`` are null.
    """
    nodes_df = df.select(col(node_col).alias("node"), col(pointer_col).alias("jump"))
    ending = when(col("jump").isNull(), "closed").when(
        col("there").isNull(), "dangling"
    )
    nodes_df = lookup(nodes_df, _build_jump_lookup(nodes_df, "jump"), ["jump"]).select(
        "node",
        when(ending.isNull(), col("jump")).otherwise(col("node")).alias("jump"),
        ending.isNull().cast("long").alias("hops"),
        ending.alias("ending"),
    )
    nodes_df, metrics = _materialize_with_metrics(
        nodes_df, ended=count("ending"), total=count("*")
    )
    previous_metrics = None
    # If a pass resolves no new chains, all remaining chains lead into cycles.
    while metrics != previous_metrics and metrics["ended"] < metrics["total"]:
        targets_df = _build_jump_lookup(nodes_df, "jump", "hops", "ending")
        active_df = nodes_df.filter(col("ending").isNull())
        for _ in _jumps_per_pass(nodes_df):
            hops = (col("hops") + col("there.hops")).alias("hops")
            active_df = lookup(active_df, targets_df, ["jump"]).select(
                "node", "there.jump", hops, "there.ending"
            )
        updated_df = active_df.unionByName(nodes_df.filter(col("ending").isNotNull()))
        previous_metrics = metrics
        nodes_df, metrics = _materialize_with_metrics(
            updated_df, ended=count("ending"), total=count("*")
        )

    is_resolved = col("ending").isNotNull()
    return nodes_df.select(
        col("node").alias(node_col),
        coalesce("ending", lit("loop")).alias("ending"),
        when(is_resolved, col("jump")).alias("last"),
        when(is_resolved, col("hops")).alias("hops"),
    )


def roll_up_chains(
    df: DataFrame, node_col: str, pointer_col: str, weight_col: str
) -> DataFrame:
    """For each node, count the ``sources`` whose chain includes it and compute their ``total`` weight.

    Each node counts as its own source, and nodes in a cycle are counted once. Weights must be integers.
    """
    nodes_df = materialized(
        df.select(
            col(node_col).alias("node"),
            col(pointer_col).alias("jump"),
            col(node_col).alias("lowest"),
            col(weight_col).alias("own"),
            lit(1).cast("long").alias("sources"),
            col(weight_col).alias("total"),
        )
    )
    # The set of jump targets shrinks until only cycle nodes remain. Each cycle is identified by
    # its minimum node ID once that label has converged.
    metrics, converged = None, False
    while not converged:
        previous_metrics = metrics
        nodes_df, metrics = _materialize_with_metrics(
            _propagate_sums(nodes_df),
            targets=count_if("is_target"),
            renamed=count_if("renamed"),
        )
        converged = metrics["targets"] == 0 or (
            previous_metrics and metrics == {**previous_metrics, "renamed": 0}
        )

    cycle_ids_df = _build_jump_lookup(nodes_df.filter("is_target"), "lowest")
    cycle_totals_df = (
        lookup(nodes_df, cycle_ids_df, ["jump"], "inner")
        .groupBy("there.lowest")
        .agg(count("*").alias("sources"), F.sum("own").alias("total"))
    )
    output_cols = [
        col("node").alias(node_col),
        col("own").alias(weight_col),
        "sources",
        "total",
    ]
    cycle_nodes_df = lookup(
        nodes_df.filter("is_target").drop("sources", "total"),
        materialized(cycle_totals_df),
        ["lowest"],
    )
    return (
        nodes_df.filter(~col("is_target"))
        .select(*output_cols)
        .unionByName(cycle_nodes_df.select(*output_cols))
    )


def _propagate_sums(nodes_df: DataFrame) -> DataFrame:
    """Run one pointer-jumping pass of ``roll_up_chains``.

    A node's sums cover the sources less than one jump upstream of it. Adding them to every
    intermediate node it visits extends that invariant to the new, longer jump.
    """
    targets_df = _build_jump_lookup(nodes_df, "jump", "lowest")
    active_df = nodes_df.withColumns(
        {"landings": array("node"), "lowest_before": col("lowest")}
    )
    for _ in _jumps_per_pass(nodes_df):
        updates = {
            "landings": array_append("landings", col("jump")),
            "lowest": least("lowest", "there.lowest"),
            "jump": col("there.jump"),
        }
        active_df = (
            lookup(active_df, targets_df, ["jump"]).withColumns(updates).drop("there")
        )

    visits_df = active_df.select(
        "*", posexplode(array_append("landings", col("jump"))).alias("stop", "at")
    )
    is_origin = col("stop") == 0
    is_new_target = col("stop") == size("landings")
    return (
        visits_df.filter(col("at").isNotNull())
        .groupBy("at")
        .agg(
            *(
                F.max(when(is_origin, col(name))).alias(name)
                for name in ("node", "jump", "lowest", "own")
            ),
            # Within a cycle these sums double-count nodes and may overflow, but they are unused for cycle nodes.
            *(
                try_sum(when(~is_new_target, col(name))).alias(name)
                for name in ("sources", "total")
            ),
            bool_or(is_new_target).alias("is_target"),
            bool_or(is_origin & (col("lowest") != col("lowest_before"))).alias(
                "renamed"
            ),
        )
        .filter(col("node").isNotNull())
        .drop("at")
    )
