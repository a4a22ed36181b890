"""Earliest arrival times in a temporal graph, where each edge can be traversed only at its timestamp."""

from collections import defaultdict
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwarden.functions.times import get_time_bounds
from tickwarden.operators.joins import null_safe_join
from tickwarden.operators.ordered import SLICE, OrderedFrame
from tickwarden.operators.sweeps import Rows, map_partition_rows
from tickwarden.workspace import IterationCheckpointer


def earliest_arrivals(sources_df: DataFrame, hops: DataFrame) -> DataFrame:
    """Compute the earliest arrival time at each node over time-respecting paths of any length.

    `sources_df` and the result have the columns `graph`, `node` and `reached_at`. An edge in `hops` (`graph`,
    `hop_time`, `node`, `next_node`) can be traversed if its `node` was reached at or before `hop_time`.

    The hops are range-partitioned into time slices, and one ordered scan follows paths of any length within
    a slice. Another iteration is therefore needed only when a path crosses into a later slice, not for each
    hop. Each iteration reads only the hops from the earliest new arrival onward, and processes only the slices
    with a traversable hop out of the frontier (the nodes whose arrival time just improved).
    """
    ordered_hops = OrderedFrame.of(hops, ["graph"], ["hop_time", "node", "next_node"])
    checkpointer = IterationCheckpointer(hops.sparkSession, "arrivals")
    arrivals_df = _earliest_arrival_per_node(
        sources_df.withColumn("is_new", F.lit(True))
    )
    while True:
        frontier_df = arrivals_df.filter("is_new")
        remaining_hops_df = ordered_hops.sliced.filter(
            F.col("hop_time") >= get_time_bounds(frontier_df, "reached_at")[0]
        )
        flagged_hops_df = null_safe_join(
            remaining_hops_df, frontier_df, ["graph", "node"]
        ).selectExpr(
            SLICE,
            "graph",
            "hop_time",
            "node",
            "next_node",
            "coalesce(reached_at <= hop_time, false) AS is_open",
        )
        active_slices = (
            flagged_hops_df.filter("is_open").select(SLICE).distinct().collect()
        )
        flagged_hops_df = flagged_hops_df.filter(
            F.col(SLICE).isin([row[0] for row in active_slices])
        )
        candidates_df = map_partition_rows(
            ordered_hops.in_parts(flagged_hops_df),
            _propagate_arrivals,
            "graph string, node string, reached_at timestamp",
        )
        existing_df = arrivals_df.withColumn("is_new", F.lit(False))
        arrivals_df = _earliest_arrival_per_node(
            existing_df.unionByName(candidates_df.withColumn("is_new", F.lit(True)))
        )
        arrivals_df, updated_count = checkpointer.save_and_count(
            arrivals_df, F.col("is_new")
        )
        if not updated_count:
            return arrivals_df.drop("is_new")


def _earliest_arrival_per_node(arrivals_df: DataFrame) -> DataFrame:
    """Return the earliest arrival per node, preferring an existing arrival over a new one on ties."""
    earliest_df = arrivals_df.groupBy("graph", "node").agg(
        F.expr("min(struct(reached_at, is_new)) AS arrival")
    )
    return earliest_df.select("graph", "node", "arrival.*")


def _propagate_arrivals(hops: Rows) -> Rows:
    for (_, graph), part_rows in groupby(hops, itemgetter(0, 1)):
        visited = set()
        for hop_time, simultaneous_hops in groupby(part_rows, itemgetter(2)):
            # Hops with the same timestamp can chain in any order, so defer each until its source node is reached.
            stack, pending_by_node = [], defaultdict(list)
            for *_, node, next_node, is_traversable in simultaneous_hops:
                (
                    stack
                    if is_traversable or node in visited
                    else pending_by_node[node]
                ).append(next_node)
            while stack:
                node = stack.pop()
                if node not in visited:
                    visited.add(node)
                    stack += pending_by_node.pop(node, ())
                    yield graph, node, hop_time
