"""Connected components and shortest paths over an edge list.

Both algorithms are iterative. In each iteration, every task solves the subgraph in its partition and
a shuffle merges the results. The result is independent of how the edges are partitioned, so the edges
of a high-degree node never have to fit in a single task.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homeground.kernels.arrays import components, dense_ids, offsets, ragged_indices
from homeground.kernels.batches import chunks, is_null
from homeground.operators.joins import (
    filter_by_keys,
    join_aggregated,
    with_group_aggregates,
)
from homeground.session import checkpoint, checkpoint_iteration, ship_package

LINKS_PER_TASK = 250_000
LINK_BYTES_PER_STEP = 32 << 20

_UNREACHED = np.iinfo(np.int64).max


def connected_components(links: DataFrame) -> DataFrame:
    """Return `(node, component)` for every node in a two-column edge list. A component's ID is its minimum node.

    Each iteration contracts nodes into a neighbour of lower random priority, shrinking the graph by a
    constant factor. The number of iterations is therefore logarithmic, regardless of the graph's diameter.
    Each task processes about `LINKS_PER_TASK` edges, and the final iteration runs in a single task.
    """
    ship_package(links.sparkSession)
    links = checkpoint(links.toDF("a", "b").dropna().hint("rebalance"))
    contractions = []
    while (num_tasks := -(-links.count() // LINKS_PER_TASK)) > 1:
        contraction = checkpoint(
            _contract_neighbours(links.coalesce(num_tasks), seed=len(contractions))
        )
        contractions.append(contraction)
        links = checkpoint_iteration(
            links.join(contraction.toDF("a", "a_into"), "a")
            .join(contraction.toDF("b", "b_into"), "b")
            .filter("a_into != b_into")
            .selectExpr("least(a_into, b_into) AS a", "greatest(a_into, b_into) AS b")
            .distinct()
        )

    groups = checkpoint(_contract_remaining(links.coalesce(1)))
    if not contractions:
        return groups.withColumnRenamed("group", "component")
    for contraction in reversed(contractions):
        groups = contraction.join(groups.toDF("group", "later"), "group", "left")
        groups = groups.select("node", F.coalesce("later", "group").alias("group"))
    return with_group_aggregates(
        groups, ["group"], F.min("node").alias("component")
    ).drop("group")


def with_component(
    rows: DataFrame, node: str, links: DataFrame, name: str
) -> DataFrame:
    """Add each row's connected component as column `name`. An isolated node is its own component."""
    node_components = connected_components(links).toDF(node, name)
    return rows.join(node_components, node, "left").withColumn(
        name, F.coalesce(name, node)
    )


def _contract_neighbours(links: DataFrame, seed: int) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in chunks(batches, LINK_BYTES_PER_STEP):
            endpoints = table["ends"].combine_chunks().flatten()
            priority, node = endpoints.flatten()
            rank, unique_idx = dense_ids(
                priority.to_numpy(), node.dictionary_encode().indices.to_numpy()
            )
            roots = components(rank[0::2], rank[1::2], len(unique_idx))
            yield pa.record_batch(
                {
                    "node": node.take(unique_idx),
                    "group": endpoints.take(unique_idx[roots]),
                }
            )

    endpoint_exprs = (
        f"struct(xxhash64({seed}, {end}) AS priority, {end} AS node)" for end in "ab"
    )
    node_type = links.schema["a"].dataType.simpleString()
    return (
        links.select(F.array(*map(F.expr, endpoint_exprs)).alias("ends"))
        .mapInArrow(
            contract_partition,
            f"node {node_type}, group struct<priority: bigint, node: {node_type}>",
        )
        .groupBy("node")
        .agg(F.min("group")["node"].alias("group"))
    )


def _contract_remaining(links: DataFrame) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in chunks(batches, sys.maxsize):
            endpoints = pa.chunked_array([*table["a"].chunks, *table["b"].chunks])
            nodes = endpoints.unique().sort()
            roots = components(
                *pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1), len(nodes)
            )
            yield pa.record_batch({"node": nodes, "group": nodes.take(roots)})

    node_type = links.schema["a"].dataType.simpleString()
    return links.mapInArrow(contract_partition, f"node {node_type}, group {node_type}")


def compute_cycle_positions(successors: DataFrame) -> DataFrame:
    """Given `(node, next)` rows forming cycles, return each `node`, its `cycle`'s minimum node and the `steps` to it.

    Uses pointer jumping: each iteration doubles the lookahead. A cycle has converged once no lower node is found.
    """
    active = successors.selectExpr("node", "next", "node AS cycle", "0L AS steps")
    converged = []
    stride = 1
    while not converged or not active.isEmpty():
        lookahead = active.select(
            F.col("node").alias("next"),
            F.struct("next", "cycle", "steps").alias("ahead"),
        )
        updated = checkpoint_iteration(
            active.join(lookahead, "next", "left").selectExpr(
                "node",
                "ahead.next",
                "least(cycle, ahead.cycle) AS cycle",
                f"if(ahead.cycle < cycle, ahead.steps + {stride}, steps) AS steps",
                "ahead IS NULL OR ahead.cycle = cycle AS done",
            )
        )
        converged.append(updated.filter("done").select("node", "cycle", "steps"))
        active = updated.filter("NOT done").drop("done")
        stride = 2 * stride
    return reduce(DataFrame.union, converged)


def find_nearest_targets(links: DataFrame, targets: DataFrame) -> DataFrame:
    """Return `(node, steps, target)` with the nearest target for every node that can reach one.

    `links` is a two-column undirected edge list with an optional third column for edge length (default 1).
    `targets` has the node in its first column and the target ID in its last, which may be the same column.
    Ties are broken by the lowest target ID.
    """
    ship_package(links.sparkSession)
    bidirectional_expr = (
        "inline(array(struct(a AS node, b AS next), struct(b AS node, a AS next)))"
    )
    links = (links if len(links.columns) > 2 else links.select("*", F.lit(1))).toDF(
        "a", "b", "length"
    )
    arcs = links.selectExpr(bidirectional_expr, "length").repartitionByRange(
        "node", "next"
    )
    arcs = checkpoint(arcs.withColumn("part", F.spark_partition_id()))
    distances = checkpoint(
        targets.groupBy(F.col(targets.columns[0]).alias("node"))
        .agg(F.min(targets.columns[-1]).alias("target"))
        .selectExpr("node", "0 AS steps", "target", "true AS improved")
    )
    schema = distances.drop("improved").schema
    num_partitions = max(1, arcs.rdd.getNumPartitions())
    iteration = 0
    while True:
        frontier_arcs = join_aggregated(
            arcs, distances.filter("improved"), ["node"], "left_semi"
        )
        candidates = (
            join_aggregated(
                filter_by_keys(arcs, frontier_arcs, "part"),
                distances.filter("improved"),
                ["node"],
                "left",
            )
            .repartitionById(num_partitions, "part")
            .sortWithinPartitions("node")
            .select("node", "next", "length", "steps", "target")
            .mapInArrow(_relax_distances_in_partition, schema)
        )
        distances = checkpoint_iteration(
            distances.withColumn("improved", F.lit(False))
            .unionByName(candidates.withColumn("improved", F.lit(True)))
            .groupBy("node")
            .agg(F.min(F.struct("steps", "target", "improved")).alias("best"))
            .select("node", "best.*")
        )
        iteration += 1
        if distances.filter("improved").isEmpty():
            return distances.drop("improved")
        settled_nodes = distances.filter(F.col("steps") <= iteration).select(
            F.col("node").alias("next")
        )
        arcs = checkpoint_iteration(arcs.join(settled_nodes, "next", "left_anti"))


def _relax_distances_in_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Propagate improved distances through this partition's edges, relaxing one frontier at a time."""
    for table in chunks(batches, LINK_BYTES_PER_STEP):
        node, next_node, length, steps, target = (
            column.combine_chunks() for column in table.columns
        )
        nodes = pa.concat_arrays([node, next_node]).dictionary_encode()
        targets = target.drop_null().unique().sort()
        src, dst = nodes.indices.to_numpy().reshape(2, -1)
        degree = np.bincount(src, minlength=len(nodes.dictionary))
        arcs_by_src = np.argsort(src)
        first_arc = offsets(degree)

        # Pack each candidate's distance and target rank into one integer, so the minimum is the best candidate.
        length = length.to_numpy().astype(np.int64) << 32
        arcs = np.flatnonzero(~is_null(steps))
        best = np.full(len(degree), _UNREACHED)
        rank = pc.index_in(target.take(arcs), targets).to_numpy()
        candidates = steps.take(arcs).to_numpy().astype(np.int64) << 32 | rank
        while len(arcs):
            candidates += length[arcs]
            frontier = np.unique(dst[arcs][candidates < best[dst[arcs]]])
            np.minimum.at(best, dst[arcs], candidates)
            frontier_idx, arc_offset = ragged_indices(degree[frontier])
            arcs = arcs_by_src[first_arc[frontier[frontier_idx]] + arc_offset]
            candidates = best[frontier[frontier_idx]]
        reached = np.flatnonzero(best < _UNREACHED)
        steps, rank = np.divmod(best[reached], 1 << 32)
        columns = [
            nodes.dictionary.take(reached),
            steps.astype(np.int32),
            targets.take(rank),
        ]
        yield pa.record_batch(columns, table.drop_columns(["next", "length"]).schema)
