"""Compare texts within each tile (candidate bucket) in bounded-size tasks, without a row per candidate pair.

A tile too large for one task is split into blocks. Such a tile is usually one large cluster of near-duplicates,
so `find_connected_components` first matches within two random splits, at linear cost. If many members remain
outside their tile's largest component (e.g. when duplicates are similar only to a common original), they are
compared with that component next. Only those still outside are compared with every block. No connection is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from typing import Any, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeground.llm.batches import to_record_batches, pieces, row_bytes
from homeground.operators.graph import connected_components
from homeground.operators.joins import join_salted, hint_shuffle_join
from homeground.session import checkpoint, checkpoint_iteration

# Small blocks balance load across tasks without increasing text replication in the random splits.
INITIAL_BLOCK_SIZE = 64
# Up to this many blocks, comparing all block pairs is cheaper than an extra pass.
SMALL_TILE_BLOCKS = 4


class Matcher(Protocol):
    """Two-stage text comparison: a cheap prefilter on signatures, followed by exact verification."""

    def prepare(self, texts: pa.RecordBatch) -> Iterable[Any]:
        """Return the representation of each row to keep in memory while its tile is compared."""

    def screen(self, members: Sequence[Any]) -> Callable[[int, np.ndarray], np.ndarray]:
        """Return a prefilter that takes a member index and candidate indices and flags the possible matches."""

    def measure(self, left: Any, right: Any) -> float | None:
        """Return the similarity of two members, or None if they do not match."""


def find_connected_components(
    members: DataFrame, texts: DataFrame, matcher: Matcher
) -> DataFrame:
    """Return `(node, group)` for every member with a match, where `group` identifies its connected component.

    `members` has distinct `(tile, capacity, node)` rows, where `capacity` is the number of members per block
    in that tile. `texts` has one row per `node`, with its `text` and any other columns the matcher needs.
    """
    members = _with_block_counts(members)
    splits = members.withColumn(
        "split", F.explode(F.sequence(F.lit(1), F.least("blocks", F.lit(2))))
    )
    tasks = splits.select(
        F.xxhash64("tile", "split", _assign_block("blocks", "split")).alias("task"),
        "node",
    )
    edges = _compare(
        tasks.withColumn("group", F.col("node")), texts, matcher, spanning=True
    )
    components = checkpoint_iteration(
        connected_components(edges.select("a", "b")).toDF("node", "group")
    )

    def merge_components(tiles: DataFrame, with_each_other: bool) -> DataFrame:
        tile_members = join_salted(
            _with_groups(multi_block_members, components),
            tiles,
            ["tile"],
            F.col("node"),
        )
        tasks = _build_block_pairs(
            tile_members,
            F.col("rest"),
            F.col("group") != F.col("largest"),
            with_each_other,
        )
        new_edges = _compare(tasks, texts, matcher, spanning=True).select("a", "b")
        return checkpoint_iteration(
            connected_components(new_edges.union(components)).toDF("node", "group")
        )

    multi_block_members = members.filter("blocks > 1")
    unresolved_tiles = _find_unresolved_tiles(multi_block_members, components)
    if not (
        large_unresolved_tiles := unresolved_tiles.filter(
            f"rest > {SMALL_TILE_BLOCKS} * block_size"
        )
    ).isEmpty():
        components = merge_components(large_unresolved_tiles, with_each_other=False)
        unresolved_tiles = _find_unresolved_tiles(multi_block_members, components)
    return (
        components
        if unresolved_tiles.isEmpty()
        else merge_components(unresolved_tiles, with_each_other=True)
    )


def _with_groups(members: DataFrame, components: DataFrame) -> DataFrame:
    return members.join(components, "node", "left").withColumn(
        "group", F.coalesce("group", "node")
    )


def _find_unresolved_tiles(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return tiles spanning multiple components, with the `largest` one and the member count outside it (`rest`)."""
    sizes = (
        _with_groups(members, components)
        .groupBy("tile", F.col("capacity").alias("block_size"), "group")
        .count()
    )
    largest_component = F.max(F.struct("count", "group"))["group"]
    unresolved_count = F.sum("count") - F.max("count")
    tiles = sizes.groupBy("tile", "block_size").agg(
        largest_component.alias("largest"), unresolved_count.alias("rest")
    )
    return checkpoint(tiles.filter("rest > 0"))


def find_matching_pairs(
    members: DataFrame, texts: DataFrame, matcher: Matcher
) -> DataFrame:
    """Return the distinct `(a, b, likeness)` matches within tiles. A cluster of n near-duplicates has up to n^2/2."""
    tasks = _build_block_pairs(
        _with_block_counts(members).withColumn("group", F.col("node")),
        F.col("size"),
        F.lit(True),
    )
    edges = _compare(tasks, texts, matcher, spanning=False)
    return edges.selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b", "likeness"
    ).distinct()


def _with_block_counts(members: DataFrame) -> DataFrame:
    members = checkpoint(members)
    tile_sizes = (
        members.groupBy("tile").agg(F.count("*").alias("size")).filter("size > 1")
    )
    members_with_size = join_salted(members, tile_sizes, ["tile"], F.col("node"))
    return checkpoint(
        members_with_size.withColumn(
            "blocks", F.expr(f"ceil(size / least(capacity, {INITIAL_BLOCK_SIZE}))")
        )
    )


def _assign_block(num_blocks: Column | str, *seed: str) -> Column:
    return F.pmod(F.xxhash64("node", "tile", *seed), num_blocks)


def _build_block_pairs(
    members: DataFrame,
    unresolved_count: Column,
    is_unresolved: Column,
    with_each_other: bool = True,
) -> DataFrame:
    """Build tasks that compare a tile's unresolved members with all resolved ones and, optionally, each other."""
    unresolved_blocks, resolved_blocks = (
        F.ceil(n / F.col("capacity"))
        for n in (unresolved_count, F.col("size") - unresolved_count)
    )
    block_id = F.when(is_unresolved, _assign_block(unresolved_blocks)).otherwise(
        unresolved_blocks + _assign_block(resolved_blocks)
    )
    targets_for_unresolved = F.sequence(
        F.lit(0) if with_each_other else unresolved_blocks,
        unresolved_blocks + resolved_blocks - 1,
    )
    target_blocks = F.when(is_unresolved, targets_for_unresolved).otherwise(
        F.sequence(F.lit(0), unresolved_blocks - 1)
    )
    block_pairs = members.select(
        "tile",
        "node",
        "group",
        block_id.alias("own"),
        F.explode(target_blocks).alias("partner"),
    )
    return block_pairs.selectExpr(
        "xxhash64(tile, least(own, partner), greatest(own, partner)) AS task",
        "node",
        "group",
    )


def _compare(
    tasks: DataFrame, texts: DataFrame, matcher: Matcher, spanning: bool
) -> DataFrame:
    """Compare the members of each task and return edges between the groups of matching members."""

    def iter_prepared_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for chunk in (
                batch[row_slice] for row_slice in pieces(row_bytes(batch["text"]))
            ):
                yield from zip(
                    chunk["task"].to_pylist(),
                    chunk["group"].to_pylist(),
                    matcher.prepare(chunk),
                )

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        task_columns = (
            zip(*rows)
            for _, rows in groupby(iter_prepared_rows(batches), itemgetter(0))
        )
        edges = (
            edge
            for _, groups, members in task_columns
            for edge in _iter_matches(groups, members, matcher, spanning)
        )
        return to_record_batches(
            edges,
            pa.schema({"a": pa.binary(), "b": pa.binary(), "likeness": pa.float64()}),
        )

    return (
        tasks.join(hint_shuffle_join(texts), "node")
        .repartition("task")
        .sortWithinPartitions("task", "node")
        .mapInArrow(compare_partition, "a binary, b binary, likeness double")
    )


def _iter_matches(
    groups: Sequence[bytes], members: Sequence[Any], matcher: Matcher, spanning: bool
) -> Iterator[tuple]:
    """Yield matches between groups. With `spanning`, skip already connected pairs to produce a spanning forest."""
    label_by_group = {group: index for index, group in enumerate(groups)}
    labels = np.array([label_by_group[group] for group in groups])
    prefilter = matcher.screen(members)
    for i in range(len(members) - 1):
        candidates = i + 1 + np.flatnonzero(labels[i + 1 :] != labels[i])
        for j in (
            candidates[prefilter(i, candidates)].tolist() if len(candidates) else ()
        ):
            if (
                labels[j] != labels[i]
                and (similarity := matcher.measure(members[i], members[j])) is not None
            ):
                yield groups[i], groups[j], similarity
                if spanning:
                    labels[labels == labels[j]] = labels[i]
