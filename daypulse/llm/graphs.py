"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most links that a task joins up at once, about; they take some 30 MB.
LINKS_AT_ONCE = 1 << 18


def joined_up(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same nodes, each of them directly to the smallest one."""
    nodes, ends = np.unique(np.concatenate([high, low]), return_inverse=True)
    first, second = ends[: len(high)], ends[len(high) :]
    root = np.arange(len(nodes))
    while (apart := root[first] != root[second]).any():
        first, second = root[first[apart]], root[second[apart]]
        np.minimum.at(root, np.maximum(first, second), np.minimum(first, second))
        while (root != root[root]).any():
            root = root[root]
    linked = root != np.arange(len(nodes))
    return nodes[linked], nodes[root[linked]]


def _joined_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def joined(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        columns = (np.concatenate([b.column(name).to_numpy() for b in held]) for name in ("high", "low"))
        return pa.RecordBatch.from_arrays([pa.array(ends) for ends in joined_up(*columns)], names=["high", "low"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= LINKS_AT_ONCE:
            yield joined(held)
            held = []
    if held:
        yield joined(held)


def _towards_smallest(links: DataFrame, smaller_side: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to its smallest one.

    ``links`` has each link once, as ``(high, low)``. The smallest neighbour is
    found by a partial aggregation and joined back, so that a node with very
    many neighbours is never gathered in one task.
    """
    if smaller_side:
        beside = links.select(F.col("high").alias("node"), F.col("low").alias("near"))
    else:
        beside = links.select(F.col("high").alias("node"), F.col("low").alias("near")).union(links.select("low", "high"))
    smallest = beside.groupBy("node").agg(F.min("near").alias("least")).select("node", F.least("node", "least").alias("least"))
    turned = beside.join(smallest, "node")
    if smaller_side:
        moved = turned.select(F.col("near").alias("high"), F.col("least").alias("low")).union(
            smallest.select("node", "least")
        )
    else:
        moved = turned.where("near > node").select(F.col("near").alias("high"), F.col("least").alias("low"))
    return moved.where("high > low").distinct()


def _unfinished(stars: DataFrame) -> DataFrame:
    """Nodes that are linked to several smaller ones, or to a smaller and a larger one."""
    ends = stars.select(F.col("high").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
    ends = ends.union(stars.select("low", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1 and up > 0")


def connected(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every linked node; a component is its smallest node.

    ``links`` has two long columns. Each task first joins up the links it holds,
    which leaves little to do for a graph of few partitions. The graph is then
    folded into stars by turns on either side of each node until only stars are
    left, which takes a number of turns logarithmic in its size. Every turn is
    saved by ``checkpoint``.
    """
    first, second = links.columns
    ends = F.col(f"`{first}`"), F.col(f"`{second}`")
    stars = links.select(F.greatest(*ends).alias("high"), F.least(*ends).alias("low")).where("high > low")
    stars = stars.repartition("high", "low").mapInArrow(_joined_up, "high long, low long").distinct().checkpoint()
    while not _unfinished(stars).isEmpty():
        stars = _towards_smallest(_towards_smallest(stars, False), True).checkpoint()
    return stars.select(F.col("high").alias("node"), F.col("low").alias("component")).union(stars.select("low", "low").distinct())
