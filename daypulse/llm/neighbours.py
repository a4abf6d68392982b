"""Nearest vectors by cosine, found through a tree of nested k-means clusters.

The tree is fitted on a bounded sample, and every vector is then put into the
leaf whose centres it follows from the root. A query visits leaves best bin
first: a priority queue holds the clusters seen so far, the nearest centre is
opened next, and its parts are queued in turn. How many leaves are visited is
calibrated on a sample of the queries, whose true neighbours are found by
looking at all vectors: visits are widened until enough of those are reached.

Equal vectors are searched and compared once, however many rows share them;
only as many of their ids go on as one answer can hold. Leaves are put on
shelves of similar size, neighbours together and crowded ones over several. A
query is sent to each shelf once, with the leaves it visits there, so that few
copies of queries and vectors travel however many leaves are visited.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daypulse.llm.rows import read_table
from daypulse.sources.workspace import fresh_path

# Vectors that the tree is fitted on, and queries that the visits are calibrated on, at most.
SAMPLE_VECTORS = 20_000
SAMPLE_QUERIES = 300
# Parts of each cluster, and sampled vectors below which a cluster is not divided.
BRANCHES = 16
LEAF_SAMPLE = 600
# Shelves of a table that is neither small nor large, and vectors on a shelf, at least and at most, about.
SHELVES = 64
LEAST_VECTORS = 1024
MOST_VECTORS = 1 << 18
# Queries that meet a shelf in one task, about.
MOST_QUERIES = 1 << 18
# Queries and vectors that are multiplied at once.
BLOCK_QUERIES = 1024
BLOCK_VECTORS = 4096

_KEY = ("hash_a", "hash_b")


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length one in the same directions."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


class ClusterTree:
    """Nested clusters of unit vectors; node 0 is the root, and leaves have no children."""

    def __init__(self, sample: np.ndarray, seed: int = 7):
        self.centres, self.children = [sample.mean(axis=0)], [[]]
        rng, open_nodes = np.random.default_rng(seed), [(0, sample)]
        while open_nodes:
            node, inside = open_nodes.pop()
            if len(inside) <= LEAF_SAMPLE:
                continue
            centres, part = self._clusters(inside, rng)
            if len(centres) < 2:
                continue
            for i, centre in enumerate(centres):
                self.children[node].append(len(self.centres))
                open_nodes.append((len(self.centres), inside[part == i]))
                self.centres.append(centre)
                self.children.append([])
        self.centres = np.array(self.centres)

    @staticmethod
    def _clusters(vectors: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
        """Spherical k-means: centres of non-empty clusters and each vector's cluster."""
        centres = vectors[rng.choice(len(vectors), BRANCHES, replace=False)]
        for _ in range(10):
            part = (vectors @ centres.T).argmax(axis=1)
            used, part = np.unique(part, return_inverse=True)
            sums = np.zeros((len(used), vectors.shape[1]))
            np.add.at(sums, part, vectors)
            centres = sums / np.maximum(np.sqrt((sums * sums).sum(axis=1, keepdims=True)), 1e-300)
        return centres, part

    def leaf(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each unit vector, by the nearest centre at each level."""
        near, node = vectors @ self.centres.T, np.zeros(len(vectors), np.int64)
        while True:
            moved = node.copy()
            for n in np.unique(node):
                if self.children[n]:
                    rows = np.flatnonzero(node == n)
                    moved[rows] = np.array(self.children[n])[near[np.ix_(rows, self.children[n])].argmax(axis=1)]
            if (moved == node).all():
                return node
            node = moved

    def visits(self, vectors: np.ndarray, most: int | None = None) -> Iterator[list[int]]:
        """For each unit vector, its leaves from the best bin on, ``most`` at most."""
        for near in vectors @ self.centres.T:
            yield list(islice(self._best_first(near), most))

    def _best_first(self, near: np.ndarray) -> Iterator[int]:
        queue = [(0.0, 0)]
        while queue:
            node = heappop(queue)[1]
            if not self.children[node]:
                yield node
            for child in self.children[node]:
                heappush(queue, (-near[child], child))


class Shelves:
    """Where the vectors of each leaf are kept: on one shelf, or dealt over several by their hash."""

    def __init__(self, nodes: int, sizes: dict[int, int]):
        room = min(MOST_VECTORS, max(LEAST_VECTORS, sum(sizes.values()) // SHELVES))
        self.first, self.count = np.zeros(nodes, np.int64), np.ones(nodes, np.int64)
        shelf = filled = 0
        # Parts of a cluster have numbers in a row.
        for leaf, size in sorted(sizes.items()):
            if filled and filled + size > room:
                shelf, filled = shelf + 1, 0
            self.first[leaf], self.count[leaf] = shelf, -(-size // room)
            shelf, filled = shelf + self.count[leaf] - 1, filled + size

    def of_vectors(self, leaves: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        return self.first[leaves] + hashes % self.count[leaves]

    def of_visits(self, visits: list[list[int]]) -> tuple[np.ndarray, np.ndarray, pa.ListArray]:
        """Each query and shelf that meet, and the leaves visited there."""
        query, leaf = np.repeat(np.arange(len(visits)), [len(v) for v in visits]), np.concatenate(visits)
        times = self.count[leaf]
        nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        query, leaf, shelf = np.repeat(query, times), np.repeat(leaf, times), np.repeat(self.first[leaf], times) + nth
        order = np.lexsort((shelf, query))
        query, leaf, shelf = query[order], leaf[order], shelf[order]
        begins = np.flatnonzero((np.diff(query, prepend=-1) != 0) | (np.diff(shelf, prepend=-1) != 0))
        return query[begins], shelf[begins], pa.ListArray.from_arrays(pa.array(np.append(begins, len(leaf)), pa.int32()), pa.array(leaf))


def _numbers(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Lists of equal length as rows, in their own type."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Lists of equal length as rows of doubles."""
    return _numbers(column).astype(np.float64)


def _best(rows: np.ndarray, scores: np.ndarray, ids: np.ndarray, n: int) -> np.ndarray:
    """Places of the ``n`` largest scores of each row, best first, ties by the smaller id."""
    order = np.lexsort((ids, -scores, rows))
    rows = rows[order]
    return order[np.arange(len(rows)) - np.searchsorted(rows, rows) < n]


def _least(near: np.ndarray, n: int) -> np.ndarray:
    """The ``n``-th largest value of each row, or less than all if there are fewer."""
    return np.partition(near, -n, axis=1)[:, -n] if near.shape[1] >= n else np.full(len(near), -np.inf)


def _leaves(tree: ClusterTree):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield batch.append_column("leaf", pa.array(tree.leaf(unit(_matrix(batch.column("vector"))))))

    return find


def _shelved(tree: ClusterTree, shelves: Shelves):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _leaves(tree)(batches):
            shelf = shelves.of_vectors(batch.column("leaf").to_numpy(), batch.column("hash_a").to_numpy())
            yield batch.append_column("shelf", pa.array(shelf))

    return find


def _visited(tree: ClusterTree, shelves: Shelves, most: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK_QUERIES):
                block = batch.slice(start, BLOCK_QUERIES)
                query, shelf, leaves = shelves.of_visits(list(tree.visits(unit(_matrix(block.column("vector"))), most)))
                yield block.take(pa.array(query)).append_column("leaves", leaves).append_column("shelf", pa.array(shelf))

    return find


def _true_leaves(tree: ClusterTree, queries: np.ndarray, n: int):
    """For each query, the leaves of the ``n`` nearest vectors of each batch."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            vectors = unit(_matrix(batch.column("vector")))
            near, leaf = queries @ vectors.T, tree.leaf(vectors)
            rows, columns = np.nonzero(near >= _least(near, n)[:, None])
            best = _best(rows, near[rows, columns], columns, n)
            rows, columns = rows[best], columns[best]
            yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(near[rows, columns]), pa.array(leaf[columns])], names=["query", "score", "leaf"])

    return find


def _cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The cosine of each row of ``a`` with the same row of ``b``, in double precision."""
    # Large and small vectors are scaled, so that no product overflows or vanishes.
    a, b = (x / np.exp2(np.frexp(np.abs(x).max(axis=1, keepdims=True))[1]) for x in (a.astype(np.float64), b.astype(np.float64)))
    return (a * b).sum(axis=1) / (np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1)))


def _directions(vectors: np.ndarray) -> np.ndarray:
    """Unit vectors in single precision, made block by block."""
    found = np.empty(vectors.shape, np.float32)
    for i in range(0, len(vectors), BLOCK_VECTORS):
        found[i : i + BLOCK_VECTORS] = unit(vectors[i : i + BLOCK_VECTORS].astype(np.float64))
    return found


def _compared(n: int):
    def compare(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        """The ``n`` nearest vectors of each query, among those of the leaves it visits on this shelf."""
        vectors = vectors.sort_by("leaf")
        ids = vectors.column("ids").combine_chunks()
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(queries) and len(vectors):
            a, b = _numbers(queries.column("vector")), _numbers(vectors.column("vector"))
            firsts = ids.flatten().to_numpy()[ids.offsets.to_numpy()[:-1] - ids.offsets[0].as_py()]
            leaves, begins = np.unique(vectors.column("leaf").to_numpy(), return_index=True)
            ends, directions = np.append(begins[1:], len(b)), _directions(b)
            # Single precision only rules vectors out, by more than it can be wrong.
            slack = np.float32(4e-7 * (a.shape[1] + 8))
            for start in range(0, len(a), BLOCK_QUERIES):
                part = a[start : start + BLOCK_QUERIES]
                visited = queries.column("leaves").slice(start, BLOCK_QUERIES).combine_chunks()
                asked, leaf = np.repeat(np.arange(len(part)), np.diff(visited.offsets.to_numpy())), visited.flatten().to_numpy()
                towards, least = _directions(part), np.full(len(part), -np.inf, np.float32)
                best = found[0]
                for node, begin, end in zip(leaves, begins, ends):
                    who = asked[leaf == node]
                    for low in range(begin, end if len(who) else begin, BLOCK_VECTORS):
                        near = towards[who] @ directions[low : min(low + BLOCK_VECTORS, end)].T
                        new = np.isneginf(least[who])
                        if new.any():
                            least[who[new]] = _least(near[new], n) - slack
                        rows, columns = np.nonzero(near >= least[who][:, None])
                        rows, columns = who[rows], columns + low
                        if not len(rows):
                            continue
                        best = [np.concatenate(x) for x in zip(best, (rows, columns, _cosines(part[rows], b[columns])))]
                        kept = _best(best[0], best[2], firsts[best[1]], n)
                        best = [x[kept] for x in best]
                        full = np.flatnonzero(np.bincount(best[0], minlength=len(part)) == n)
                        last = np.searchsorted(best[0], full, "right") - 1
                        least[full] = np.maximum(least[full], best[2][last] - slack)
                found.append((best[0] + start, best[1], best[2]))
        rows, columns, scores = (np.concatenate(x) for x in zip(*found))
        answer = queries.select(_KEY).take(pa.array(rows)).append_column("score", pa.array(scores))
        return answer.append_column("ids", ids.take(pa.array(columns)))

    return compare


def usable(df: DataFrame, key: str, vector: str) -> DataFrame:
    """``(id, vector, hash_a, hash_b)`` of all vectors with a direction; equal vectors have equal hashes."""
    of = F.col(f"`{vector}`")
    finite = F.forall(of, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    rows = df.where(finite & F.exists(of, lambda x: x != 0)).select(F.col(f"`{key}`").cast("long").alias("id"), of.alias("vector"))
    return rows.where("id is not null").select("*", F.xxhash64("vector").alias("hash_a"), F.xxhash64(F.lit(1), "vector").alias("hash_b"))


def _sampled(rows: DataFrame, n: int) -> np.ndarray:
    """At most ``n`` of the vectors, which are distinct; the same on every run."""
    # Hashes are spread evenly: twice the share that is needed holds the first ``n``.
    share = min(1.0, 2 * (n + 100) / max(rows.count(), 1))
    low = rows.where(F.col("hash_a") <= min(int((share - 0.5) * 2**64), 2**63 - 1))
    found = low.select("vector", *_KEY).orderBy(*_KEY).limit(n).select("vector").toArrow()
    return unit(_matrix(found.column("vector"))) if len(found) else np.zeros((0, 1))


def calibrated_visits(tree: ClusterTree, vectors: DataFrame, queries: np.ndarray, n: int, recall: float) -> int:
    """Leaves to visit so that ``recall`` of the ``n`` nearest vectors of the queries lie in them."""
    order = Window.partitionBy("query").orderBy(F.desc("score"), "leaf")
    found = vectors.select("vector").mapInArrow(_true_leaves(tree, queries, n), "query long, score double, leaf long")
    nearest = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n).select("query", "leaf").toArrow()
    orders = list(tree.visits(queries))
    needed = sorted(orders[q].index(leaf) + 1 for q, leaf in zip(nearest["query"].to_pylist(), nearest["leaf"].to_pylist()))
    return needed[int(np.ceil(recall * len(needed))) - 1]


def nearest_vectors(
    df: DataFrame, queries: DataFrame, k: int = 5, key: str = "vec_id", vector: str = "embedding", recall: float = 0.96
) -> DataFrame:
    """The ``k`` nearest rows of ``df`` for each row of ``queries``, by cosine.

    Both tables have the columns ``key``, whole numbers, and ``vector``, an
    array. Returned are ``query_id``, ``rank`` from 1, ``key`` and ``score``,
    the cosine in double precision; ties go to the smaller key. A query is
    never its own neighbour: rows with its key are left out. If there are
    fewer than ``k`` other rows, all visited ones are returned. About
    ``recall`` of the true neighbours are found.

    Vectors that are NULL, empty, zero or hold NULL or values that are not
    finite take no part, nor do rows without a key and vectors whose length
    is not the usual one. Rows that share key and vector count once.
    """
    spark = df.sparkSession
    rows, asked = usable(df, key, vector), usable(queries, key, vector)
    usual = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = F.size("vector") == (usual["size"] if usual else 0)
    rows, asked = rows.where(size), asked.where(size)

    # An answer holds at most k ids of equal vectors, besides the query's own.
    place = F.dense_rank().over(Window.partitionBy(*_KEY).orderBy("id"))
    few = rows.withColumn("place", place).where(F.col("place") <= k + 1)
    distinct = few.groupBy(*_KEY).agg(F.any_value("vector").alias("vector"), F.array_sort(F.collect_set("id")).alias("ids"))
    path = fresh_path(spark, "distinct-vectors")
    distinct.write.parquet(path)
    vectors = spark.read.parquet(path)

    searched = asked.select(*_KEY, "vector").dropDuplicates(_KEY)
    sample, probes = _sampled(vectors, SAMPLE_VECTORS), _sampled(searched, SAMPLE_QUERIES)
    if not len(sample) or not len(probes):
        return spark.createDataFrame([], f"query_id long, rank int, `{key}` long, score double")
    tree = ClusterTree(sample)
    visits = calibrated_visits(tree, vectors, probes, k + 1, recall)

    kind = vectors.schema["vector"].dataType.simpleString()
    base = f"hash_a long, hash_b long, vector {kind}"
    leaves = vectors.select("vector").mapInArrow(_leaves(tree), f"vector {kind}, leaf long").groupBy("leaf").count()
    shelves = Shelves(len(tree.centres), {r["leaf"]: r["count"] for r in leaves.collect()})
    placed = vectors.mapInArrow(_shelved(tree, shelves), f"{base}, ids array<long>, leaf long, shelf long")
    visited = searched.select(*_KEY, "vector").mapInArrow(_visited(tree, shelves, visits), f"{base}, leaves array<long>, shelf long")
    # Where more queries come than one task should hold, each part of them meets the whole shelf.
    parts = visited.groupBy("shelf").agg(F.expr(f"count(*) div {MOST_QUERIES} + 1").alias("parts"))
    left = visited.join(F.broadcast(parts), "shelf").withColumn("part", F.pmod("hash_a", "parts"))
    right = placed.join(F.broadcast(parts), "shelf").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    left, right = left.select("shelf", "part", *_KEY, "vector", "leaves"), right.select("shelf", "part", "leaf", "vector", "ids")
    cell = ("shelf", "part")
    met = left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInArrow(_compared(k + 1), "hash_a long, hash_b long, score double, ids array<long>")

    order = Window.partitionBy(*_KEY).orderBy(F.desc("score"), "id")
    best = met.select(*_KEY, "score", F.explode("ids").alias("id")).withColumn("place", F.row_number().over(order))
    found = F.array_sort(F.collect_list(F.struct("place", "id", "score"))).alias("found")
    best = best.where(F.col("place") <= k + 1).groupBy(*_KEY).agg(found)
    others = F.slice(F.filter("found", lambda x: x["id"] != F.col("query_id")), 1, k)
    answers = asked.select(F.col("id").alias("query_id"), *_KEY).distinct().join(best, list(_KEY))
    return answers.select("query_id", F.posexplode(others).alias("rank", "of")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), F.col("of.id").alias(key), "of.score"
    )


def search_embeddings(spark: SparkSession, folder: str, every: int = 50) -> DataFrame:
    """The five nearest embeddings of each one whose id is divisible by ``every``."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % every == 0))
