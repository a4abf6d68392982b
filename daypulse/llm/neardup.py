"""Near-duplicate documents from an LSH forest over MinHash signatures.

A document is the set of its five-word shingles, and two documents are linked
when their sets overlap enough. Documents with equal sets form one class and
only its smallest id goes on.

The forest looks at each signature in several orders, as one tree for each. In
a tree, documents whose signatures begin alike lie in one region, and a region
that is crowded is divided by a longer prefix. Each document is compared with a
few members of its region at each depth, chosen alike for all: the smallest id
and some at random. Those are its neighbours with the longest common prefix
where a region is small, and they connect a large group of copies without
comparing all its pairs.

Candidate pairs are confirmed on the full sets: first each document with the
most alike of its smaller neighbours, then the pairs that are not connected yet.
Most pairs of a large group never need a look at their texts that way.

Some pairs of a crowded region are then still uncompared, such as two copies
amid thousands of texts that share only their boilerplate. Members of crowded
regions that are not all connected are therefore joined on the rarest shingles
of their sets. Similar sets always have one of those in common, so no pair of
a region is missed, however many members it has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daypulse.llm.graphs import connected
from daypulse.llm.rows import packed, read_table, row_hash, saved, unpacked
from daypulse.llm.words import mixed, run_hashes, word_hashes

SHINGLE_WORDS = 5
HASHES = 64
TREES = 16
# Signature values that the documents of a region share, from crowded to sparse regions.
DEPTHS = (4, 8, 12, 16)
# Least share of equal signature values for a pair to be compared in full. For
# pairs at a similarity of 0.8 the share is lower once in about 100,000 pairs.
SIGNATURE_SHARE = 0.58
# Shingles are counted in this many cells. Counts only decide which shingles
# are looked at first, so two shingles in one cell do no harm.
COUNT_CELLS = 1 << 20
# Documents on either side of a join that one cell of a common shingle holds, about.
CELL_DOCUMENTS = 1000
# Cells that ids are marked in, to leave most other texts out before a join. They
# are sent to every executor as 64-bit words, 4 MB in all, however many ids there are.
ID_CELLS = 1 << 24

_MULTIPLIERS = np.random.default_rng(7).integers(0, 2**63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
# Where at most one member was not chosen, all pairs have been compared.
_CROWDED = "n > size(chosen) + 1"
# Region members are the least ids after flipping these bits.
_FLIPS = (0, 0x2B8F3A6D5C9E7145, 0x51D6E2B93F847C2A, 0x3C79A5F1D80E62B7)


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of five-word runs, or of all words if there are fewer."""
    words = word_hashes(text, lower=True)
    return np.unique(run_hashes(words, min(SHINGLE_WORDS, max(len(words), 1))))


def signature(hashes: np.ndarray) -> np.ndarray:
    """The least value of a non-empty set under each hash function, as 16 bits."""
    least = np.full(HASHES, np.iinfo(np.uint64).max, dtype=np.uint64)
    for i in range(0, len(hashes), 4096):
        np.minimum(least, (hashes[i : i + 4096, None] * _MULTIPLIERS).min(axis=0), out=least)
    return (mixed(least) >> np.uint64(48)).astype(np.uint16)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingles(t) for t in batch.column("text").to_pylist()]
        values = np.array([signature(s) if len(s) else np.zeros(HASHES, np.uint16) for s in sets]).reshape(-1, HASHES)
        places = mixed(np.arange(2, dtype=np.uint64) + np.uint64(1))
        digests = np.array([[mixed(s ^ p).sum(dtype=np.uint64) for p in places] for s in sets], dtype=np.uint64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("id"),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array(digests[:, 0].view(np.int64)),
                pa.array(digests[:, 1].view(np.int64)),
                _lists(values.astype(np.uint16).view(np.int16), pa.int16()),
            ],
            names=["id", "n_shingles", "set_a", "set_b", "signature"],
        )


def _lists(table: np.ndarray, kind: pa.DataType) -> pa.Array:
    offsets = np.arange(len(table) + 1, dtype=np.int32) * table.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(table.reshape(-1), kind))


def _confirmed(percent: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for left, right in zip(batch.column("left_text"), batch.column("right_text")):
                a, b = shingles(left.as_py()), shingles(right.as_py())
                common = len(np.intersect1d(a, b, assume_unique=True))
                linked.append(100 * common >= percent * (len(a) + len(b) - common))
            yield batch.select(["left", "right"]).filter(pa.array(linked, pa.bool_()))

    return confirm


def _chosen(flip: int) -> Column:
    return F.min(F.col("id").bitwiseXOR(F.lit(flip))).bitwiseXOR(F.lit(flip))


def shared_regions(members: DataFrame) -> DataFrame:
    """Regions with several members: ``(region, n, chosen)`` with those that all others are compared with."""
    chosen = F.array_distinct(F.array(*map(_chosen, _FLIPS)))
    return members.groupBy("region").agg(F.count(F.lit(1)).alias("n"), chosen.alias("chosen")).where("n > 1")


def region(tree: Column, depth: int) -> Column:
    """The key of a document's region in a tree: its first ``depth`` signature values in the order of the tree."""
    ring = F.concat("signature", F.slice("signature", 1, DEPTHS[-1]))
    return F.xxhash64(tree, F.slice(ring, tree * DEPTHS[0] + 1, depth))


def forest(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All regions to look at, as ``(id, region)`` and as by :func:`shared_regions`.

    Only crowded regions are divided. In the others all pairs are compared
    already, so longer prefixes would not bring any new one.
    """
    trees = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1)))
    members = documents.select("id", "signature", trees.alias("tree")).select("id", "tree", region(F.col("tree"), DEPTHS[0]).alias("region"))
    shared = saved(shared_regions(members), "regions")
    members = saved(members.join(shared.select("region", F.expr(_CROWDED).alias("crowded")), "region"), "region-members")
    crowded = members.where("crowded").groupBy("id").agg(F.collect_set("tree").alias("trees"))
    below = F.array(*[region(F.col("tree"), depth) for depth in DEPTHS[1:]])
    divided = documents.join(crowded, "id").select("id", "signature", F.explode("trees").alias("tree"))
    divided = saved(divided.select("id", F.explode(below).alias("region")), "divided-regions")
    return members.select("id", "region").union(divided), saved(shared.union(shared_regions(divided)), "shared-regions")


def candidates(documents: DataFrame, members: DataFrame, shared: DataFrame) -> DataFrame:
    """Pairs of ids whose signatures meet in the forest and agree enough: ``(left, right, equal)``, the smaller id left."""
    met = members.join(shared, "region").select("id", F.explode("chosen").alias("other"))
    pairs = (
        met.where("id != other").select(F.least("id", "other").alias("left"), F.greatest("id", "other").alias("right")).distinct()
    )
    signed = documents.select("id", "signature")
    left = signed.select(F.col("id").alias("left"), F.col("signature").alias("a"))
    right = signed.select(F.col("id").alias("right"), F.col("signature").alias("b"))
    equal = F.size(F.filter(F.zip_with("a", "b", lambda x, y: x == y), lambda same: same))
    pairs = pairs.join(left, "left").join(right, "right").select("left", "right", equal.alias("equal"))
    return pairs.where(F.col("equal") >= SIGNATURE_SHARE * HASHES)


def likely(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose id is in ``ids``, and some others, found without shuffling texts.

    Ids are marked in a fixed number of cells. With far more ids than cells
    all rows pass, and the join that follows is left with the whole work.
    """
    cell = F.pmod(F.xxhash64("id"), F.lit(ID_CELLS))
    marks = ids.select(cell.alias("cell")).groupBy(F.expr("cell div 64").alias("word"))
    marks = marks.agg(F.bit_or(F.expr("shiftleft(1L, cast(cell % 64 as int))")).alias("marks"))
    placed = texts.withColumn("cell", cell).withColumn("word", F.expr("cell div 64"))
    return placed.join(F.broadcast(marks), "word").where("getbit(marks, cast(cell % 64 as int)) = 1").select(*texts.columns)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(COUNT_CELLS, np.int64)
    for batch in batches:
        for text in batch.column("text").to_pylist():
            np.add.at(counts, shingles(text) % np.uint64(COUNT_CELLS), 1)
    cells = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(counts[cells])], names=["cell", "n"])


def rarest(hashes: np.ndarray, counts: np.ndarray, percent: int) -> np.ndarray:
    """The rarest shingles of a set, rarest first: as many as a similar set cannot all lack."""
    ordered = hashes[np.argsort(counts[hashes % np.uint64(len(counts))], kind="stable")]
    return ordered[: len(hashes) + percent * len(hashes) // -100 + 1]


def _rare_shingles(counts: np.ndarray, percent: int):
    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(t) for t in batch.column("text").to_pylist()]
            rare = [rarest(s, counts, percent) for s in sets]
            lengths = [len(r) for r in rare]
            rows = np.repeat(np.arange(len(sets)), lengths)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate([*rare, np.zeros(0, np.uint64)]).view(np.int64)),
                    batch.column("id").take(pa.array(rows)),
                    batch.column("component").take(pa.array(rows)),
                    pa.array(np.repeat([len(s) for s in sets], lengths).astype(np.int64)),
                    pa.array(np.concatenate([*map(np.arange, lengths), np.zeros(0, np.int64)]).astype(np.int64)),
                ],
                names=["shingle", "id", "component", "size", "place"],
            )

    return look_up


def unconnected_pairs(texts: DataFrame, crowded: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(left, right)`` of ``crowded`` that may be similar and have different components.

    ``crowded`` has ``(id, component)``. No similar pair is left out: in one
    order of all shingles, the first one that two similar sets have in common
    is among the rarest of both, and enough shingles follow it in each.
    """
    near = likely(texts, crowded)
    counts = np.zeros(COUNT_CELLS, np.int32)
    found = near.select("text").mapInArrow(_counts, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts[found["cell"].to_numpy()] = np.minimum(found["n"].to_numpy(), np.iinfo(np.int32).max)
    kind = "shingle long, id long, component long, size long, place long"
    members = near.join(crowded, "id").select("id", "component", "text")
    rare = saved(members.mapInArrow(_rare_shingles(counts, percent), kind), "rare-shingles")

    # One side of each pair is outside the largest component that has the shingle.
    largest = (
        rare.groupBy("shingle", "component")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("shingle")
        .agg(F.sum("n").alias("all"), F.max(F.struct("n", "component")).alias("largest"))
        .where("all > largest.n")
        .select(
            "shingle",
            F.col("largest.component").alias("main"),
            F.expr(f"(all - largest.n) div {CELL_DOCUMENTS} + 1").alias("left_cells"),
            F.expr(f"all div {CELL_DOCUMENTS} + 1").alias("right_cells"),
        )
    )
    # A common shingle is split into a grid of cells, and each pair meets in one of them.
    placed = rare.join(largest, "shingle")
    row, column = (F.pmod(F.xxhash64("id"), F.col(c)) for c in ("left_cells", "right_cells"))
    left = placed.where("component != main").select(
        "shingle",
        row.alias("row"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("right_cells") - 1)).alias("column"),
        F.struct("id", "component", "size", "place", "main").alias("a"),
    )
    right = placed.select(
        "shingle",
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("left_cells") - 1)).alias("row"),
        column.alias("column"),
        F.struct("id", "component", "size", "place").alias("b"),
    )
    enough = f"{100 + percent} * least(a.size - a.place, b.size - b.place) >= {percent} * (a.size + b.size)"
    once = "a.component != b.component and (b.component = a.main or a.id < b.id)"
    return (
        left.join(right, ["shingle", "row", "column"])
        .where(f"{once} and {enough}")
        .select(F.least("a.id", "b.id").alias("left"), F.greatest("a.id", "b.id").alias("right"))
        .distinct()
    )


def _links(texts: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs whose full sets are similar."""
    involved = pairs.select(F.explode(F.array("left", "right")).alias("id"))
    near = likely(texts, involved)
    left = near.select(F.col("id").alias("left"), F.col("text").alias("left_text"))
    right = near.select(F.col("id").alias("right"), F.col("text").alias("right_text"))
    met = pairs.select("left", "right").join(left, "left").join(right, "right")
    return met.mapInArrow(_confirmed(percent), "left long, right long")


def _extended(components: DataFrame, texts: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The components after confirming those pairs that they do not connect yet."""
    ends = [components.select(F.col("node").alias(c), F.col("component").alias(f"{c}_component")) for c in ("left", "right")]
    known = pairs.join(ends[0], "left", "left").join(ends[1], "right", "left")
    apart = F.coalesce("left_component", "left") != F.coalesce("right_component", "right")
    apart = saved(known.where(apart).select("left", "right"), "unconnected-pairs")
    return components if apart.isEmpty() else connected(components.union(_links(texts, apart, percent)))


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 80) -> DataFrame:
    """``(key, n_shingles, component_id, kept)`` for every row of ``df``.

    Documents are linked when their shingle sets have at least ``percent``
    hundredths of their union in common; ``component_id`` is the smallest id
    reachable over links, and ``kept`` marks the row that has it. Texts that
    are NULL or have no word are linked with nothing. Rows that share an id
    are linked as one document. Rows with a NULL id stay alone, without a
    component, and are kept. Ids must be whole numbers; other columns are
    ignored.
    """
    spark = df.sparkSession
    texts = df.select(F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{text}`").alias("text"))
    kind = "id long, n_shingles long, set_a long, set_b long, signature array<short>"
    sketches = saved(texts.mapInArrow(_sketches, kind), "signatures")

    filled = sketches.where("n_shingles > 0 and id is not null")
    classes = filled.groupBy("n_shingles", "set_a", "set_b").agg(F.min("id").alias("first"))
    alike = filled.join(classes, ["n_shingles", "set_a", "set_b"]).select("id", "first", "signature")
    alike = saved(alike, "equal-sets")
    firsts = alike.where("id = first").select("id", "signature")
    members, shared = forest(firsts)
    pairs = saved(candidates(firsts, members, shared), "candidates")
    nearest = pairs.groupBy("right").agg(F.max_by("left", F.struct("equal", -F.col("left"))).alias("left"))
    same = alike.where("id != first").select(F.col("id").alias("left"), F.col("first").alias("right"))
    components = connected(_links(texts, saved(nearest, "nearest"), percent).union(same))
    components = _extended(components, texts, pairs, percent)

    crowded = members.join(shared.where(_CROWDED).select("region"), "region")
    crowded = crowded.join(components.withColumnRenamed("node", "id"), "id", "left")
    crowded = saved(crowded.select("id", "region", F.coalesce("component", "id").alias("component")), "crowded-regions")
    divided = crowded.groupBy("region").agg(F.min("component").alias("least"), F.max("component").alias("most"))
    crowded = crowded.join(divided.where("least < most"), "region", "left_semi").select("id", "component").distinct()
    crowded = saved(crowded, "crowded")
    if not crowded.isEmpty():
        components = _extended(components, texts, unconnected_pairs(texts, crowded, percent), percent)
    component = F.coalesce("component", "id")
    return sketches.join(components.withColumnRenamed("node", "id"), "id", "left").select(
        F.col("id").alias(key),
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )


def deduplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of all documents that share at least 85% of their shingles."""
    return near_duplicates(read_table(spark, folder, "documents"), percent=85)


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents with one of each near-duplicate group, its smallest id.

    Rows are told apart by id and text, so repeated and NULL ids are compared
    like all others; a NULL id is kept only where its group has no other.
    Texts without a word are all kept.
    """
    rows = docs.select(packed(docs).alias("row"), F.xxhash64("doc_id", "text").alias("key"), row_hash(docs).alias("tie"))
    counts = rows.where(F.col("row.text").rlike(r"\S")).groupBy("key").agg(F.count(F.lit(1)).alias("copies"))
    repeated = saved(counts.where("copies > 1").select("key"), "repeated-rows")
    once = rows.join(repeated, "key", "left_semi").groupBy("key").agg(F.min_by("row", "tie").alias("row"))
    rows = rows.join(repeated, "key", "left_anti").select("key", "row").union(once)

    # Saved, as each search for pairs reads the texts again and would repeat the joins above.
    texts = saved(rows.select("key", "row.doc_id", "row.text"), "distinct-rows")
    groups = near_duplicates(texts, "key")
    members = saved(groups.where("n_shingles > 0").join(texts.select("key", "doc_id"), "key"), "group-members")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")).alias("first")
    firsts = members.groupBy("component_id").agg(first).select("first.key")
    others = members.join(firsts, "key", "left_anti").select("key")
    return rows.join(others, "key", "left_anti").select(*unpacked("row", docs.columns))
