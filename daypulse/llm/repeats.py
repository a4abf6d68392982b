"""Removing long passages that repeat across documents.

Runs of 50 words are the edges of a De Bruijn graph. Consecutive edges that
share their least 20-word run, the anchor, form a path, and equal paths of
different documents are compacted into one by a join: where a path has no
branch, one hash stands for all its edges. Only where different paths meet at
an anchor, around the ends of a repeated passage, are single edges compared,
once for each distinct path. Source coordinates then lead back to the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daypulse.llm.rows import read_table
from daypulse.llm.words import mixed, run_hashes, word_hashes
from daypulse.sources.workspace import fresh_path

WINDOW_WORDS = 50
ANCHOR_WORDS = 20


def paths(words: np.ndarray) -> tuple[np.ndarray, ...]:
    """The paths of a text: anchor hash, path hash, first window and number of windows."""
    windows = run_hashes(words, WINDOW_WORDS)
    if not len(windows):
        return (np.zeros(0, dtype=np.uint64),) * 2 + (np.zeros(0, dtype=np.int64),) * 2
    anchors = run_hashes(words, ANCHOR_WORDS)
    # The least anchor in each window, by doubling the stretch that is covered.
    least, reach, need = anchors, 1, WINDOW_WORDS - ANCHOR_WORDS + 1
    while 2 * reach <= need:
        least, reach = np.minimum(least[:-reach], least[reach:]), 2 * reach
    if reach < need:
        least = np.minimum(least[: len(windows)], least[need - reach :][: len(windows)])
    first = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
    length = np.diff(first, append=len(windows))
    place = (np.arange(len(windows)) - np.repeat(first, length)).astype(np.uint64)
    whole = mixed(np.add.reduceat(mixed(windows + place * np.uint64(0x9E3779B97F4A7C15)), first))
    return least[first], whole, first, length


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [paths(word_hashes(t.as_py())) for t in batch.column("text")]
        source = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
        anchor, whole, first, length = (np.concatenate(c) for c in zip(*found)) if found else paths(np.zeros(0, np.uint64))
        columns = [batch.column("row").take(pa.array(source)), batch.column("id").take(pa.array(source))]
        columns += [pa.array(anchor.view(np.int64)), pa.array(whole.view(np.int64)), pa.array(first), pa.array(length)]
        yield pa.RecordBatch.from_arrays(columns, names=["row", "id", "anchor", "path", "first", "length"])


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The single windows of the paths listed for each text."""
    for batch in batches:
        rows, ids, places, hashes = [], [], [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.uint64)]
        for row, id_, text, listed in zip(*(batch.column(c).to_pylist() for c in ("row", "id", "text", "listed"))):
            windows = run_hashes(word_hashes(text), WINDOW_WORDS)
            place = np.concatenate([np.arange(p["first"], p["first"] + p["length"]) for p in listed])
            places.append(place)
            hashes.append(windows[place])
            rows += [row] * len(place)
            ids += [id_] * len(place)
        columns = [pa.array(rows, pa.int64()), pa.array(ids, pa.int64()), pa.array(np.concatenate(places))]
        columns.append(pa.array(np.concatenate(hashes).view(np.int64)))
        yield pa.RecordBatch.from_arrays(columns, names=["row", "id", "first", "edge"])


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        counts = []
        for text, repeated in zip(batch.column("text").to_pylist(), batch.column("repeated").to_pylist()):
            words = (text or "").encode("utf-8", "surrogatepass").split()
            keep = np.ones(len(words), dtype=bool)
            for span in repeated or ():
                keep[span["first"] : span["first"] + span["length"] + WINDOW_WORDS - 1] = False
            counts.append((len(words), len(words) - int(keep.sum())))
            texts.append(b" ".join(words[i] for i in np.flatnonzero(keep)).decode("utf-8", "surrogatepass"))
        n_words, removed = (pa.array([c[i] for c in counts], pa.int64()) for i in range(2))
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(texts, pa.string()), n_words, removed], names=["id", "text", "n_words", "n_removed"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``(doc_id, text, n_words, n_removed)``: each text without passages of earlier documents.

    A word is removed if it lies in 50 consecutive words that also stand in a
    document with a smaller id. Words left over are joined by one space. Texts
    are compared as given, not as left over. NULL texts count as empty. Rows
    with equal ids do not remove words from each other, and rows with a NULL id
    neither lose words nor take them from others. Other columns are ignored.
    """
    spark = docs.sparkSession
    id_ = F.col("doc_id").cast("long")
    texts = docs.select(F.xxhash64(id_, "text").alias("row"), id_.alias("id"), "text")
    target = fresh_path(spark, "paths")
    kind = "row long, id long, anchor long, path long, first long, length long"
    texts.where("id is not null").mapInArrow(_paths, kind).write.parquet(target)
    found = spark.read.parquet(target)

    distinct = found.groupBy("anchor", "path").agg(F.min("id").alias("owner"))
    branching = distinct.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    owned = found.join(distinct, ["anchor", "path"])
    whole = owned.where("owner < id").select("row", "first", "length")
    listed = owned.where("owner = id").join(branching, "anchor", "left_semi").select("row", F.struct("first", "length").alias("p"))
    listed = listed.distinct().groupBy("row").agg(F.collect_list("p").alias("listed"))
    edges = texts.join(listed, "row").mapInArrow(_edges, "row long, id long, first long, edge long")
    edges_at = fresh_path(spark, "edges")
    edges.write.parquet(edges_at)
    edges = spark.read.parquet(edges_at)
    earliest = edges.groupBy("edge").agg(F.min("id").alias("owner"), F.max("id").alias("last")).where("owner < last")
    single = edges.join(earliest, "edge").where("owner < id").select("row", "first", F.lit(1).cast("long").alias("length"))

    spans = whole.union(single).distinct().groupBy("row").agg(F.collect_list(F.struct("first", "length")).alias("repeated"))
    kept = texts.join(spans, "row", "left").select("id", "text", "repeated")
    return kept.mapInArrow(_kept, "id long, text string, n_words long, n_removed long").withColumnRenamed("id", "doc_id")


def digest_kept_text(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of all documents without repeated passages, as digests."""
    kept = remove_repeats(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
