"""Finding benchmark passages in documents by latent semantic retrieval.

Documents are read as overlapping passages. Passages and benchmark items become
TF-IDF vectors over the words of the benchmark, with document frequencies
counted over the whole corpus, and are projected to a latent space found by a
randomised SVD that Spark tasks compute over the passages of all documents.
Every passage is then compared with every item there. A pair with a high cosine
is confirmed by the longest common subsequence of its words; where that is
short of a copy, the item's rarest words, which carry its answer, must all be
there as well, as in a paraphrase.

Each block of benchmark items is searched for in one pass over the documents.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daypulse.llm.rows import packed, read_table, unpacked
from daypulse.llm.terms import Terms
from daypulse.llm.words import in_slices, plain_word_hashes

# A passage is two steps of words; the next one begins a step later.
STEP_WORDS = 32
BLOCK_ITEMS = 500
LATENT = 128
POWER_ROUNDS = 2
# Passages of one term that are summed together before the rest of it.
RUN = 16
COSINE = 0.35
COPY_SHARE = 0.75
PARAPHRASE_SHARE = 0.5
ANSWER_WORDS = 5


@dataclass
class Index:
    """A block of benchmark items, as numbers of terms, and the latent space to find them in."""

    ids: list[int]
    items: list[np.ndarray]
    terms: Terms
    term_vectors: np.ndarray
    item_vectors: np.ndarray
    answers: list[frozenset[int]]


def _steps(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For texts with these numbers of words: each word's step, and each step's text and first word."""
    steps = -(-counts // STEP_WORDS)
    text = np.repeat(np.arange(len(counts)), steps)
    nth = np.arange(steps.sum()) - np.repeat(np.cumsum(steps) - steps, steps)
    first = (np.cumsum(counts) - counts)[text] + nth * STEP_WORDS
    return np.repeat(np.arange(len(text)), np.diff(first, append=counts.sum())), text, first


def _sums(vectors: np.ndarray, rows: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Sums of ``vectors[rows]`` from each of ``begins`` to the next.

    All sums get their first vector, then all that have one their second, and
    so on, which is several times as fast as ``np.add.reduceat`` on short runs.
    """
    sizes = np.diff(begins, append=len(rows))
    order = np.argsort(-sizes, kind="stable")
    firsts = begins[order]
    sums = vectors[rows[firsts]]
    for place, n in enumerate(np.searchsorted(-sizes[order], -np.arange(1, sizes.max())).tolist(), 1):
        sums[:n] += vectors[rows[firsts[:n] + place]]
    placed = np.empty_like(sums)
    placed[order] = sums
    return placed


def _gram_times(terms: Terms, idf: np.ndarray, basis: np.ndarray):
    """Sums A'A times ``basis`` over the passages A of a task, in one row for each term that occurs."""
    weighted = idf[:, None] * basis

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(basis.shape)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for a, b in in_slices(texts, 100_000):
                words, counts = plain_word_hashes(texts[a:b])
                places, found = terms.find(words)
                if not len(places):
                    continue
                step = _steps(counts)[0][places]
                begins = np.flatnonzero(np.diff(step, prepend=-1))
                passages = _sums(weighted, found, begins)
                passage = np.repeat(np.arange(len(begins)), np.diff(begins, append=len(step)))
                # Small numbers are sorted several times as fast.
                order = np.argsort(found.astype(np.uint16) if len(terms) <= 1 << 16 else found, kind="stable")
                ordered = found[order]
                firsts = np.flatnonzero(np.diff(ordered, prepend=-1))
                # Frequent terms are summed in short runs first.
                nth = np.arange(len(order)) - np.repeat(firsts, np.diff(firsts, append=len(order)))
                runs = np.flatnonzero(nth % RUN == 0)
                parts = _sums(passages, passage[order], runs)
                total[ordered[firsts]] += np.add.reduceat(parts, np.searchsorted(runs, firsts), axis=0)
        yield _term_rows(total * idf[:, None])

    return multiply


def _term_rows(total: np.ndarray) -> pa.RecordBatch:
    used = np.flatnonzero(total.any(axis=1))
    return pa.RecordBatch.from_arrays([pa.array(used), pa.array([row.tobytes() for row in total[used]], pa.binary())], names=["term", "part"])


def _added(shape: tuple[int, int]):
    """Sums the rows of each term."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            for term, part in zip(batch.column("term").to_pylist(), batch.column("part").to_pylist()):
                total[term] += np.frombuffer(part)
        yield _term_rows(total)

    return add


def _corpus_times(docs: DataFrame, terms: Terms, idf: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """A'A times ``basis`` over the passages A of all documents; only the sum comes to the driver."""
    kind = "term long, part binary"
    parts = docs.select("text").mapInArrow(_gram_times(terms, idf, basis), kind)
    total = np.zeros(basis.shape, dtype=np.float32)
    for row in parts.repartition(8, "term").mapInArrow(_added(basis.shape), kind).collect():
        total[row["term"]] = np.frombuffer(row["part"])
    return total


def fit(docs: DataFrame, ids: Sequence[int], texts: Sequence[str]) -> Index | None:
    """Index a block of benchmark items; ``None`` if they have no words."""
    words, counts = plain_word_hashes(texts)
    if not len(words):
        return None
    terms = Terms(words)
    items = np.split(terms.find(words)[1], np.cumsum(counts)[:-1])
    frequency, documents = terms.document_frequency(docs)
    # Squared, so that frequent words around an item do not outweigh its own.
    idf = np.square(np.log((1 + documents) / (1 + frequency))).astype(np.float32) + np.float32(0.01)

    rows = np.zeros((len(items), len(terms)), dtype=np.float32)
    for row, item in zip(rows, items):
        np.add.at(row, item, idf[item])
    basis = np.random.default_rng(11).standard_normal((len(terms), min(LATENT, len(terms)))).astype(np.float32)
    for _ in range(POWER_ROUNDS):
        corpus = _corpus_times(docs, terms, idf, basis)
        own = rows.T @ (rows @ basis)
        # Benchmark items weigh as much as the corpus, or the space would not tell them apart.
        basis = np.linalg.qr(own + corpus * (np.linalg.norm(own) / max(np.linalg.norm(corpus), 1e-9)))[0]
    vectors = rows @ basis
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    rarest = [frozenset(sorted(set(i.tolist()), key=lambda w: (-idf[w], w))[:ANSWER_WORDS]) for i in items]
    return Index(list(ids), items, terms, idf[:, None] * basis, vectors, rarest)


def common_subsequence(item: Sequence[int], words: Sequence[int]) -> int:
    """Length of the longest common subsequence, with one bit for each word of ``item``."""
    masks: dict[int, int] = {}
    for i, word in enumerate(item):
        masks[word] = masks.get(word, 0) | 1 << i
    full = row = (1 << len(item)) - 1
    for word in words:
        if mask := masks.get(word):
            same = row & mask
            row = ((row + same) | (row - same)) & full
    return len(item) - row.bit_count()


def _matches(index: Index):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        present = np.zeros(len(index.terms), dtype=bool)
        lengths = np.array([len(item) for item in index.items])
        for batch in batches:
            ids, texts = batch.column("id").to_pylist(), batch.column("text").to_pylist()
            found: dict[tuple[int, int], tuple] = {}
            for a, b in in_slices(texts):
                words, counts = plain_word_hashes(texts[a:b])
                places, terms = index.terms.find(words)
                if not len(places):
                    continue
                step_of, text_of, first = _steps(counts)
                step = step_of[places]
                begins = np.flatnonzero(np.diff(step, prepend=-1))
                sums = np.zeros((len(text_of), index.term_vectors.shape[1]), dtype=np.float32)
                sums[step[begins]] = _sums(index.term_vectors, terms, begins)
                joined = text_of[1:] == text_of[:-1]
                sums[:-1][joined] += sums[1:][joined]
                sums /= np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
                ends = np.cumsum(counts)
                cosines = sums @ index.item_vectors.T
                passages, likely = np.nonzero(cosines >= COSINE)
                texts_of = text_of[passages]
                low = np.maximum(first[passages] - lengths[likely], (ends - counts)[texts_of])
                high = np.minimum(first[passages] + 2 * STEP_WORDS + lengths[likely], ends[texts_of])
                around = np.searchsorted(places, low), np.searchsorted(places, high)
                for passage, k, text, i, j in zip(*(x.tolist() for x in (passages, likely, texts_of, *around))):
                    item, near = index.items[k], terms[i:j]
                    # Words that are there at all bound the subsequence, at little cost.
                    present[near] = True
                    possible = np.count_nonzero(present[item]) / len(item)
                    present[near] = False
                    if possible < PARAPHRASE_SHARE:
                        continue
                    share = common_subsequence(item.tolist(), near.tolist()) / len(item)
                    if share < COPY_SHARE and (share < PARAPHRASE_SHARE or not index.answers[k] <= set(near.tolist())):
                        continue
                    match = (share, float(cosines[passage, k]), int(first[passage] - ends[text] + counts[text]))
                    found[a + text, k] = max(match, found.get((a + text, k), match))
            rows = [(ids[t], index.ids[k], *m) for (t, k), m in found.items()]
            columns = list(zip(*rows)) or [()] * 5
            kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["doc_id", "item_id", "common", "cosine", "first_word"])

    return search


def _unmatched(indexes: Sequence[Index]):
    """Keep the rows whose ``text`` matches no item."""
    searches = [_matches(index) for index in indexes]

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = pa.array(np.arange(len(batch)))
            numbered = pa.RecordBatch.from_arrays([places, batch.column("text")], names=["id", "text"])
            clean = np.ones(len(batch), dtype=bool)
            for search in searches:
                for found in search(iter([numbered])):
                    clean[found.column("doc_id").to_numpy()] = False
            yield batch.filter(pa.array(clean))

    return keep


def _indexes(texts: DataFrame, benchmark: DataFrame) -> Iterator[Index]:
    """The benchmark's items in blocks of a bounded size; those without words can't be found."""
    items = benchmark.select(F.col("item_id").cast("long").alias("id"), "text").where("text is not null")
    blocks = -(-items.count() // BLOCK_ITEMS)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        index = fit(texts, [r["id"] for r in rows], [r["text"] for r in rows])
        if index:
            full = [k for k, item in enumerate(index.items) if len(item)]
            index.ids, index.items = [index.ids[k] for k in full], [index.items[k] for k in full]
            index.answers, index.item_vectors = [index.answers[k] for k in full], index.item_vectors[full]
            yield index


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, common, cosine, first_word)`` for each item found in a document.

    ``common`` is the share of the item's words found in order, ``first_word``
    where the best passage begins. Documents and items need ``text`` and a whole
    number ``doc_id`` or ``item_id``; other columns are ignored. NULL and empty
    texts match nothing; a repeated row gives repeated matches.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    kind = "doc_id long, item_id long, common double, cosine double, first_word long"
    found = spark.createDataFrame([], kind)
    for index in _indexes(texts, benchmark):
        found = found.union(texts.mapInArrow(_matches(index), kind))
    return found


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """All documents that hold a benchmark item, with the items they hold."""
    return contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark item was found, each judged by its own text whatever its id."""
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    rows = docs.select(packed(docs).alias("row"), "text")
    return rows.mapInArrow(_unmatched(list(_indexes(texts, benchmark))), rows.schema).select(*unpacked("row", docs.columns))
