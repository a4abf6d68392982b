"""Aligning the tokens of two tokenizers over the same texts.

Every text is encoded whole by both vocabularies. Both lists of tokens spell
the same bytes, so the byte offsets at which a token of either list ends cut
them into groups, and the two tokens that end there are linked. The offsets of
many texts are compared at a time, as whole arrays.

How often each pair of ids is linked in the whole corpus is counted from the
distinct pairs of each slice of texts. The counts then go out to all tasks in
parts of a bounded size, so the texts are never shuffled.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daypulse.llm.rows import read_table
from daypulse.llm.words import in_slices
from daypulse.sources.workspace import fresh_path

# How byte-level vocabularies split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A word with the spaces before it, or spaces at the end.
WORD = re.compile(" *[^ ]+| +")
# Characters of the texts that are aligned together.
SLICE_CHARACTERS = 1_000_000
# What each task remembers, some 50 MB.
REMEMBERED_WORDS = 1 << 18
# Pairs of ids whose counts are in memory at a time, some 50 MB.
COUNTED_PAIRS = 1 << 21


def _byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in byte-level vocabularies: printable ones for themselves."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteTokens:
    """A byte-level BPE vocabulary in the JSON form of the ``tokenizers`` library.

    Its ids must follow the order of its merges. Strings of special tokens
    inside texts are ordinary text.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        special = {t["id"] for t in stored["added_tokens"] if t["special"]}
        vocabulary = stored["model"]["vocab"]
        merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in stored["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError(f"the ids of {path} do not follow its merges")
        letters = _byte_letters()
        ranks = {bytes(letters[c] for c in token): i for token, i in vocabulary.items() if i not in special}
        self.encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.tokens = [b""] * (max(vocabulary.values()) + 1)
        for token, i in ranks.items():
            self.tokens[i] = token

    def encode(self, text: str) -> np.ndarray:
        """Token ids of the text after a space. They always spell it, as every character is in some part of ``SPLIT``."""
        return self.encoding.encode_to_numpy(" " + text, disallowed_special=()).view(np.int32)


class PieceTokens:
    """A SentencePiece vocabulary, which puts a space before each text by itself.

    No piece may go on after the end of a word, so that words can be encoded
    one by one, and each of those remembered only once.
    """

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        if any("▁" in self.model.id_to_piece(i).lstrip("▁") for i in range(self.model.get_piece_size())):
            raise ValueError(f"pieces of {path} span several words")
        self.tokens = [self._bytes(i) for i in range(self.model.get_piece_size())]
        self.words: dict[str, bytes | None] = {}
        # An empty text gets no space in front, so one at the end of a text is encoded after a letter.
        self.last_space = self.model.encode("a ")[len(self.model.encode("a")) :]

    def _bytes(self, i: int) -> bytes:
        piece = self.model.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode("utf-8")

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of words with the spaces before them; None where they spell something else."""
        found = [ids or self.last_space for ids in self.model.encode([w[1:] for w in words], num_threads=1)]
        flat = list(chain.from_iterable(found))
        raw, ends = np.array(flat, np.int32).tobytes(), accumulate(map(len, found))
        self.words.update(zip(words, [raw[4 * i : 4 * j] for i, j in pairwise(chain([0], ends))]))
        # All together first: no word takes over characters of the next one, as each begins with its own spaces.
        if b"".join(map(self.tokens.__getitem__, flat)) != "".join(words).encode("utf-8", "surrogatepass"):
            for word, ids in zip(words, found):
                if b"".join(map(self.tokens.__getitem__, ids)) != word.encode("utf-8", "surrogatepass"):
                    self.words[word] = None

    def encode(self, text: str) -> np.ndarray | None:
        """Token ids of the text after a space; None if they do not spell it."""
        words = WORD.findall(" " + text)
        if len(self.words) > REMEMBERED_WORDS:
            self.words = {}
        if new := set(words).difference(self.words):
            self._learn(list(new))
        ids = list(map(self.words.__getitem__, words))
        return None if None in ids else np.frombuffer(b"".join(ids), np.int32)


def _shared(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in two ascending arrays of the values that both have."""
    places = np.minimum(np.searchsorted(b, a), len(b) - 1)
    same = b[places] == a
    return np.flatnonzero(same), places[same]


class Aligner:
    """Both vocabularies, and how their tokens are written."""

    def __init__(self, byte_file: str, piece_file: str):
        self.sides = ByteTokens(byte_file), PieceTokens(piece_file)
        self.lengths = [np.array([len(t) for t in side.tokens]) for side in self.sides]
        # How each token is written inside and at the end of its side of a group.
        self.written = [f"{i}{sign}" for side, end in zip(self.sides, "|;") for i in range(len(side.tokens)) for sign in (",", end)]

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of each side; none if side B does not spell the text."""
        if not text or (b := self.sides[1].encode(text)) is None:
            return np.zeros(0, np.int32), np.zeros(0, np.int32)
        return self.sides[0].encode(text), b

    def align(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray, list[str], list[np.ndarray]]:
        """For each text, the numbers of tokens on both sides, its groups and its links."""
        lists = list(zip(*map(self.encode, texts)))
        counts = [np.array([len(ids) for ids in side]) for side in lists]
        ids = [np.concatenate(side) for side in lists]
        if not len(ids[0]):
            return *counts, [""] * len(texts), [np.zeros(0, np.int64)] * len(texts)
        # Both sides of a text spell equally many bytes, so all texts can be aligned as one.
        last = _shared(*(np.cumsum(n[i]) for n, i in zip(self.lengths, ids)))
        links = (ids[0][last[0]].astype(np.int64) << 32) | ids[1][last[1]]

        # Write the tokens group by group, those of side A first.
        is_last = [np.zeros(len(i), bool) for i in ids]
        for marks, x in zip(is_last, last):
            marks[x] = True
        group = [np.cumsum(x) - x for x in is_last]
        before = np.append(0, last[1] + 1)[group[0]], (last[0] + 1)[group[1]]
        parts = np.empty(len(ids[0]) + len(ids[1]), np.int64)
        for side, first in enumerate((0, 2 * len(self.sides[0].tokens))):
            parts[np.arange(len(ids[side])) + before[side]] = first + 2 * ids[side] + is_last[side]
        written = list(map(self.written.__getitem__, parts.tolist()))

        ends = np.cumsum(counts[0])
        groups = ["".join(written[i:j])[:-1] for i, j in pairwise([0, *(ends + np.cumsum(counts[1])).tolist()])]
        return *counts, groups, np.split(links, np.searchsorted(last[0], ends[:-1]))


@lru_cache(maxsize=1)
def _aligner(byte_file: str, piece_file: str) -> Aligner:
    return Aligner(byte_file, piece_file)


def _lists(lists: Sequence[np.ndarray]) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum([len(x) for x in lists]))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(lists).astype(np.int64)))


def _aligned(byte_file: str, piece_file: str):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per text with its distinct pairs, and one per slice with those of all its texts."""
        aligner = _aligner(byte_file, piece_file)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for first, after in in_slices(texts, SLICE_CHARACTERS):
                n_a, n_b, groups, links = aligner.align(texts[first:after])
                found = [np.unique(x, return_counts=True) for x in (*links, np.concatenate(links))]
                numbers = [pa.array([*map(int, x), None], pa.int64()) for x in (n_a, n_b, map(len, links))]
                ids = pa.concat_arrays([batch.column("id").slice(first, after - first), pa.nulls(1, batch.column("id").type)])
                columns = [ids, *numbers, pa.array([*groups, None], pa.string()), *map(_lists, zip(*found))]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "n_a", "n_b", "n_groups", "groups", "pairs", "counts"])

    return align


def _added(pairs: np.ndarray, totals: np.ndarray, best: np.ndarray):
    """Add what the given pairs, in ascending order, contribute to each text."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("pairs")
            own, counts = (batch.column(c).flatten().to_numpy() for c in ("pairs", "counts"))
            places = np.minimum(np.searchsorted(pairs, own), len(pairs) - 1)
            counts = np.where(pairs[places] == own, counts, 0)
            ends = lists.offsets.to_numpy() - lists.offsets[0].as_py()
            for name, of in (("n_best", best), ("count_sum", totals)):
                sums = np.diff(np.concatenate(([0], np.cumsum(counts * of[places])))[ends])
                both = pa.array(sums + batch.column(name).to_numpy())
                batch = batch.set_column(batch.schema.get_field_index(name), name, both)
            yield batch

    return add


def align_tokens(
    df: DataFrame, byte_file: str, piece_file: str, key: str = "doc_id", text: str = "text", digest: bool = False
) -> DataFrame:
    """How the tokens of two vocabularies lie in each text: one row per row of ``df``.

    ``byte_file`` is a byte-level BPE vocabulary, side A, and ``piece_file`` a
    SentencePiece model, side B; every executor must find both. Returned are
    ``key``, ``n_a`` and ``n_b`` tokens, ``n_groups``, ``groups`` as
    ``a1,a2|b1;a3|b2,b3``, and over the links of the text, one per group,
    ``n_best``, those that are the most frequent of their B token in the whole
    corpus, ties included, and ``count_sum``, the sum of their frequencies.
    With ``digest``, ``groups`` is only the SHA-256 of that text, which saves
    storing several times the corpus.

    Texts that are NULL or empty, and those that side B cannot spell byte for
    byte, have no tokens: zeros and an empty ``groups``. Keys may be NULL or
    repeated; other columns are ignored.
    """
    spark = df.sparkSession
    texts = df.select(F.col(f"`{key}`").alias("id"), F.col(f"`{text}`").cast("string").alias("text"))
    numbers = "n_a long, n_b long, n_groups long, groups string, pairs array<long>, counts array<long>"
    kind = f"id {texts.schema['id'].dataType.simpleString()}, {numbers}"
    aligned = texts.mapInArrow(_aligned(byte_file, piece_file), kind)
    if digest:
        aligned = aligned.withColumn("groups", F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise(F.col("groups")))
    path = fresh_path(spark, "aligned-tokens")
    aligned.write.parquet(path)
    rows = spark.read.parquet(path)

    found = rows.where("n_a is null").select(F.inline(F.arrays_zip("pairs", "counts")))
    totals = found.groupBy(F.col("pairs").alias("pair")).agg(F.sum("counts").alias("total"))
    totals = totals.withColumn("b", F.col("pair").bitwiseAND(0xFFFFFFFF)).checkpoint()
    highest = totals.groupBy("b").agg(F.max("total").alias("highest"))
    totals = totals.join(highest, "b").select("pair", "total", (F.col("total") == F.col("highest")).cast("long").alias("best"))

    # The counts are sent out in parts of a bounded size, nearly always a single one.
    summed = rows.where("n_a is not null").withColumns({n: F.lit(0).cast("long") for n in ("n_best", "count_sum")})
    parts = totals.count() // COUNTED_PAIRS + 1
    for part in range(parts):
        if part:
            path = fresh_path(spark, "aligned-tokens")
            summed.write.parquet(path)
            summed = spark.read.parquet(path)
        counted = totals.where(F.pmod(F.xxhash64("pair"), F.lit(parts)) == part).orderBy("pair").toArrow()
        if len(counted):
            summed = summed.mapInArrow(_added(*(c.to_numpy() for c in counted.columns)), summed.schema)
    return summed.drop("pairs", "counts").withColumnRenamed("id", key)


def align_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token groups of all documents, as digests, and how common their links are.

    ``tokenizers`` is the folder of both vocabulary files; it defaults to the
    environment variable ``TOKENIZER_DIR``.
    """
    files = tokenizers or os.environ["TOKENIZER_DIR"]
    documents = read_table(spark, folder, "documents")
    aligned = align_tokens(documents, f"{files}/byte_bpe_50k.json", f"{files}/piece_bpe_32k.model", digest=True)
    links = F.col("n_groups").alias("n_links")
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", links, "n_best", "count_sum", F.col("groups").alias("groups_sha256"))
