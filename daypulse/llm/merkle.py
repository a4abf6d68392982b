"""Document fingerprints as Merkle trees.

A text is cut into paragraphs at line breaks, paragraphs into pieces of a few
bytes, and paragraphs are gathered into sections. Where a section ends depends
on the paragraph there, so an inserted paragraph changes one section and not
all later ones. Each node's hash covers the nodes below it: equal roots mean
equal texts, and descending only into branches that differ finds the edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daypulse.llm.words import mixed

PIECE_BYTES = 32
# A paragraph in so many ends its section, on average.
SECTION_PARAGRAPHS = 8

_RANDOM = np.random.default_rng(5)
_BYTES = _RANDOM.integers(1, 2**63, (PIECE_BYTES, 256), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@dataclass
class Level:
    """The hashes of a level's nodes, and the first node below each (for pieces: the first byte)."""

    hashes: list[int]
    first: list[int]

    def __post_init__(self):
        self.known = frozenset(self.hashes)


@dataclass
class Tree:
    """The root, the text's size in bytes, and sections, paragraphs and pieces."""

    root: str
    size: int
    levels: tuple[Level, ...]


def _joined(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One hash for each run of hashes, which depends on their order."""
    place = np.arange(len(hashes)) - np.repeat(first, np.diff(first, append=len(hashes)))
    return mixed(np.add.reduceat(mixed(hashes + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), first))


@lru_cache(maxsize=8)
def fingerprint(text: str | None) -> Tree:
    """The tree of a text; NULL has that of an empty text."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
    if not len(data):
        return Tree(hashlib.sha256().hexdigest(), 0, (Level([], []),) * 3)
    breaks = np.flatnonzero(data == 10) + 1
    lines = np.concatenate(([0], breaks[breaks < len(data)]))
    pieces = -(-np.diff(lines, append=len(data)) // PIECE_BYTES)
    paragraph_first = np.cumsum(pieces) - pieces
    piece_first = np.repeat(lines, pieces) + (np.arange(pieces.sum()) - np.repeat(paragraph_first, pieces)) * PIECE_BYTES
    place = np.arange(len(data)) - np.repeat(piece_first, np.diff(piece_first, append=len(data)))
    piece_hashes = mixed(np.add.reduceat(_BYTES[place, data], piece_first))
    paragraphs = _joined(piece_hashes, paragraph_first)
    ends = np.flatnonzero(paragraphs % np.uint64(SECTION_PARAGRAPHS) == 0) + 1
    section_first = np.concatenate(([0], ends[ends < len(paragraphs)]))
    sections = _joined(paragraphs, section_first)
    root = hashlib.sha256(len(data).to_bytes(8, "big") + sections.tobytes()).hexdigest()
    levels = ((sections, section_first), (paragraphs, paragraph_first), (piece_hashes, piece_first))
    return Tree(root, len(data), tuple(Level(h.tolist(), f.tolist()) for h, f in levels))


def changes(tree: Tree, other: Tree) -> list[tuple[int, int]]:
    """Byte ranges ``(first, end)`` of the pieces of ``tree`` that ``other`` has nowhere."""
    nodes: Iterable[int] = range(len(tree.levels[0].hashes)) if tree.root != other.root else ()
    for i, level in enumerate(tree.levels):
        known = other.levels[i].known
        below = len(tree.levels[i + 1].hashes) if i + 1 < len(tree.levels) else tree.size
        ends = level.first[1:] + [below]
        spans = [(level.first[n], ends[n]) for n in nodes if level.hashes[n] not in known]
        nodes = (n for first, end in spans for n in range(first, end))
    return spans


def likeness(tree: Tree, other: Tree) -> float:
    """Share of both texts' bytes in branches that the other text has too: 1 for equal texts."""
    changed = sum(end - first for spans in (changes(tree, other), changes(other, tree)) for first, end in spans)
    return 1.0 - changed / max(tree.size + other.size, 1)


def compare_texts(df: DataFrame, key: str, text: str, others: Mapping[str, str]) -> DataFrame:
    """Fingerprint ``text`` and compare it with the texts in other columns.

    ``others`` maps names to columns. The result has ``key``, ``fingerprint``
    and, under each name, the other text's ``fingerprint``, the ``likeness`` of
    the two and ``changed_from``, the first byte of ``text`` that lies in a
    changed branch (NULL if none does). A NULL text counts as empty.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            trees = [fingerprint(t.as_py()) for t in batch.column("text")]
            columns = [batch.column("key"), pa.array([t.root for t in trees], pa.string())]
            for i in range(len(others)):
                rows = []
                for tree, value in zip(trees, batch.column(f"other_{i}")):
                    other = fingerprint(value.as_py())
                    changed = changes(tree, other)
                    first = changed[0][0] if changed else None
                    rows.append({"fingerprint": other.root, "likeness": likeness(tree, other), "changed_from": first})
                kind = pa.struct([("fingerprint", pa.string()), ("likeness", pa.float64()), ("changed_from", pa.int64())])
                columns.append(pa.array(rows, kind))
            yield pa.RecordBatch.from_arrays(columns, names=["key", "fingerprint", *(f"other_{i}" for i in range(len(others)))])

    texts = df.select(
        F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"), *(F.col(f"`{c}`").alias(f"other_{i}") for i, c in enumerate(others.values()))
    )
    kind = f"key {df.schema[key].dataType.simpleString()}, fingerprint string" + "".join(
        f", other_{i} struct<fingerprint: string, likeness: double, changed_from: long>" for i in range(len(others))
    )
    return texts.mapInArrow(compare, kind).toDF(key, "fingerprint", *others)
