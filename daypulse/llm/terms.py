"""A fixed set of words, found in texts and counted over a corpus by their hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daypulse.llm.words import in_slices, plain_word_hashes


class Terms:
    """Sorted hashes of the words, with a small table that rules most other words out."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(hashes)
        self.likely = np.zeros(1 << 16, dtype=bool)
        self.likely[self.hashes >> np.uint64(48)] = True
        # The first term of each place in that table.
        self.first = np.searchsorted(self.hashes, np.arange(1 << 16, dtype=np.uint64) << np.uint64(48)).astype(np.int32)

    def __len__(self) -> int:
        return len(self.hashes)

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the words that are terms, and the numbers of those terms."""
        cells = (words >> np.uint64(48)).astype(np.int64)
        places = np.flatnonzero(self.likely.take(cells))
        near = words[places]
        found = self.first.take(cells[places]).astype(np.int64)
        further = np.flatnonzero(self.hashes[found] < near)
        found[further] = np.minimum(np.searchsorted(self.hashes, near[further]), len(self.hashes) - 1)
        right = self.hashes[found] == near
        return places[right], found[right]

    def document_frequency(self, texts: DataFrame) -> tuple[np.ndarray, int]:
        """How many rows of ``texts(text)`` hold each term, and the number of all rows."""

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(self) + 1, dtype=np.int64)
            for batch in batches:
                column = batch.column("text").to_pylist()
                total[-1] += len(column)
                for a, b in in_slices(column):
                    words, counts = plain_word_hashes(column[a:b])
                    places, found = self.find(words)
                    text = np.repeat(np.arange(b - a), counts)[places]
                    total[:-1] += np.bincount(np.unique(text * len(self) + found) % len(self), minlength=len(self))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["term", "n"])

        sums = texts.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
        # One row for each term, whatever the size of the corpus.
        frequency = np.zeros(len(self) + 1)
        for row in sums.collect():
            frequency[row["term"]] = row["n"]
        return frequency[:-1], int(frequency[-1])
