"""Hashes of the words of a text and of runs of words, computed on whole arrays.

Words are separated by ASCII white space or, for plain words, by everything in
ASCII but letters and digits. Hashes have 64 bits, depend only on the
characters and are the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np

_RANDOM = np.random.default_rng(20240229)
# One random odd factor for each byte value; 0 for white space, which ends words.
_BYTE = _RANDOM.integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE[_SPACE] = 0
# The same with punctuation and control characters between words.
_BREAK = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])
_PLAIN_BYTE = np.where(_BREAK, np.uint64(0), _BYTE)
_PLAIN = (~_BREAK).tobytes()
# Characters of a word that are summed together with those of all other words.
_PLACES = 32
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))


@lru_cache(maxsize=64)
def _power_table(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    """``base`` to the powers 0 to ``n`` - 1; tables are kept by size, in powers of two."""
    return _power_table(int(base), 1 << max(n - 1, 63).bit_length())[:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: str | None, lower: bool = False) -> np.ndarray:
    """One hash per word, in order; ``lower`` folds the letters A to Z first."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    data = np.frombuffer(raw.lower() if lower else raw, dtype=np.uint8)
    inside = ~_SPACE[data]
    starts = np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1])))
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    data = data[starts[0] :]
    starts = starts - starts[0]
    lengths = np.diff(starts, append=len(data))
    place = np.arange(len(data)) - np.repeat(starts, lengths)
    return mixed(np.add.reduceat(_BYTE[data] * _powers(_BASE, int(lengths.max()))[place], starts))


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` consecutive words; none if there are fewer."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    sums = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(words * _powers(_BASE, len(words)), dtype=np.uint64)))
    return mixed((sums[length:] - sums[:-length]) * _powers(_BASE_INVERSE, n) + np.uint64(length))


def _plain_sums(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """For each word the sum of its bytes' factors times the powers of their places.

    All words get their first byte, then all that have one their second, and so
    on. What goes past ``_PLACES`` is summed word by word.
    """
    capped = np.minimum(lengths, _PLACES + 1)
    order = np.argsort((_PLACES + 1 - capped).astype(np.uint8), kind="stable")
    longer = (len(starts) - np.cumsum(np.bincount(capped, minlength=_PLACES + 2))).tolist()
    firsts = starts[order]
    powers = _powers(_BASE, max(int(lengths.max()), _PLACES))
    sums = np.zeros(len(order), dtype=np.uint64)
    for place, n in enumerate(longer[:_PLACES]):
        sums[:n] += _PLAIN_BYTE.take(data.take(firsts[:n] + place)) * powers[place]
    if n := longer[_PLACES]:
        rest = lengths[order[:n]] - _PLACES
        begins = np.cumsum(rest) - rest
        place = np.arange(rest.sum()) - np.repeat(begins, rest) + _PLACES
        sums[:n] += np.add.reduceat(_PLAIN_BYTE[data[np.repeat(firsts[:n], rest) + place]] * powers[place], begins)
    placed = np.empty_like(sums)
    placed[order] = sums
    return placed


def plain_word_hashes(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased plain words of many texts, and each text's number of words."""
    raw = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    joined = b" " + b" ".join(raw).lower() + b" "
    inside = np.frombuffer(joined.translate(_PLAIN), dtype=np.int8)
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, stops = edges[::2], edges[1::2]
    ends = np.cumsum([len(r) + 1 for r in raw])
    counts = np.diff(np.searchsorted(starts, ends, side="right"), prepend=0)
    if not len(starts):
        return np.zeros(0, dtype=np.uint64), counts
    return mixed(_plain_sums(np.frombuffer(joined, dtype=np.uint8), starts, stops - starts)), counts


def in_slices(texts: Sequence[str | None], characters: int = 500_000) -> Iterator[tuple[int, int]]:
    """Ranges of ``texts`` that hold about ``characters`` each, or one longer text."""
    first = size = 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= characters:
            yield first, i + 1
            first, size = i + 1, 0
    if first < len(texts):
        yield first, len(texts)
