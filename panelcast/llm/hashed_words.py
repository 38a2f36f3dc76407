"""Words, shingles and windows of many texts as arrays of 64-bit names.

A name depends on the words alone, so that tasks agree on it without talking to each other.
"""

from __future__ import annotations

import functools
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.RandomState(7).randint(0, 1 << 32, (2, 256), dtype=np.uint64)
BYTE_NAMES = _BYTES[0] << np.uint64(32) | _BYTES[1]
LOWER_NAMES = BYTE_NAMES.copy()
LOWER_NAMES[65:91] = BYTE_NAMES[97:123]
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[32, *range(9, 14)]] = True


class Words(NamedTuple):
    """``names`` of all words in order; document d has those from ``firsts[d]`` to ``firsts[d + 1]``."""

    names: np.ndarray
    firsts: np.ndarray


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


@functools.lru_cache(maxsize=4)
def powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def stretches(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A name for each stretch of ``values``: a polynomial in them, from differences of running sums."""
    size = 1 << max(16, int(len(values)).bit_length())
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers(BASE, size)[: len(values)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * powers(pow(BASE, -1, 1 << 64), size)[starts])


def words(texts: pa.Array, lower: bool = False, at_once: int = 1 << 20) -> Words:
    """The words of texts without nulls; ``lower`` takes A-Z as a-z.

    About ``at_once`` bytes are worked on together, as each takes some 50 more meanwhile.
    """
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    parts = np.flatnonzero(np.diff((offsets[:-1] - offsets[0]) // at_once, prepend=-1))
    found = [some_words(texts[a:b], lower) for a, b in zip(parts, [*parts[1:], len(texts)], strict=True)]
    counts = [np.diff(f.firsts) for f in found]
    return Words(np.concatenate([f.names for f in found]), np.cumsum(np.concatenate([[0], *counts])))


def some_words(texts: pa.Array, lower: bool) -> Words:
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    inside = ~IS_SPACE[data]
    # One more place at either end, and a break at the start of each document.
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    begins[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    names = stretches((LOWER_NAMES if lower else BYTE_NAMES)[data], starts, stops)
    return Words(names, np.searchsorted(starts, offsets))


def shingle_sets(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``size``-word shingles of each document, in the order of their names, and where
    each document's begin. With fewer words, the whole sequence is one; without words there is none."""
    counts = np.diff(found.firsts)
    per_doc = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    doc = np.repeat(np.arange(len(counts)), per_doc)
    starts = np.arange(len(doc)) - np.repeat(np.cumsum(per_doc) - per_doc, per_doc) + found.firsts[doc]
    names = stretches(found.names, starts, starts + np.minimum(size, counts[doc]))
    order = np.argsort(names)
    order = order[np.argsort(doc[order].astype(np.uint16 if len(counts) < 1 << 16 else np.int64), kind="stable")]
    names, doc = names[order], doc[order]
    new = np.ones(len(names), dtype=bool)
    new[1:] = (names[1:] != names[:-1]) | (doc[1:] != doc[:-1])
    return names[new], np.searchsorted(doc[new], np.arange(len(counts) + 1))
