"""Remove passages that stand elsewhere too, found by recompression.

In each round, neighbouring symbols become one, named by the two, if the first falls into the
left half of all names and the second into the right one (a word run stays as it is, since no
name is in both halves). So equal passages turn into equal symbols, but for a few at their
ends. The rounds are as many as leave a symbol inside every window that the window alone decides;
its widest such symbol anchors it. Only windows whose anchor occurs twice are then compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panelcast.llm.hashed_words import Words, mixed, stretches, words
from panelcast.llm.shared_names import block_schema, chunk_blocks, ranges_for, shared
from panelcast.llm.texts import SPACES, documents, join_few, slices, stored

FAR = 1 << 40


def as_runs(places: np.ndarray) -> bytes:
    """Ascending places as the first and last of each run."""
    breaks = np.flatnonzero(np.diff(places) != 1)
    return np.stack([places[np.append(0, breaks + 1)], places[np.append(breaks, -1)]], axis=1).astype(np.int32).tobytes()


def from_runs(runs: bytes) -> np.ndarray:
    first, last = np.frombuffer(runs, np.int32).reshape(-1, 2).T
    sizes = last - first + 1
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes - first, sizes)


def anchors(found: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The anchors' names, each document's first one, and each window's anchor by its first word
    (-1 where no window starts)."""
    count = len(found.names)
    doc = np.repeat(np.arange(len(found.firsts) - 1), np.diff(found.firsts))
    names, low, high = found.names, np.arange(count), np.arange(count) + 1  # what decides a symbol
    start, width = low, np.ones(count, dtype=np.int64)
    for turn in range(int(np.log2(window + 1)) - 1):
        left = (mixed(names + np.uint64(turn + 1)) & np.uint64(1)).astype(bool)
        followed = np.zeros(len(names), dtype=bool)
        followed[:-1] = doc[start[1:]] == doc[start[:-1]]
        joins = followed & left
        joins[:-1] &= ~left[1:]
        # The neighbour that a symbol joins, or might have joined, decides it too. At the end of a
        # document there is none, so other copies of the passage may have another symbol here.
        place = np.arange(len(names))
        beside = np.clip(np.where(left, place + 1, place - 1), 0, max(len(names) - 1, 0))
        alone = np.where(left, ~followed, ~np.insert(followed, 0, False)[:-1])
        new_low = np.where(alone, -FAR, np.minimum(low, low[beside]))
        new_high = np.where(alone, FAR, np.maximum(high, high[beside]))
        at = np.flatnonzero(joins)
        pair = mixed(names[at] * np.uint64(0x9E3779B97F4A7C15) + mixed(names[at + 1] + np.uint64(turn)))
        names, width = names.copy(), width.copy()
        names[at] = pair
        width[at] += width[at + 1]
        stays = np.ones(len(names), dtype=bool)
        stays[at + 1] = False
        names, low, high, start, width = (x[stays] for x in (names, new_low, new_high, start, width))
    begin, end = found.firsts[doc[start]], found.firsts[doc[start] + 1]
    first, last = np.maximum(high - window, begin), np.minimum(low, end - window)
    fits = np.flatnonzero(first <= last)
    # Wider symbols are written later, over narrower ones, and of equal ones the first one last.
    fits = fits[::-1]
    rank = (width[fits].astype(np.uint64) << np.uint64(54)) | (names[fits] >> np.uint64(10))
    fits = fits[np.argsort(rank, kind="stable")]
    spans = last[fits] - first[fits] + 1
    places = np.arange(spans.sum()) - np.repeat(np.cumsum(spans) - spans, spans) + np.repeat(first[fits], spans)
    best = np.full(count, -1, dtype=np.int64)
    best[places] = np.repeat(fits, spans)
    used = np.unique(best[best >= 0])
    number = np.full(len(names) + 1, -1, dtype=np.int64)
    number[used] = np.arange(len(used))
    return names[used], np.searchsorted(start[used], found.firsts), number[best]


def without_repeats(docs: DataFrame, window: int = 35, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove each word that lies in a window of ``window`` words which also starts anywhere else.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the words that stay joined by one space.
    Windows are judged on the input; all copies go, the first included. A null text is empty, a
    shorter text than the window keeps its words, ids must be unique, and no rows give no rows.
    """
    source = documents(docs, id_col, text_col)
    kind = source.schema["doc_id"].dataType.simpleString()
    ranges = ranges_for(source)

    def spread_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(slices(batches)):
            names, firsts, _ = anchors(words(batch.column("text")), window)
            yield chunk_blocks(number, names, ranges // 4 + 1, batch.column("doc_id"), np.diff(firsts))

    def by_doc(doc_ids: pa.Array, sizes: np.ndarray, extra: bytes, names: np.ndarray, at: np.ndarray) -> pa.Table:
        """The marked places of each document that has any."""
        starts = np.cumsum(sizes) - sizes
        firsts = np.searchsorted(at, np.append(starts, sizes.sum()))
        has = np.flatnonzero(np.diff(firsts))
        places = [as_runs(at[firsts[d] : firsts[d + 1]] - starts[d]) for d in has]
        return pa.table({"doc_id": doc_ids.take(pa.array(has)), "places": pa.array(places, pa.binary())})

    schema = f"doc_id {kind}, places binary"
    blocks = source.mapInArrow(spread_anchors, block_schema(kind))
    marked = stored(shared(blocks, by_doc, schema), "shared-anchors")

    def spread_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(slices(batches)):
            found = words(batch.column("text"))
            names, firsts, anchor = anchors(found, window)
            common = np.zeros(len(names) + 1, dtype=bool)  # the last is for -1
            for d, places in enumerate(batch.column("places").to_pylist()):
                common[firsts[d] + from_runs(places)] = True
            starts = np.flatnonzero(common[anchor])
            sizes = np.diff(np.searchsorted(starts, found.firsts))
            names = stretches(found.names, starts, starts + window)
            # A place in the document goes along, as not every word starts a window here.
            own = starts - np.repeat(found.firsts[:-1], sizes)
            yield chunk_blocks(number, names, ranges, batch.column("doc_id"), sizes, own.astype(np.int32).tobytes(), wide=True)

    def cuts(doc_ids: pa.Array, sizes: np.ndarray, own: bytes, names: np.ndarray, at: np.ndarray) -> pa.Table:
        firsts = np.searchsorted(at, np.cumsum(np.insert(sizes, 0, 0)))
        starts, has = np.frombuffer(own, np.int32)[at], np.flatnonzero(np.diff(firsts))
        places = [as_runs(starts[firsts[d] : firsts[d + 1]]) for d in has]
        return pa.table({"doc_id": doc_ids.take(pa.array(has)), "places": pa.array(places, pa.binary())})

    suspects = join_few(source, marked, "doc_id").select("doc_id", "text", "places")
    repeated = stored(
        shared(suspects.mapInArrow(spread_windows, block_schema(kind)), cuts, schema, wide=True), "repeated-windows"
    )

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blanks = str.maketrans(dict.fromkeys(SPACES, " "))
        for batch in slices(batches):
            counts, gone, texts = [], [], []
            for text, places in zip(batch.column("text").to_pylist(), batch.column("places").to_pylist(), strict=True):
                kept = [w for w in text.translate(blanks).split(" ") if w]
                counts.append(len(kept))
                if places:
                    starts = from_runs(places)
                    depth = np.bincount(starts, minlength=len(kept) + 1) - np.bincount(starts + window, minlength=len(kept) + 1)
                    kept = [kept[i] for i in np.flatnonzero(np.cumsum(depth)[: len(kept)] == 0)]
                gone.append(counts[-1] - len(kept))
                texts.append(" ".join(kept))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(gone, pa.int64()), pa.array(texts, pa.string())],
                ["doc_id", "n_words", "n_removed", "text"],
            )

    joined = join_few(source, repeated, "doc_id", "left").select("doc_id", "text", "places")
    return joined.mapInArrow(remove, f"doc_id {kind}, n_words bigint, n_removed bigint, text string")
