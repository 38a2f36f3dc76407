"""Which names, of all that the documents hold, occur more than once?

A chunk of documents sends its names in a few blocks, dealt by range, instead of one row a
name. Names that a chunk holds more than once are known to be shared at once and sent
once, so that the commonest name of all costs one entry a chunk. Each range marks the names
that it has got twice, and the marked ones go back to their chunk.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text whose names meet in one range.
RANGE_BYTES = 16 << 20


def block_schema(id_type: str) -> str:
    return (
        "chunk bigint, place bigint, names binary, at binary, seen binary, "
        f"doc_ids array<{id_type}>, sizes binary, extra binary"
    )


def ranges_for(docs: DataFrame) -> int:
    """Ranges for the names of ``docs``: as many as its text needs, so that each fits a task."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return total // RANGE_BYTES + 1


def chunk_blocks(
    number: int, names: np.ndarray, ranges: int, doc_ids: pa.Array, sizes: np.ndarray, extra: bytes = b"", wide: bool = False
) -> pa.RecordBatch:
    """The rows of this task's chunk ``number``: first its documents, ``sizes[d]`` names each, then
    its names by range. Without ``wide`` only 32 bits of a name are kept within its range."""
    kind = np.uint64 if wide else np.uint32
    order = np.argsort(names)
    ranked = names[order]
    same = np.zeros(len(names) + 1, dtype=bool)
    same[1:-1] = ranked[1:] == ranked[:-1]
    again = np.zeros(len(names), dtype=bool)  # not the first of its name
    again[order] = same[:-1]
    common = np.zeros(len(names), dtype=bool)  # its name occurs twice here
    common[order] = same[:-1] | same[1:]
    place = ((names >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)
    chunk = (TaskContext.get().partitionId() << 32) + number
    rows = [(-1 - chunk, names[common].astype(kind), np.flatnonzero(common), names[:0])]
    asked, told = np.flatnonzero(~common), np.flatnonzero(common & ~again)
    dealt = []
    for these in (asked, told):
        these = these[np.argsort(place[these].astype(np.uint16 if ranges < 1 << 16 else np.int64), kind="stable")]
        dealt.append((these, np.searchsorted(place[these], np.arange(ranges + 1))))
    (asked, a), (told, t) = dealt
    for r in range(ranges):
        ask, tell = asked[a[r] : a[r + 1]], told[t[r] : t[r + 1]]
        if len(ask) or len(tell):
            rows.append((r, names[ask].astype(kind), ask, names[tell].astype(kind)))
    places, held, at, seen = zip(*rows, strict=True)
    rest = [None] * (len(rows) - 1)
    return pa.RecordBatch.from_arrays(
        [
            pa.array([chunk] * len(rows), pa.int64()),
            pa.array(places, pa.int64()),
            pa.array([x.tobytes() for x in held], pa.binary()),
            # Differences are small, so the shuffle's compression shortens them.
            pa.array([np.diff(x, prepend=0).astype(np.uint32).tobytes() for x in at], pa.binary()),
            pa.array([x.tobytes() for x in seen], pa.binary()),
            pa.concat_arrays([pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids), pa.nulls(len(rest), pa.list_(doc_ids.type))]),
            pa.array([sizes.astype(np.int64).tobytes(), *rest], pa.binary()),
            pa.array([extra, *rest], pa.binary()),
        ],
        ["chunk", "place", "names", "at", "seen", "doc_ids", "sizes", "extra"],
    )


def shared(
    blocks: DataFrame,
    finish: Callable[[pa.Array, np.ndarray, bytes, np.ndarray, np.ndarray], pa.Table],
    schema: str,
    wide: bool = False,
) -> DataFrame:
    """For each chunk, ``finish(doc_ids, sizes, extra, names, at)`` with the names that occur more
    than once anywhere and their places among the chunk's names, in ascending order."""
    kind = np.uint64 if wide else np.uint32

    def mark(block: pa.Table) -> pa.Table:
        if not block.num_rows or block["place"][0].as_py() < 0:
            return block
        held = [np.frombuffer(x, kind) for x in block["names"].to_pylist()]
        names = np.concatenate([*held, *(np.frombuffer(x, kind) for x in block["seen"].to_pylist())])
        order = np.argsort(names)
        same = names[order[1:]] == names[order[:-1]]
        marked = np.zeros(len(names), dtype=bool)
        marked[order[1:]] = same
        marked[order[:-1]] |= same
        kept, at, start = [], [], 0
        for own, places in zip(held, block["at"].to_pylist(), strict=True):
            these = marked[start : start + len(own)]
            start += len(own)
            kept.append(own[these].tobytes())
            at.append(np.diff(np.cumsum(np.frombuffer(places, np.uint32), dtype=np.int64)[these], prepend=0).astype(np.uint32).tobytes())
        for column, values in (("names", kept), ("at", at), ("seen", [b""] * len(kept))):
            block = block.set_column(block.schema.get_field_index(column), column, pa.array(values, pa.binary()))
        return block

    def collect(chunk: pa.Table) -> pa.Table:
        chunk = chunk.sort_by("place")  # its documents come first
        names = np.concatenate([np.frombuffer(x, kind) for x in chunk["names"].to_pylist()])
        at = np.concatenate([np.cumsum(np.frombuffer(x, np.uint32), dtype=np.int64) for x in chunk["at"].to_pylist()])
        order = np.argsort(at)
        sizes = np.frombuffer(chunk["sizes"][0].as_py(), np.int64)
        return finish(chunk["doc_ids"][0].values, sizes, chunk["extra"][0].as_py(), names[order], at[order])

    return (
        blocks.groupBy("place").applyInArrow(mark, blocks.schema).groupBy("chunk").applyInArrow(collect, schema)
    )
