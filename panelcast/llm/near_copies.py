"""Groups of near copies: documents joined by links of a high Jaccard similarity of their shingles.

A shingle that only one document holds cannot link it. A document with too many of those has
no near copy and is done. Of the others, the shared shingles are dealt to cells by their
names, so a cell is a combination of two or so (a single one in a short document), and the
document is indexed under as many cells as differences are allowed, and one more. Two near
copies then agree in a whole cell. Documents that meet in a cell are compared in full.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.hashed_words import mixed, shingle_sets, words
from panelcast.llm.links import components
from panelcast.llm.shared_names import block_schema, chunk_blocks, ranges_for, shared
from panelcast.llm.texts import documents, join_few, slices, stored

#: Sets with fewer shingles are indexed by single ones.
SHORT_SET = 128
#: Documents compared with each other in one task, or half as many from each of two blocks.
COMPARED = 1024


def cell_bits(size: int) -> int:
    """Bits of a name that give the cell, so that a cell has 1.5 to 3 shingles; 0: each its own."""
    return int(math.log2(size / 1.5)) if size >= SHORT_SET else 0


def index_entries(names: np.ndarray, size: int, percent: int) -> np.ndarray:
    """The entries of a document of ``size`` shingles, of which other documents share ``names``.

    A near copy differs in at most ``(100 - percent) / percent * size`` shingles, each of which
    changes one cell. The smaller of two copies sets the cells, so the larger one adds those of
    its smallest partner if they are others.
    """
    needed = (100 - percent) * size // percent + 1 - (size - len(names))
    if needed <= 0:
        return np.zeros(0, np.int64)
    names = np.sort(mixed(names.astype(np.uint64) + np.uint64(1)))
    entries = []
    for bits in {cell_bits(size), cell_bits(-(-percent * size // 100))}:
        cells = names >> np.uint64(64 - bits) if bits else names
        starts = np.flatnonzero(np.diff(cells, prepend=~cells[:1]))[:needed]
        whole = np.add.reduceat(mixed(names ^ np.uint64(bits + 1)), np.flatnonzero(np.diff(cells, prepend=~cells[:1])))
        entries.append(mixed(whole[: len(starts)]).view(np.int64))
    return np.concatenate(entries)


def linked_groups(names: np.ndarray, firsts: np.ndarray, percent: int) -> np.ndarray:
    """For each set, the first set that it reaches by links within this task."""
    count = len(firsts) - 1
    doc = np.repeat(np.arange(count), np.diff(firsts))
    _, column, times = np.unique(names, return_inverse=True, return_counts=True)
    common = times > 1
    number = np.cumsum(common) - 1
    doc, column = doc[common[column]], number[column[common[column]]]
    order = np.argsort(column, kind="stable")
    doc, column = doc[order], column[order]
    both = np.zeros((count, count), dtype=np.float32)
    width = 4096
    for start in range(0, int(common.sum()), width):
        part = slice(*np.searchsorted(column, [start, start + width]))
        held = np.zeros((count, width), dtype=np.float32)
        held[doc[part], column[part] - start] = 1
        both += held @ held.T
    sizes = np.diff(firsts)
    linked = 100 * both.astype(np.int64) >= percent * (sizes[:, None] + sizes - both.astype(np.int64))
    np.fill_diagonal(linked, True)
    group = np.arange(count)
    while (new := np.where(linked, group, count).min(axis=1)).tolist() != group.tolist():
        group = new
    return group


def near_groups(
    docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row for each document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that
    it reaches by links of at least ``percent`` per cent Jaccard similarity, itself included.

    A document's set holds its distinct ``size``-word shingles, with A-Z as a-z; with fewer words,
    the whole sequence is one. Null and empty texts have an empty set and no link. Ids must be
    unique; an empty table gives no rows. ``percent`` is 80 to 100: below, cells would be too few.
    """
    if not 80 <= percent <= 100:
        raise ValueError("percent must be from 80 to 100")
    source = documents(docs, id_col, text_col)
    kind = source.schema["doc_id"].dataType.simpleString()
    ranges = ranges_for(source)

    def spread(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(slices(batches, limit=8 << 20)):
            names, firsts = shingle_sets(words(batch.column("text"), lower=True), size)
            sums = np.zeros((2, len(names) + 1), dtype=np.uint64)
            np.cumsum(mixed(names), out=sums[0, 1:])
            np.cumsum(mixed(~names), out=sums[1, 1:])
            keys = sums[:, firsts[1:]] - sums[:, firsts[:-1]]
            yield chunk_blocks(number, names, ranges, batch.column("doc_id"), np.diff(firsts), keys.tobytes())

    def index(doc_ids: pa.Array, sizes: np.ndarray, keys: bytes, names: np.ndarray, at: np.ndarray) -> pa.Table:
        firsts = np.searchsorted(at, np.concatenate([[0], np.cumsum(sizes)]))
        entries = [index_entries(names[firsts[d] : firsts[d + 1]], int(n), percent) for d, n in enumerate(sizes)]
        key = np.frombuffer(keys, np.int64).reshape(2, -1)
        ends = np.cumsum([0, *map(len, entries)]).astype(np.int32)
        return pa.table(
            {
                "doc_id": doc_ids,
                "n_shingles": pa.array(sizes),
                "key": pa.array(key[0]),
                "key2": pa.array(key[1]),
                "entries": pa.ListArray.from_arrays(ends, np.concatenate([*entries, np.zeros(0, np.int64)])),
            }
        )

    indexed = stored(
        shared(
            source.mapInArrow(spread, block_schema(kind)),
            index,
            f"doc_id {kind}, n_shingles bigint, key bigint, key2 bigint, entries array<bigint>",
        ),
        "near-index",
    )
    # Equal sets are one from here on: the document with the smallest id stands for them.
    sets = indexed.where("n_shingles > 0").groupBy("key", "key2").agg(F.min("doc_id").alias("first"))
    held = indexed.where(F.size("entries") > 0).groupBy("key", "key2")
    held = held.agg(F.min(F.struct("doc_id", "n_shingles", "entries")).alias("it")).select("it.*")
    posted = stored(held.select("doc_id", "n_shingles", F.explode("entries").alias("entry")), "near-entries")
    met = posted.groupBy("entry").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("z")).where("a < z")
    maybe = components(posted.join(met, "entry").select("a", F.col("doc_id").alias("b")))
    linked = components(compared(source, maybe, posted, size, percent))
    groups = join_few(sets, linked.withColumnRenamed("node", "first"), "first", "left")
    groups = groups.select("key", "key2", F.coalesce("component", "first").alias("component"))
    return indexed.join(groups, ["key", "key2"], "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def compared(source: DataFrame, maybe: DataFrame, posted: DataFrame, size: int, percent: int) -> DataFrame:
    """Links ``a``-``b`` that hold all true links of the documents in ``maybe`` together.

    A group of more than ``COMPARED`` documents is cut into blocks by the size of their sets, as
    copies are of about one size, and then by id; any two blocks that may hold copies meet in a task.
    """
    sizes = posted.select("doc_id", "n_shingles").distinct()
    step = math.log(100 / percent) if percent < 100 else 1e-9
    members = stored(
        join_few(sizes, maybe.withColumnRenamed("node", "doc_id"), "doc_id").select(
            "doc_id", "component", F.floor(F.log("n_shingles") / step).alias("band")
        ),
        "near-members",
    )
    # Only the few groups that are cut have rows here.
    total = members.groupBy("component").agg(F.count("*").alias("total")).where(F.col("total") > COMPARED)
    large = stored(total.select("component"), "near-large")
    bands = join_few(members, large, "component").groupBy("component", "band")
    bands = stored(bands.agg(F.ceil(F.count("*") / (COMPARED // 2)).alias("cuts")), "near-bands")
    after = bands.select("component", (F.col("band") - 1).alias("band"), F.col("cuts").alias("above"))
    before = bands.select("component", (F.col("band") + 1).alias("band"), F.col("cuts").alias("below"))
    layout = bands.join(after, ["component", "band"], "left").join(before, ["component", "band"], "left")
    layout = stored(layout, "near-layout")
    cut = F.pmod(F.xxhash64("doc_id"), F.col("cuts"))
    upto = lambda n: F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<bigint>"))
    task = lambda band, low, high: F.struct(band.alias("band"), low.cast("long").alias("low"), high.cast("long").alias("high"))
    own = F.transform(upto(F.col("cuts")), lambda i: task(F.col("band") * 2, F.least(i, cut), F.greatest(i, cut)))
    up = F.transform(upto(F.coalesce("above", F.lit(0))), lambda i: task(F.col("band") * 2 + 1, cut, i))
    down = F.transform(upto(F.coalesce("below", F.lit(0))), lambda i: task(F.col("band") * 2 - 1, i, cut))
    whole = F.array(task(F.lit(0).cast("long"), F.lit(0), F.lit(0)))
    tasks = F.when(F.col("cuts").isNull(), whole).otherwise(F.concat(own, up, down))
    kind = members.schema["doc_id"].dataType.simpleString()

    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            names, firsts = shingle_sets(words(batch.column("text"), lower=True), size)
            held = [names[a:b].tobytes() for a, b in zip(firsts, firsts[1:], strict=False)]
            columns = ["doc_id", "component", "band"]
            yield pa.RecordBatch.from_arrays([*map(batch.column, columns), pa.array(held, pa.binary())], [*columns, "names"])

    def compare(block: pa.Table) -> pa.Table:
        block = block.sort_by("doc_id")
        held = [np.frombuffer(x, np.uint64) for x in block["names"].to_pylist()]
        group = linked_groups(np.concatenate(held), np.cumsum([0, *map(len, held)]), percent)
        moved = np.flatnonzero(group != np.arange(len(group)))
        return pa.table({"a": block["doc_id"].take(group[moved]), "b": block["doc_id"].take(moved)})

    texts = join_few(source, members, "doc_id").select("doc_id", "component", "band", "text")
    held = texts.mapInArrow(sets, f"doc_id {kind}, component {kind}, band bigint, names binary")
    return (
        join_few(held, layout, ["component", "band"], "left")
        .withColumn("task", F.explode(tasks))
        .select("doc_id", "component", "task", "names")
        .groupBy("component", "task")
        .applyInArrow(compare, f"a {kind}, b {kind}")
    )
