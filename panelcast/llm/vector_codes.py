"""Compress vectors to a byte for each part: the nearest entry of a codebook fitted by Lloyd's rounds.

Each task arranges its vectors' parts in cover trees: a node's children lie within half its radius.
A node whose nearest entry is nearer to all its points than any other, by the triangle inequality,
is assigned whole, and running sums over the points in tree order give its sum at once. Only the
other nodes are opened, down to single points, which are compared exactly. All numbers are whole,
so the result doesn't depend on how the vectors are dealt to tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.texts import join_few, stored

#: Vectors in one tree.
TREE_SIZE = 1024
#: Whole numbers below this have exact squared distances in floating point.
EXACT = 1 << 22
#: Squared distances of greater ones could exceed 64 bits.
LARGEST = 1 << 26


class Tree(NamedTuple):
    """Points in tree order, their places before that, and the nodes: first point, end, centre, squared
    radius, first child and end of the children. Node 0 is the root."""

    points: np.ndarray
    order: np.ndarray
    nodes: np.ndarray


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact squared distance of each row of ``a`` from each of ``b``."""
    if max(np.abs(a).max(initial=0), np.abs(b).max(initial=0)) >= EXACT:
        return np.stack([((a - row) ** 2).sum(axis=1) for row in b], axis=1)
    x, y = a.astype(np.float64), b.astype(np.float64)
    return ((x * x).sum(axis=1)[:, None] + (y * y).sum(axis=1) - 2 * (x @ y.T)).astype(np.int64)


def cover_tree(points: np.ndarray) -> Tree:
    count = len(points)
    order = np.arange(count)
    far = ((points - points[0]) ** 2).sum(axis=1)
    levels = [np.array([[0, count, 0, far.max(), 0, 0]], dtype=np.int64)]  # the centre is a place in ``points``
    below = 1
    while len(split := np.flatnonzero(levels[-1][:, 3] > 0)):
        nodes = levels[-1]
        first, sizes = nodes[split, 0], nodes[split, 1] - nodes[split, 0]
        place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes - first, sizes)
        held, owner = order[place], np.repeat(np.arange(len(split)), sizes)
        child, away = np.full(len(held), -1), np.zeros(len(held), dtype=np.int64)
        centre, new = nodes[split, 2], []
        open_at = np.arange(len(held))
        turn = 0
        while len(open_at):
            # Each node that has points left takes one more child: its own centre, then the first point left.
            if turn:
                owners, at = np.unique(owner[open_at], return_index=True)
                centre[owners] = held[open_at[at]]
            own = owner[open_at]
            gap = ((points[held[open_at]] - points[centre[own]]) ** 2).sum(axis=1)
            near = 4 * gap <= nodes[split[own], 3]
            child[open_at[near]], away[open_at[near]] = turn, gap[near]
            new.append(centre.copy())
            open_at = open_at[~near]
            turn += 1
        rank = np.lexsort((child, owner))
        order[place] = held[rank]
        key = owner[rank] * turn + child[rank]
        starts = np.flatnonzero(np.diff(key, prepend=-1))
        ends = np.append(starts[1:], len(key))
        parent = owner[rank][starts]
        children = np.zeros((len(starts), 6), dtype=np.int64)
        children[:, 0] = place[starts]
        children[:, 1] = place[ends - 1] + 1
        children[:, 2] = np.array(new)[child[rank][starts], parent]
        children[:, 3] = np.maximum.reduceat(away[rank], starts)
        nodes[split, 4] = below + np.searchsorted(parent, np.arange(len(split)))
        nodes[split, 5] = below + np.searchsorted(parent, np.arange(len(split)), side="right")
        levels.append(children)
        below += len(children)
    nodes = np.concatenate(levels)
    where = np.empty(count, dtype=np.int64)
    where[order] = np.arange(count)
    nodes[:, 2] = where[nodes[:, 2]]
    return Tree(points[order], order, nodes)


def assign(tree: Tree, book: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nodes assigned whole, as first point, end and nearest entry; of equal entries the first counts."""
    found, open_nodes = [], tree.nodes[:1]
    while len(open_nodes):
        gaps = squared(tree.points[open_nodes[:, 2]], book)
        best = gaps.argmin(axis=1)
        row = np.arange(len(gaps))
        least = np.sqrt(gaps[row, best].astype(np.float64))
        gaps[row, best] = np.iinfo(np.int64).max
        second = np.sqrt(gaps.min(axis=1).astype(np.float64))
        radius = np.sqrt(open_nodes[:, 3].astype(np.float64))
        sure = (open_nodes[:, 3] == 0) | ((least + 2 * radius) * (1 + 1e-9) < second)
        found.append(np.column_stack([open_nodes[sure, :2], best[sure]]))
        first, end = open_nodes[~sure, 4], open_nodes[~sure, 5]
        sizes = end - first
        open_nodes = tree.nodes[np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes - first, sizes)]
    found = np.concatenate(found)
    found = found[found[:, 0].argsort()]
    return found[:, 0], found[:, 1], found[:, 2]


def whole_numbers(vectors: DataFrame, scale: int, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """The rows with a complete, finite vector, as ``vec_id``, ``label`` and ``whole``: floor(scale * x)."""
    finite = lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")) & ~F.isnan(x.cast("double"))
    return vectors.where(F.col(vector_col).isNotNull() & F.forall(vector_col, lambda x: F.coalesce(finite(x), F.lit(False)))).select(
        F.col(id_col).alias("vec_id"),
        F.col(label_col).alias("label"),
        F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale)).alias("whole"),
    )


def compress(
    vectors: DataFrame,
    parts: int = 4,
    entries: int = 256,
    rounds: int = 4,
    scale: int = 1024,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> tuple[DataFrame, list[np.ndarray]]:
    """Codes for all vectors, and the codebook of each part.

    Returns ``vec_id``, ``label``, ``code`` (two hex digits a part) and ``error`` (the squared distance from the
    code's entries), with components as floor(scale * x). The codebooks start as the vectors with the smallest ids.
    Rows without a vector, or with a null or non-finite component, are left out; rows with equal ids are coded
    apart. All vectors have one length, a multiple of ``parts``, and components below 2**26 / scale in size; else
    this raises ValueError. Without vectors the table and the codebooks are empty.
    """
    if entries > 256:
        raise ValueError("a code has two hex digits a part, so at most 256 entries")
    source = whole_numbers(vectors, scale, id_col, vector_col, label_col)
    largest = F.max(F.array_max(F.transform("whole", F.abs)))
    size = source.agg(F.min(F.size("whole")), F.max(F.size("whole")), largest).first()
    width = size[0] or 0
    if (size[2] or 0) >= LARGEST:
        raise ValueError(f"components must be below {LARGEST // scale} in size")
    if size[0] != size[1] or width % parts:
        raise ValueError(f"vectors must have one length, a multiple of {parts}; found {size[0]} to {size[1]}")
    width //= parts
    first = source.orderBy("vec_id", "whole").limit(entries).collect()
    books = np.array([row["whole"] for row in first], dtype=np.int64).reshape(len(first), parts, width).transpose(1, 0, 2)
    kind = {c: source.schema[c].dataType.simpleString() for c in ("vec_id", "label")}

    stored_tree = pa.list_(pa.struct([(name, pa.binary()) for name in Tree._fields]))

    def plant(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, TREE_SIZE):
                some = batch.slice(start, TREE_SIZE)
                points = some.column("whole").flatten().to_numpy().reshape(some.num_rows, parts, width)
                trees = [cover_tree(points[:, p]) for p in range(parts)]
                held = [[{name: getattr(tree, name).astype(np.int64).tobytes() for name in Tree._fields} for tree in trees]]
                one = lambda column: pa.ListArray.from_arrays([0, some.num_rows], column)
                yield pa.RecordBatch.from_arrays([one(some.column("vec_id")), one(some.column("label")), pa.array(held, stored_tree)], ["ids", "labels", "trees"])

    schema = f"ids array<{kind['vec_id']}>, labels array<{kind['label']}>, trees array<struct<points:binary,order:binary,nodes:binary>>"
    planted = stored(source.mapInArrow(plant, schema), "vector-trees")

    def trees_of(batch: pa.RecordBatch) -> Iterator[list[Tree]]:
        for i in range(batch.num_rows):
            arrays = [{k: np.frombuffer(v, np.int64) for k, v in tree.items()} for tree in batch.column("trees")[i].as_py()]
            yield [Tree(a["points"].reshape(-1, width), a["order"], a["nodes"].reshape(-1, 6)) for a in arrays]

    for _ in range(rounds if len(first) else 0):

        def gather(batches: Iterable[pa.RecordBatch], books: np.ndarray = books) -> Iterator[pa.RecordBatch]:
            """The sums of each entry's points, with their number last."""
            sums = np.zeros((*books.shape[:2], width + 1), dtype=np.int64)
            for batch in batches:
                for trees in trees_of(batch):
                    for part, tree in enumerate(trees):
                        start, end, best = assign(tree, books[part])
                        running = np.zeros((len(tree.points) + 1, width + 1), dtype=np.int64)
                        np.cumsum(tree.points, axis=0, out=running[1:, :-1])
                        running[:, -1] = np.arange(len(running))
                        np.add.at(sums[part], best, running[end] - running[start])
            at = np.flatnonzero(sums)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(sums.ravel()[at])], ["at", "total"])

        totals = planted.select("trees").mapInArrow(gather, "at bigint, total bigint").groupBy("at").agg(F.sum("total").alias("total"))
        sums = np.zeros(books.shape[0] * books.shape[1] * (width + 1), dtype=np.int64)
        for row in totals.collect():  # one number for each component of a codebook
            sums[row["at"]] = row["total"]
        sums = sums.reshape(*books.shape[:2], width + 1)
        used = sums[..., -1:] > 0
        books = np.where(used, sums[..., :-1] // np.maximum(sums[..., -1:], 1), books)

    def code(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, trees in enumerate(trees_of(batch)):
                codes = np.zeros((len(trees[0].points), parts), dtype=np.uint8)
                errors = np.zeros(len(codes), dtype=np.int64)
                for part, tree in enumerate(trees):
                    start, end, best = assign(tree, books[part])
                    best = np.repeat(best, end - start)
                    codes[tree.order, part] = best
                    errors[tree.order] += ((tree.points - books[part][best]) ** 2).sum(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("ids")[i].values,
                        batch.column("labels")[i].values,
                        pa.array([row.tobytes().hex() for row in codes], pa.string()),
                        pa.array(errors),
                    ],
                    ["vec_id", "label", "code", "error"],
                )

    return planted.mapInArrow(code, f"vec_id {kind['vec_id']}, label {kind['label']}, code string, error bigint"), [*books]


def digest(books: list[np.ndarray]) -> str:
    """SHA-256 of all entries' components in decimal, joined by commas."""
    numbers = [str(x) for book in books for x in book.ravel().tolist()]
    return hashlib.sha256(",".join(numbers).encode()).hexdigest()


def with_label_error(coded: DataFrame) -> DataFrame:
    """Add ``label_error``: the ``error`` of all vectors with the same ``label``; nulls count as one label."""
    coded = stored(coded.withColumn("_label", F.coalesce(F.concat(F.lit("="), F.col("label").cast("string")), F.lit(""))), "vector-codes")
    totals = stored(coded.groupBy("_label").agg(F.sum("error").alias("label_error")), "label-errors")
    return join_few(coded, totals, "_label").drop("_label")
