"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.workspace import new_folder

#: The characters that separate words: space, tab, line feed, vertical tab, form feed, return.
SPACES = " \t\n\x0b\x0c\r"


def documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The two columns that the operators read, as ``doc_id`` and ``text``; a null text is empty."""
    return docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    )


def slices(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = 4 << 20
) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that ``column`` holds about ``limit`` bytes, whatever a row's length."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // limit
        starts = np.flatnonzero(np.diff(part, prepend=-1))
        for start, end in zip(starts, [*starts[1:], len(sizes)], strict=True):
            yield batch.slice(start, end - start)


def with_global_start(table: DataFrame, part: str, start: str, count: str) -> DataFrame:
    """Turn ``start``, counted within each ``part``, into a count over all parts in their order.

    The parts are the tasks that wrote the table, so their totals are one short row a task:
    small enough for one window and a broadcast at any size of the data.
    """
    totals = table.groupBy(part).agg(F.max(F.col(start) + F.col(count)).alias("_total"))
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    firsts = totals.select(part, F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_first"))
    return (
        table.join(F.broadcast(firsts), part)
        .withColumn(start, F.col(start) + F.col("_first"))
        .drop("_first")
    )


def join_few(many: DataFrame, few: DataFrame, on: str | list[str], how: str = "inner", most: int = 16 << 20) -> DataFrame:
    """Join with a stored table of plain columns, which is broadcast if its values take at most ``most`` bytes, so
    that the texts on the other side need no shuffle. A larger one is merged: its files are compressed, so Spark
    would take it for a small one and gather it on the driver."""
    wide = [F.octet_length(F.col(c)) for c, kind in few.dtypes if kind in ("string", "binary")]
    row = sum((F.coalesce(x, F.lit(0)) for x in wide), F.lit(8 * len(few.columns)))
    size = few.agg(F.sum(row)).first()[0] or 0
    return many.join(F.broadcast(few) if size <= most else few.hint("merge"), on, how)


def stored(table: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared checkpoint folder and read it back: it is computed once, and
    lost executors do not bring its lineage back."""
    path = new_folder(table.sparkSession, name)
    table.write.option("compression", "zstd").parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def one_row_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each id once, without losing a text; rows without an id all stay.

    Rows that repeat both id and text stay once. Of different texts under one id, one keeps it and the
    others get new ones above the largest id, which is a 64-bit integer.
    """
    repeated = stored(docs.groupBy(id_col).count().where("count > 1").select(id_col), "repeated-ids")
    if repeated.isEmpty():
        return docs
    again = join_few(docs, repeated, id_col).select(docs.columns).dropDuplicates([id_col, text_col])
    again = stored(again.withColumn("_place", F.monotonically_increasing_id()), "shared-ids")
    keepers = stored(again.groupBy(id_col).agg(F.min("_place").alias("_keeper")), "id-keepers")
    above = docs.agg(F.max(id_col)).first()[0] + 1
    own_id = F.when(F.col("_place") == F.col("_keeper"), F.col(id_col)).otherwise(F.col("_place") + above)
    again = join_few(again, keepers, id_col).withColumn(id_col, own_id).select(docs.columns)
    return join_few(docs, repeated, id_col, "left_anti").select(docs.columns).unionByName(again)
