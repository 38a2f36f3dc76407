"""Concatenate all documents' tokens and cut them into training sequences of one length.

Two passes: the first writes each document's ids with the tokens before it in its task; the
tasks' totals then give every document its place in the whole stream, and the second pass
cuts at each multiple of the length. Only the last sequence can be short.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.byte_bpe import ByteEncoder
from panelcast.llm.texts import documents, slices, with_global_start
from panelcast.workspace import new_folder


def pack(
    docs: DataFrame,
    tokenizer: str,
    length: int = 2048,
    end_id: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row for each piece: a stretch of one document within one sequence.

    ``doc_id``, ``start`` (the document's ids before the piece), ``length``, ``ids`` (binary:
    little-endian 32-bit integers), ``doc_tokens`` (the document's ids with the end id),
    ``sequence_id`` and ``offset`` (the piece's place in its sequence). A null or empty text
    is the end id alone; an empty table gives no rows; rows with a repeated id are packed apart.
    """
    source = documents(docs, id_col, text_col)
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, task, before = ByteEncoder(tokenizer), TaskContext.get().partitionId(), 0
        for batch in slices(batches):
            ids = [known.encode(text) + end for text in batch.column("text").to_pylist()]
            counts = np.array([len(x) // 4 for x in ids], dtype=np.int64)
            starts = before + np.cumsum(counts) - counts
            before += int(counts.sum())
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(len(ids), task, dtype=np.int32)),
                    pa.array(starts),
                    batch.column("doc_id"),
                    pa.array(counts),
                    pa.array(ids, pa.binary()),
                ],
                ["part", "place", "doc_id", "doc_tokens", "ids"],
            )

    kind = source.schema["doc_id"].dataType.simpleString()
    path = new_folder(docs.sparkSession, "packed-ids")
    source.mapInArrow(
        run, f"part int, place bigint, doc_id {kind}, doc_tokens bigint, ids binary"
    ).write.option("compression", "zstd").parquet(path)
    placed = with_global_start(docs.sparkSession.read.parquet(path), "part", "place", "doc_tokens")
    end_place = F.col("place") + F.col("doc_tokens")
    pieces = placed.withColumn(
        "sequence_id",
        F.explode(F.sequence(F.floor(F.col("place") / length), F.floor((end_place - 1) / length))),
    )
    start = F.greatest(F.lit(0), F.col("sequence_id") * length - F.col("place"))
    stop = F.least(F.col("doc_tokens"), (F.col("sequence_id") + 1) * length - F.col("place"))
    return (
        pieces.withColumn("start", start)
        .withColumn("length", stop - F.col("start"))
        .select(
            "doc_id",
            "start",
            "length",
            F.substring("ids", (F.col("start") * 4 + 1).cast("int"), (F.col("length") * 4).cast("int")).alias("ids"),
            "doc_tokens",
            "sequence_id",
            (F.col("place") + F.col("start") - F.col("sequence_id") * length).alias("offset"),
        )
    )
