"""Groups of documents with the same text, by radix partitioning from the first byte on.

A text is its length followed by its bytes. Documents are split by the length and the first
bytes, then each group with more than one document by its next bytes, in ever longer
stretches, until a group is one document or its texts have ended. No digest decides equality.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.texts import documents, join_few, stored

#: Bytes that the first split looks at, and how much longer the stretch of each next one is.
FIRST_BYTES = 32
LONGER = 32


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text``,
    the text without white space, which is what is compared.

    Of equal texts the longest original stays, then the smallest id. A null text is empty, and
    empty texts are equal. Rows that share an id are one document if their texts are equal, and
    the id must otherwise be unique. An empty table gives no rows.
    """
    bare = documents(docs, id_col, text_col).select(
        "doc_id",
        F.length("text").alias("points"),
        F.regexp_replace("text", r"[\x20\x09-\x0D]+", "").alias("text"),
    )
    size, head = F.octet_length("text"), lambda start, n: F.substring(F.encode("text", "UTF-8"), start, n)
    keyed = bare.withColumns({"size": size, "digit": head(1, FIRST_BYTES)})
    first = keyed.groupBy("size", "digit").agg(F.min("doc_id").alias("group"), F.count("*").alias("n"))
    shared = stored(first.where("n > 1").drop("n"), "copy-groups")
    active = stored(join_few(keyed, shared, ["size", "digit"]).drop("digit"), "copy-candidates")
    longest = active.agg(F.max("size")).first()[0] or 0
    done, start, width = [active.where(F.col("size") <= FIRST_BYTES)], FIRST_BYTES + 1, FIRST_BYTES * LONGER
    while start <= longest:
        keyed = active.where(F.col("size") >= start).withColumn("digit", head(start, width))
        split = keyed.groupBy("group", "digit").agg(F.min("doc_id").alias("next"), F.count("*").alias("n"))
        shared = stored(split.where("n > 1").drop("n"), "copy-groups")
        active = stored(
            join_few(keyed, shared, ["group", "digit"]).drop("group", "digit").withColumnRenamed("next", "group"),
            "copy-candidates",
        )
        start, width = start + width, width * LONGER
        done.append(active.where(F.col("size") < start))
    ended = done[0]
    for part in done[1:]:
        ended = ended.unionByName(part)
    members = ended.select("doc_id", "group", "points")
    groups = members.groupBy("group").agg(
        F.min(F.struct(-F.col("points"), "doc_id"))["doc_id"].alias("keep_id"), F.count("*").alias("group_size")
    )
    members = members.join(groups, "group").select("doc_id", "keep_id", "group_size").distinct()
    joined = join_few(bare.select("doc_id", "text"), stored(members, "copies"), "doc_id", "left")
    return joined.select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce(F.col("keep_id") == F.col("doc_id"), F.lit(True)).alias("kept"),
        "text",
    )
