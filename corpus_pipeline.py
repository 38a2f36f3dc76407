"""From raw documents to packed training sequences, in five stages.

Each stage takes what its predecessor has kept. All but the last return the columns of
``documents``, so that any of them can be left out or run alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import credentials, exact_copies, near_copies, packing, text_rules
from panelcast.llm.jobs import vocabulary
from panelcast.llm.texts import join_few, one_row_each, stored
from panelcast.sources.tables import read_table


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose id is not among those of ``dropped``."""
    return join_few(docs, stored(dropped.select("doc_id"), "dropped-documents"), "doc_id", "left_anti").select(docs.columns)


def quality_rules(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or unlike running text. An id stays once."""
    docs = one_row_each(docs)
    return without(docs, text_rules.judge(docs).where("not kept"))


def exact_copies_once(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return without(docs, exact_copies.exact_groups(docs).where("not kept"))


def near_copies_once(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return without(docs, near_copies.near_groups(docs).where("component_id <> doc_id"))


def secrets_masked(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Mask the credentials within the texts; all documents stay."""
    formats = credentials.learn(credentials.labelled_by_pattern(docs))
    masked = docs.withColumn("text", credentials.masked("text", formats))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pack the texts' tokens into sequences of 2048, one row for each piece of a document."""
    return packing.pack(docs, vocabulary("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("exact dedup", exact_copies_once),
    ("near copies", near_copies_once),
    ("secret scans", secrets_masked),
    ("packing", packed),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply the stages to the folder's ``documents``; each result is written and read again."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
