"""The text operators applied to a folder's ``documents`` table, with a short digest of each result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import (
    credentials,
    exact_copies,
    language,
    merge_replay,
    near_copies,
    packing,
    repeated_passages,
    spelling_variants,
    text_quality,
    text_rules,
    token_archive,
    vector_codes,
    word_bpe,
)
from panelcast.sources.tables import read_table
from panelcast.workspace import new_folder


def vocabulary(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode each document with the word vocabulary, decode it, and digest both."""
    path = vocabulary("word_bpe_49k.json")
    encoded = word_bpe.encode(read_table(spark, base_dir, "documents"), path)
    digested = encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), "ids")
    return word_bpe.decode(digested, path).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256")
    )


def archived_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents' ids to a compressed archive and digest what it reads back."""
    path = new_folder(spark, "token-archive")
    token_archive.write(read_table(spark, base_dir, "documents"), path, vocabulary("byte_bpe_50k.json"))
    return token_archive.read(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens and digest each piece."""
    docs = read_table(spark, base_dir, "documents")
    return packing.pack(docs, vocabulary("byte_bpe_50k.json")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count the credentials in each document by kind, and list where they stand.

    The formats are learned from the credentials that the fixed patterns find in all documents.
    """
    docs = read_table(spark, base_dir, "documents")
    formats = credentials.learn(credentials.labelled_by_pattern(docs))
    kinds = ("assign", "access", "hex")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    base = F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return credentials.find(docs, formats).select(
        "doc_id", *map(count, kinds), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document's quality from the labelled ones."""
    return text_quality.score(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))


def rule_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts, distance from the languages and a verdict for every document."""
    return text_rules.judge(read_table(spark, base_dir, "documents"))


def equal_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's group of equal texts, which one stays, and a digest of what was compared."""
    return exact_copies.exact_groups(read_table(spark, base_dir, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", F.sha2(F.encode("text", "UTF-8"), 256).alias("text_sha256")
    )


def similar_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's group by links of 85 per cent similarity in four-word shingles."""
    return near_copies.near_groups(read_table(spark, base_dir, "documents"), size=4, percent=85)


def predicted_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tell every document's language, learned from three quarters of them; the rest is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = read_table(spark, base_dir, "documents")
    found = language.identify(docs, language.fit(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), "score")


def unrepeated_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Remove what stands in repeated windows of 35 words, and digest the words that stay."""
    return repeated_passages.without_repeats(read_table(spark, base_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256")
    )


def spelling_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group the spellings of all documents' words, with a letter dropped from one in 199."""
    return spelling_variants.group_variants(spelling_variants.word_counts(read_table(spark, base_dir, "documents")))


def compressed_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compress every vector to four bytes, with its error and a digest of the codebooks."""
    coded, books = vector_codes.compress(read_table(spark, base_dir, "embeddings"))
    return vector_codes.with_label_error(coded).select(
        "vec_id", "code", "error", "label_error", F.lit(vector_codes.digest(books)).alias("codebooks_sha256")
    )


def replayed_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode each document with the many-language rank file, decode it, and digest both."""
    path = vocabulary("byte_bpe_multi_50k.tiktoken")
    encoded = merge_replay.encode(read_table(spark, base_dir, "documents"), path)
    digested = encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), "ids")
    return merge_replay.decode(digested, path).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256")
    )
