"""Reject documents by word counts, repetition and unusual distributions, with SQL functions only.

A document's characters by class and its common words are compared with those of each language in
the corpus, by the Jensen-Shannon distance. Running text is close to one of the languages;
lists, symbols between words, capitals throughout or repeated words are far from all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.texts import stored

#: Frequent words of English, German, French and Spanish.
COMMON_WORDS = (
    "the of and to in a is that it for was on are as with be by this from or an at not "
    "der die und den von zu das mit sich des auf für ist im dem nicht ein eine als auch es er "
    "de la le et les un du une que est pour qui dans par plus pas au sur "
    "el y los del se las por para con no su al lo si"
).split()
#: Character classes by name; all other characters, most of them small letters, are a class too.
CHARACTERS = {
    "capital": r"\p{Lu}",
    "digit": r"\p{N}",
    "stop": r"[.,;:?]",
    "space": r"\s",
    "symbol": r"[^\p{L}\p{M}\p{N}\s.,;:?]",
}
#: The least number of words for a verdict, and the share of repeated words in per cent.
LEAST_WORDS, MOST_REPEATED = 50, 50
#: The distance that a long text may have, and what a short one may have besides, times its words:
#: few words scatter more.
FARTHEST, SCATTER = 0.035, 2.0


def given(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, also within functions of array elements."""
    return F.transform(F.array(value), use)[0]


def word_list(text: Column) -> Column:
    return F.array_remove(F.split(F.translate(text, "\t\n\x0b\x0c\r", "     "), " "), "")


def repeated_words(words: Column) -> Column:
    """Words within three-word windows that stand in ``words`` more than once."""

    def covered(windows: Column) -> Column:
        """Windows sorted by content stand beside their equals; each covers up to three new words."""
        same = lambda x, i: (F.get(windows, i - 1)["h"].eqNullSafe(x["h"])) | (F.get(windows, i + 1)["h"].eqNullSafe(x["h"]))
        starts = F.array_sort(F.transform(F.filter(windows, same), lambda x: x["i"]))
        state = F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n"))
        step = lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(F.lit(3), i - a["last"])).alias("n"))
        return F.aggregate(starts, state, step, lambda a: a["n"])

    window = lambda w, i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2))
    hashes = given(words, lambda w: F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: window(w, i)))
    located = lambda h: F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
    counted = given(
        hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), given(located(h), covered)).otherwise(0)
    )
    return F.when(F.size(words) > 3, counted).otherwise(0).cast("long")


def distances(docs: DataFrame, counts: DataFrame) -> DataFrame:
    """Each ``doc_id``'s ``distance`` from the nearest language of ``lang``, from 0 to 1: the mean of
    the Jensen-Shannon divergences of its character classes and of its common words.

    A language is what its texts that pass the base rules have in common: the mean of its sources'
    shares, so that one large source weighs no more than a small one.
    """
    known = ("doc_id", "lang", "source", "base_failed")
    words = docs.select("doc_id", F.explode(word_list(F.col("text"))).alias("bin"))
    words = words.withColumn("bin", F.when(F.col("bin").isin(COMMON_WORDS), F.col("bin")).otherwise(""))
    words = words.groupBy("doc_id", "bin").agg(F.count("*").alias("n"))
    words = words.join(counts.select(*known, F.col("n_words").alias("total")), "doc_id").withColumn("by_word", F.lit(True))
    rest = F.col("n_chars") - sum(F.col(k) for k in CHARACTERS)
    classes = F.array(*(F.struct(F.lit(k).alias("bin"), v.cast("long").alias("n")) for k, v in [*((k, F.col(k)) for k in CHARACTERS), ("", rest)]))
    classes = counts.select(*known, F.col("n_chars").alias("total"), F.lit(False).alias("by_word"), F.inline(classes)).where("n > 0")
    bins = stored(words.unionByName(classes), "text-histograms")

    passed = bins.where("lang is not null and not base_failed")
    held = passed.groupBy("lang", "source", "by_word", "bin").agg(F.sum("n").alias("n"))
    of_source = F.col("n") / F.sum("n").over(Window.partitionBy("lang", "source", "by_word"))
    references = held.withColumn("q", of_source).groupBy("lang", "by_word", "bin").agg(F.sum("q").alias("q"))
    # Every source adds one to the sum over a language's bins, so this divides by their number.
    mean = F.col("q") / F.sum("q").over(Window.partitionBy("lang", "by_word"))
    # One row a bin, with the languages' shares in it: as many rows as there are words and classes.
    references = references.select("by_word", "bin", F.struct("lang", mean.alias("q")).alias("reference"))
    references = references.groupBy("by_word", "bin").agg(F.collect_list("reference").alias("references"))
    shares = bins.join(F.broadcast(references), ["by_word", "bin"])
    shares = shares.select("doc_id", (F.col("n") / F.col("total")).alias("p"), F.explode("references").alias("r"))
    p, q = F.col("p"), F.col("r.q")
    # A bin that only the document or only the language has adds half its share, so the sum starts from one.
    part = p * F.log2(2 * p / (p + q)) + q * F.log2(2 * q / (p + q)) - p - q
    near = shares.groupBy("doc_id", "r.lang").agg((F.sum(part) / 4 + 1).alias("distance"))
    return near.groupBy("doc_id").agg(F.min("distance").alias("distance"))


def judge(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
) -> DataFrame:
    """Counts and a verdict for each document: ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed``, ``distance`` and ``kept``.

    Fewer than 50 words or more than half of them repeated fail at once, so only texts long enough
    for a distribution are judged by ``distance``. It is null for texts without words, and if no
    text long enough has a language nothing is rejected by it. A null text has no words. Ids must be
    unique; an empty table gives no rows.
    """
    source = docs.select(
        F.col(id_col).alias("doc_id"),
        F.coalesce(text_col, F.lit("")).alias("text"),
        F.col(lang_col).alias("lang"),
        F.col(source_col).alias("source"),
    )
    bare = F.translate("text", " \t\n\x0b\x0c\r", "")
    lines = F.filter(F.split("text", "\n"), lambda x: F.translate(x, " \t\n\x0b\x0c\r", "") != "")
    matching = lambda pattern: (F.length("text") - F.length(F.regexp_replace("text", pattern, ""))).cast("long")
    counts = source.select(
        "doc_id",
        "lang",
        "source",
        word_list(F.col("text")).alias("words"),
        F.length(bare).cast("long").alias("word_chars"),
        matching(r"[#*$%&|<>]").alias("n_symbols"),
        lines.alias("lines"),
        F.length("text").cast("long").alias("n_chars"),
        *(matching(v).alias(k) for k, v in CHARACTERS.items()),
    ).select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
        "lang",
        "source",
        "n_chars",
        *CHARACTERS,
    )
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    counts = stored(counts.withColumn("base_failed", failed), "text-counts")
    near = F.coalesce("distance", F.lit(0.0)) <= FARTHEST + SCATTER / F.col("n_words")
    return counts.join(distances(source, counts), "doc_id", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "distance", "base_failed",
        (~F.col("base_failed") & near).alias("kept"),
    )
