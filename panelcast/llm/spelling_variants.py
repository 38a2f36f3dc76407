"""Group the spellings of words that differ by one letter, by walking a trie level by level.

The trie is a table: a row for each node, with the letters that follow it. A state is a word, the
spelling that it is followed under, and the edits made so far. Each level joins the states with
the nodes of their depth; a state without an edit may make one there, and all states go one letter
deeper. What arrives at a word's end after one edit is its neighbour.

An edit lies in a word's second half or in its reversed one. So every word is entered twice, forwards
and backwards, and starts at half its length: few words share so long a beginning, and no node
near the root gathers them all.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.texts import documents, slices, stored

RUN = re.compile("[A-Za-zÀ-ÿ]+")
#: Stands among a node's letters if a word ends there.
END = "."
#: Words with more letters are not walked, as each letter would be a level.
WALKED = 32


def word_counts(docs: DataFrame, dropped: int | None = 199, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``word`` and ``n``: the runs of letters of all whole texts, with A-Z as a-z, and their occurrences.

    With ``dropped``, about one in so many runs of a document loses a letter, always the same one, which adds
    slips of the pen to clean text: those where the number divides the crc32 of ``<doc_id>:<run>``, and the
    letter at crc32 modulo length. A null text has no words.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            counts: Counter[str] = Counter()
            ids = batch.column("doc_id").to_pylist()
            for doc_id, text in zip(ids, batch.column("text").to_pylist(), strict=True):
                found = Counter(RUN.findall(text.encode().lower().decode()))  # bytes: only A-Z change
                if dropped:
                    start = zlib.crc32(f"{doc_id}:".encode())
                    for word in [*found]:
                        if (h := zlib.crc32(word.encode(), start)) % dropped == 0:
                            counts[word[: h % len(word)] + word[h % len(word) + 1 :]] += found.pop(word)
                counts.update(found)
            yield pa.RecordBatch.from_arrays([pa.array([*counts], pa.string()), pa.array([*counts.values()], pa.int64())], ["word", "n"])

    source = documents(docs, id_col, text_col)
    source = source.withColumn("doc_id", F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    return source.mapInArrow(run, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def node(spelling: Column, depth: Column, way: Column) -> Column:
    """The trie's node under the first ``depth`` letters: a hash, as long words would have long names."""
    return F.xxhash64(F.substring(spelling, F.lit(1), depth), way)


def neighbours(words: DataFrame) -> DataFrame:
    """``word`` and ``near`` for all words that differ by one inserted, deleted or replaced letter, both ways.

    ``words`` has distinct non-null values ``word``. An empty table has no neighbours.
    """
    pairs = walked(words.where(F.length("word") <= WALKED)).union(shortened(words))
    return pairs.union(pairs.select("near", "word")).distinct()


def shortened(words: DataFrame) -> DataFrame:
    """The neighbours of words that are too long to walk: a letter less gives another word, or the same
    rest as another word without its letter there."""
    words = words.where(F.length("word") >= WALKED)
    own = words.select(F.col("word").alias("near"), F.xxhash64("word").alias("rest"))
    less = lambda word: F.concat(F.substring(word, F.lit(1), F.col("at") - 1), F.substring(word, F.col("at") + 1, F.length(word)))
    cut = words.where(F.length("word") > WALKED).select("word", F.explode(F.sequence(F.lit(1), F.length("word"))).alias("at"))
    cut = cut.withColumn("rest", F.xxhash64(less("word")))
    deleted = cut.join(own, "rest").where(less("word") == F.col("near"))
    replaced = cut.join(cut.withColumnRenamed("word", "near"), ["at", "rest"])
    replaced = replaced.where((F.col("word") < F.col("near")) & (less("word") == less("near")))
    return deleted.select("word", "near").union(replaced.select("word", "near"))


def walked(words: DataFrame) -> DataFrame:
    """The neighbours of words of at most `WALKED` letters, each pair in one direction at least."""
    way = F.explode(F.array(F.lit(0), F.lit(1)))
    ways = words.select("word", way.alias("way"))
    ways = ways.select("way", F.when(F.col("way") == 0, F.col("word")).otherwise(F.reverse("word")).alias("spelling"))
    ways = ways.withColumn("half", F.floor(F.length("spelling") / 2).cast("int"))
    spelled = F.xxhash64("spelling")
    following = F.substring("spelling", F.col("depth") + 1, F.lit(1))
    trie = (
        ways.select("way", "spelling", F.explode(F.sequence("half", F.length("spelling"))).alias("depth"))
        .select("depth", node(F.col("spelling"), F.col("depth"), F.col("way")).alias("node"), following.alias("letter"), spelled.alias("leaf"))
        .groupBy("depth", "node")
        .agg(
            F.array_join(F.collect_set(F.when(F.col("letter") == "", END).otherwise(F.col("letter"))), "").alias("letters"),
            # The only word below a node, if there is one, ends the walk there.
            F.when(F.min("leaf") == F.max("leaf"), F.min("leaf")).alias("only"),
        )
    )
    trie = stored(trie.repartition("depth", "node").sortWithinPartitions("depth"), "spelling-trie")
    start = ways.select("way", "spelling", F.col("spelling").alias("path"), F.lit(False).alias("edited"), F.col("half").alias("depth"))
    start = start.withColumn("node", node(F.col("path"), F.col("depth"), F.col("way")))
    shared = trie.where("only is null").select("depth", "node")
    start = stored(start.join(shared, ["depth", "node"], "left_semi").select("way", "spelling", "path", "edited", "depth"), "spelling-starts")

    found: DataFrame | None = None
    waiting = sorted(r["depth"] for r in start.select("depth").distinct().collect())
    moving, depth = start.limit(0), -1
    while waiting or not moving.isEmpty():
        depth = waiting[0] if moving.isEmpty() else depth + 1
        if waiting[:1] == [depth]:
            waiting.pop(0)
            moving = moving.unionByName(start.where(F.col("depth") == depth))
        reached = stored(step(moving, trie.where(F.col("depth") == depth), depth), "spelling-level")
        ended = reached.where("ended").select("way", "spelling", "path")
        found = ended if found is None else found.unionByName(ended)
        moving = reached.where("not ended").drop("ended")
    if found is None:
        return words.select("word", F.col("word").alias("near")).limit(0)
    read = lambda c: F.when(F.col("way") == 0, F.col(c)).otherwise(F.reverse(c))
    return found.select(read("spelling").alias("word"), read("path").alias("near"))


def step(states: DataFrame, nodes: DataFrame, depth: int) -> DataFrame:
    """The states one letter deeper, and those that have ended at a word (``ended``).

    A letter is replaced by a greater one only, and none is inserted: the other word of the pair finds
    these. Of equal letters in a row, the last one is deleted.
    """
    path, here = F.col("path"), F.substring("path", depth + 1, 1)
    states = states.drop("depth").withColumn("node", node(path, F.lit(depth), F.col("way")))
    met = states.join(nodes.select("node", "letters", "only"), "node")
    state = lambda new, ended: F.struct(new.alias("path"), F.lit(True).alias("edited"), ended.alias("ended"))
    rest = F.substring(path, F.lit(depth + 2), F.length("path"))
    before = F.substring(path, 1, depth)
    deleted = F.concat(before, rest)
    next_letter = F.substring(deleted, depth + 1, 1)
    no = F.lit(False)
    none = F.array().cast("array<struct<path:string,edited:boolean,ended:boolean>>")
    greater = F.filter(F.split("letters", ""), lambda c: (c > here) & (c != END))
    edits = F.concat(
        F.array(F.struct(path.alias("path"), no.alias("edited"), no.alias("ended"))),
        F.transform(greater, lambda c: state(F.concat(before, c, rest), no)),
        F.when((next_letter != here) & (next_letter != "") & F.contains("letters", next_letter), F.array(state(deleted, no)))
        .when((next_letter == "") & F.contains("letters", F.lit(END)), F.array(state(deleted, F.lit(True))))
        .otherwise(none),
    )
    known = F.col("only").isNotNull()
    goes_on = (
        F.when(~F.col("edited"), F.when(~known & (here != ""), edits).otherwise(none))
        .when(known, F.when(F.col("only") == F.xxhash64("path"), F.array(state(path, F.lit(True)))).otherwise(none))
        .when(here == "", F.when(F.contains("letters", F.lit(END)), F.array(state(path, F.lit(True)))).otherwise(none))
        .otherwise(F.when(F.contains("letters", here), F.array(state(path, no))).otherwise(none))
    )
    return met.select("way", "spelling", F.explode(goes_on).alias("to")).select(
        "way", "spelling", "to.path", "to.edited", F.lit(depth + 1).alias("depth"), "to.ended"
    )


def group_variants(counts: DataFrame, least_letters: int = 6, least_n: int = 5, times: int = 5) -> DataFrame:
    """One row for each ``word`` of `word_counts` with enough letters and occurrences.

    ``form`` is its neighbour with the most occurrences ``form_n``, if they are at least ``times`` its own
    ``n`` (of equal ones, the first in code-point order), else null. ``root`` is where its forms lead to, the
    word itself if it has none. ``n_near`` counts its neighbours.
    """
    words = stored(counts.where((F.length("word") >= least_letters) & (F.col("n") >= least_n)), "spelling-words")
    near = neighbours(words.select("word")).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    chosen = -F.col("best.col1") >= times * F.col("n")
    formed = words.join(best, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(chosen, F.col("best.near")).alias("form"),
        F.when(chosen, -F.col("best.col1")).alias("form_n"),
    )
    formed = stored(formed, "spelling-forms")
    # Every form is several times as frequent as its word, so chains are short; each turn doubles the stride.
    roots = formed.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        roots = stored(roots, "spelling-roots")
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            break
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
