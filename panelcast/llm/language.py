"""Tell the language of texts: by known words first, by shorter and shorter letter groups else.

Each known word has a log frequency in each language. An unseen word takes the mean of those
of its longest letter groups that are known, from four letters down to one.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.texts import documents, slices

WORD = re.compile(r"[^\W\d_]+")
LONGEST_GROUP = 4
#: Unseen words whose scores a worker keeps.
KEPT_WORDS = 300_000


class Model(NamedTuple):
    languages: list[str]
    words: dict[str, int]  # word or letter group to its row of scores
    groups: dict[str, int]
    scores: np.ndarray


def groups_of(word: str, size: int) -> list[str]:
    edged = f"<{word}>" if size > 1 else word
    return [edged[i : i + size] for i in range(len(edged) - size + 1)]


def fit(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    documents_used: int = 20_000,
    words_used: int = 20_000,
) -> Model:
    """Learn from documents with a language: from about ``documents_used`` of each language, chosen by a
    hash of the id, and from its ``words_used`` most frequent words. A language with fewer documents is
    used whole, however many the others have. Without any, the model is empty.
    """
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.xxhash64(id_col).alias("hash")
    )
    drawn = F.ceil(F.least(F.lit(1.0), documents_used / F.count("*")) * (1 << 20))
    rates = labelled.groupBy("lang").agg(drawn.alias("drawn"))
    chosen = labelled.join(F.broadcast(rates), "lang").where(F.pmod("hash", F.lit(1 << 20)) < F.col("drawn"))
    words = chosen.select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word"))
    counts = words.where("word <> ''").groupBy("lang", "word").agg(F.count("*").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    rows = counts.withColumn("rank", rank).where(F.col("rank") <= words_used).orderBy("lang", "rank").collect()

    languages = sorted({r["lang"] for r in rows})
    number = {lang: i for i, lang in enumerate(languages)}
    tables: list[defaultdict[str, Counter]] = [defaultdict(Counter) for _ in range(LONGEST_GROUP + 1)]
    for r in rows:
        tables[0][r["word"]][number[r["lang"]]] += r["n"]
        for size in range(1, LONGEST_GROUP + 1):
            for group in groups_of(r["word"], size):
                tables[size][group][number[r["lang"]]] += r["n"]
    known: list[dict[str, int]] = [{}, {}]
    scores = []
    for size, table in enumerate(tables):
        held = np.array([[c[i] for i in range(len(languages))] for c in table.values()], dtype=float)
        if len(held):
            logs = np.log((held + 0.5) / (held.sum(axis=0) + 0.5 * len(held)))
            known[size > 0].update({k: len(scores) + i for i, k in enumerate(table)})
            # Only differences between the languages count.
            scores.extend(logs - logs.max(axis=1, keepdims=True))
    return Model(languages, *known, np.array(scores).reshape(len(scores), len(languages)))


class Scores(dict):
    """Maps a word to its row in ``table``, and adds rows for words that the model lacks."""

    def __init__(self, model: Model):
        super().__init__(model.words)
        self.model, self.used = model, len(model.scores)
        self.table = np.concatenate([model.scores, np.zeros((KEPT_WORDS, len(model.languages)))])

    def __missing__(self, word: str) -> int:
        row = self.used
        self.used += 1
        self[word] = row
        for size in range(LONGEST_GROUP, 0, -1):
            rows = [self.model.groups[g] for g in groups_of(word, size) if g in self.model.groups]
            if rows:
                self.table[row] = self.model.scores[rows].mean(axis=0)
                return row
        self.table[row] = 0
        return row

    def make_room(self, words: int) -> None:
        if self.used + words > len(self.table):
            self.clear()
            self.update(self.model.words)
            self.used = len(self.model.scores)
            if self.used + words > len(self.table):
                self.table = np.concatenate([self.table, np.zeros((words, self.table.shape[1]))])


def identify(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``language`` and ``score`` (0 to 1: the share of evidence for it) of each whole text.

    The language is ``und`` with score 0 if the text is null or has no letter, or the model is
    empty. Equal scores go to the first language by name. One row comes back for each row.
    """
    source = documents(docs, id_col, text_col)
    kind = source.schema["doc_id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Scores(shared.value)
        names = known.model.languages
        for batch in slices(batches):
            languages, scores = [], []
            for text in batch.column("text").to_pylist():
                # The pattern also takes numerals such as "½", which are no letters.
                words = [w for w in WORD.findall(text.lower()) if w.isalpha() or any(map(str.isalpha, w))]
                if not words or not names:
                    languages.append("und")
                    scores.append(0.0)
                    continue
                known.make_room(len(words))
                rows = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
                mean = known.table[rows].mean(axis=0)
                chance = np.exp(mean - mean.max())
                best = int(chance.argmax())
                languages.append(names[best])
                scores.append(float(chance[best] / chance.sum()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
                ["doc_id", "language", "score"],
            )

    return source.mapInArrow(run, f"doc_id {kind}, language string, score double")
