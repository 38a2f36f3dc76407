"""Score the quality of documents with two classifiers that teach each other.

One sees only the text, the other only what is known about the page: its source, language and
length. In each round, each gives the documents without a label that it is surest of to the
other as examples. At last both are calibrated on the labelled documents and combined.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.text_rules import word_list
from panelcast.llm.texts import stored

#: Sources and languages fall into so many classes by hash.
SOURCES, LANGUAGES = 24, 8


class View(NamedTuple):
    """A logistic model of standardised features, and how its score becomes a calibrated one."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray  # the last is the intercept

    def score(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.mean) / self.scale @ self.weights[:-1] + self.weights[-1]

    def column(self, features: Column) -> Column:
        own = self.weights[:-1] / self.scale
        parts = [features[i] * float(w) for i, w in enumerate(own)]
        return sum(parts, F.lit(float(self.weights[-1] - self.mean @ own)))


class Quality(NamedTuple):
    text: View
    page: View
    combined: np.ndarray  # of the text's score, the page's score, and the intercept


def features(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` with the arrays ``text_view`` and ``page_view``; a null counts as empty."""
    text = F.coalesce(text_col, F.lit(""))
    size = F.greatest(F.length("text"), F.lit(1))
    share = lambda pattern: (F.length("text") - F.length(F.regexp_replace("text", pattern, ""))) / size
    words, classes = F.size("words"), lambda c, n: [(F.pmod(F.xxhash64(c), F.lit(n)) == i).cast("double") for i in range(n)]
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), "source", "lang", "n_chars")
    rows = rows.withColumn("words", word_list(F.col("text")))
    text_view = F.array(
        share(r"\p{Lu}"),
        share(r"[#*$%&|<>]"),
        share(r"[.,]"),
        share(r"[!?]"),
        share(r"\p{N}"),
        F.size(F.array_distinct("words")) / F.greatest(words, F.lit(1)),
        F.size(F.array_distinct("words")) / F.sqrt(F.greatest(words, F.lit(1))),
        F.log1p(words),
        F.log1p(size / F.greatest(words, F.lit(1))),
    )
    page_view = F.array(
        F.log1p(F.coalesce("n_chars", F.lit(0))), *classes("source", SOURCES), *classes("lang", LANGUAGES)
    )
    return rows.select("doc_id", text_view.alias("text_view"), page_view.alias("page_view"))


def logistic(rows: np.ndarray, labels: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights and intercept by Newton's method."""
    x = np.column_stack([rows, np.ones(len(rows))])
    weights, penalty = np.zeros(x.shape[1]), np.full(x.shape[1], ridge)
    penalty[-1] = 1e-3
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (labels - p) - penalty * weights
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), slope)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def view(rows: np.ndarray, labels: np.ndarray) -> View:
    mean, scale = rows.mean(axis=0), rows.std(axis=0)
    scale[scale == 0] = 1
    return View(mean, scale, logistic((rows - mean) / scale, labels))


def new_lessons(chance: np.ndarray, known: dict[int, float], share: float) -> dict[int, float]:
    """The documents that a teacher is surest of, with their labels, without those that the pupil has.

    ``chance`` is each document's chance of being good by the teacher; ``share`` of the lessons are good ones.
    """
    found, new = {}, np.ones(len(chance), dtype=bool)
    new[[*known]] = False
    for label, sure, part in ((1.0, chance, share), (0.0, 1 - chance, 1 - share)):
        few = max(1, int(len(chance) / 20 * part))
        surest = np.argsort(-np.where(new, sure, 0), kind="stable")[:few]
        found |= {int(i): label for i in surest if new[i] and sure[i] > 0.95}
    return found


def fit(
    featured: DataFrame, labels: DataFrame, rounds: int = 5, labelled_used: int = 20_000, unlabelled_used: int = 20_000
) -> Quality:
    """Co-train on ``features`` and on ``labels`` (``doc_id``, ``quality`` 0 or 1; nulls are left out).

    The driver holds at most about ``labelled_used`` labelled documents and ``unlabelled_used`` others,
    chosen by a hash of the id. Without labels every document scores a half.
    """
    marked = featured.join(labels.select("doc_id", "quality"), "doc_id", "left")

    def sample(part: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows = part.orderBy(F.xxhash64("doc_id")).limit(most).collect()
        wide = lambda name, n: np.array([r[name] for r in rows], dtype=float).reshape(len(rows), n)
        return wide("text_view", 9), wide("page_view", 1 + SOURCES + LANGUAGES), np.array([r["quality"] for r in rows])

    text, page, known = sample(marked.where("quality is not null"), labelled_used)
    more_text, more_page, _ = sample(marked.where("quality is null"), unlabelled_used)
    if not len(known):
        none = lambda n: View(np.zeros(n), np.ones(n), np.zeros(n + 1))
        return Quality(none(9), none(1 + SOURCES + LANGUAGES), np.zeros(3))
    # A part of the labels is kept for calibration, so that no view is judged on what it has learned.
    held = np.arange(len(known)) % 4 == 3 if len(known) >= 40 else np.zeros(len(known), dtype=bool)
    own, taught = known[~held].astype(float), {"text": {}, "page": {}}
    rows, more = {"text": text, "page": page}, {"text": more_text, "page": more_page}
    views: dict[str, View] = {}
    for turn in range(rounds + 1):
        for name, lessons in taught.items():
            at = np.array([*lessons], dtype=int)
            views[name] = view(
                np.concatenate([rows[name][~held], more[name][at]]), np.concatenate([own, [*lessons.values()]])
            )
        if turn == rounds or not len(more_text):
            break
        for teacher, pupil in (("text", "page"), ("page", "text")):
            chance = 1 / (1 + np.exp(-np.clip(views[teacher].score(more[teacher]), -30, 30)))
            # As many of each kind as its share of the labels asks for.
            taught[pupil] |= new_lessons(chance, taught[pupil], (own == 1).mean())
    judged = held if held.any() else ~held
    scores = np.column_stack([views["text"].score(text[judged]), views["page"].score(page[judged])])
    return Quality(views["text"], views["page"], logistic(scores, known[judged].astype(float)))


def score(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = 0.5) -> DataFrame:
    """``doc_id``, ``quality`` (0 to 1) and ``kept`` (at least ``least``) for each document.

    ``docs`` also has ``source``, ``lang`` and ``n_chars``. Nulls in any column count as a value of
    their own, an empty table gives no rows, and one row comes back for each row.
    """
    featured = stored(features(docs, id_col, text_col), "quality-features")
    model = fit(featured, labels)
    text, page, intercept = map(float, model.combined)
    total = model.text.column(F.col("text_view")) * text + model.page.column(F.col("page_view")) * page + intercept
    quality = 1 / (1 + F.exp(-total))
    return featured.select("doc_id", quality.alias("quality"), (quality >= least).alias("kept"))
