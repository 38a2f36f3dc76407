"""Find credentials in texts: by fixed patterns, and by automata learned from those examples.

For each kind, the examples form a prefix tree. States whose next characters and endings agree
within a Hoeffding bound are merged, which leaves a small probabilistic automaton of the
format. A candidate is a credential if some automaton finds it as likely as its own examples.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.texts import documents, slices

#: Kind, pattern, the group whose length counts, and its least length.
PATTERNS = (
    (
        "assign",
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            re.IGNORECASE | re.ASCII,
        ),
        2,
        12,
    ),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]{16,}"), 0, 16),
)
#: What a learned format may apply to: unbroken strings with a digit.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
DIGIT = re.compile(r"[0-9]")
#: Examples of each kind that an automaton is learned from, chosen by hash.
EXAMPLES = 300
#: The share of its own examples that a format may find too unlikely.
UNLIKELY = 0.02


def pattern_spans(text: str) -> list[tuple[str, int, int, str]]:
    """Kind, start, end and secret string of each match."""
    return [
        (kind, m.start(), m.end(), m.group(group))
        for kind, pattern, group, least in PATTERNS
        for m in pattern.finditer(text)
        if len(m.group(group)) >= least
    ]


class Automaton:
    """States with counts of visits, endings and next characters; state 0 is the start."""

    def __init__(self, examples: Iterable[str], doubt: float = 0.05):
        self.visits, self.ends, self.next = [0], [0], [{}]
        for word in examples:
            state = 0
            self.visits[0] += 1
            for c in word:
                if c not in self.next[state]:
                    self.next[state][c] = len(self.visits)
                    self.visits.append(0)
                    self.ends.append(0)
                    self.next.append({})
                state = self.next[state][c]
                self.visits[state] += 1
            self.ends[state] += 1
        self.passes = [{c: self.visits[to] for c, to in arcs.items()} for arcs in self.next]
        self.bound = math.sqrt(0.5 * math.log(2 / doubt))
        self.merge()
        self.symbols = len({c for arcs in self.next for c in arcs}) + 1
        self.least = -math.inf

    def merge(self) -> None:
        """Go through the states from the start on; each joins an earlier one that agrees, or stays."""
        settled, waiting = [0], [(0, c) for c in sorted(self.next[0])]
        while waiting:
            source, c = waiting.pop(0)
            state = self.next[source][c]
            if state in settled:
                continue
            same = next((s for s in settled if self.agree(s, state)), None)
            if same is None:
                settled.append(state)
                waiting += [(state, c) for c in sorted(self.next[state])]
            else:
                self.next[source][c] = same
                before = {s: set(self.next[s]) for s in settled}
                self.fold(same, state)
                waiting += [(s, c) for s in settled for c in sorted(set(self.next[s]) - before[s])]

    def differ(self, a: int, n: int, b: int, m: int) -> bool:
        return abs(a / n - b / m) > self.bound * (1 / math.sqrt(n) + 1 / math.sqrt(m))

    def agree(self, a: int, b: int) -> bool:
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = self.visits[a], self.visits[b]
            if self.differ(self.ends[a], n, self.ends[b], m):
                return False
            for c in self.passes[a].keys() | self.passes[b].keys():
                if self.differ(self.passes[a].get(c, 0), n, self.passes[b].get(c, 0), m):
                    return False
                if c in self.next[a] and c in self.next[b]:
                    pairs.append((self.next[a][c], self.next[b][c]))
        return True

    def fold(self, into: int, state: int) -> None:
        """Add the counts of ``state``, which is the root of a tree, to ``into``."""
        pairs = [(into, state)]
        while pairs:
            into, state = pairs.pop()
            self.visits[into] += self.visits[state]
            self.ends[into] += self.ends[state]
            for c, to in self.next[state].items():
                self.passes[into][c] = self.passes[into].get(c, 0) + self.passes[state][c]
                if c in self.next[into]:
                    pairs.append((self.next[into][c], to))
                else:
                    self.next[into][c] = to

    def likelihood(self, word: str) -> float:
        """The mean log probability of the characters, with a little left for unseen ones."""
        state, total = 0, 0.0
        for c in word:
            n = self.passes[state].get(c, 0)
            total += math.log((n + 0.01) / (self.visits[state] + 0.01 * self.symbols))
            if not n:
                return -math.inf
            state = self.next[state][c]
        return total / max(1, len(word))


def learn(labelled: DataFrame, examples: int = EXAMPLES) -> dict[str, Automaton]:
    """An automaton for each ``kind`` of the labelled credentials ``value``.

    Each is learned from at most ``examples`` distinct values, those with the smallest hashes, so
    that the driver holds a bounded number. Nulls are left out, and no rows give no automata.
    """
    order = Window.partitionBy("kind").orderBy(F.xxhash64("value"), "value")
    chosen = labelled.dropna().select("kind", "value").distinct()
    chosen = chosen.withColumn("n", F.row_number().over(order)).where(F.col("n") <= examples)
    values: dict[str, list[str]] = {}
    for row in chosen.orderBy("kind", "n").collect():
        values.setdefault(row["kind"], []).append(row["value"])
    formats = {kind: Automaton(words) for kind, words in values.items()}
    for kind, words in values.items():
        scores = sorted(map(formats[kind].likelihood, words))
        formats[kind].least = scores[int(UNLIKELY * len(scores))]
    return formats


def labelled_by_pattern(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The secret strings, ``kind`` and ``value``, that the fixed patterns find in the texts."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = {(s[0], s[3]) for text in batch.column("text").to_pylist() for s in pattern_spans(text)}
            kinds, values = zip(*sorted(found), strict=True) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(kinds, pa.string()), pa.array(values, pa.string())], ["kind", "value"])

    return documents(docs, id_col, text_col).select("text").mapInArrow(run, "kind string, value string")


def all_spans(text: str, formats: dict[str, Automaton]) -> list[tuple[str, int, int]]:
    """Pattern spans, then ``format`` spans that overlap none of them, by start and then in that order."""
    spans = [s[:3] for s in pattern_spans(text)]
    taken = sorted(s[1:] for s in spans)
    for m in CANDIDATE.finditer(text):
        word = m.group()
        if DIGIT.search(word) and not any(a < m.end() and m.start() < b for a, b in taken):
            if any(f.likelihood(word) >= f.least for f in formats.values()):
                spans.append(("format", m.start(), m.end()))
    order = [*(p[0] for p in PATTERNS), "format"]
    return sorted(spans, key=lambda s: (s[1], order.index(s[0])))


def find(docs: DataFrame, formats: dict[str, Automaton], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end; in characters, end exclusive) of each whole text.

    A null or empty text has no spans. One row comes back for each row.
    """
    source = documents(docs, id_col, text_col)
    kind = source.schema["doc_id"].dataType.simpleString()
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            spans = [
                [dict(zip(("kind", "start", "end"), s, strict=True)) for s in all_spans(text, formats)]
                for text in batch.column("text").to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, pa.list_(span))], ["doc_id", "spans"])

    return source.mapInArrow(run, f"doc_id {kind}, spans array<struct<kind:string,start:bigint,end:bigint>>")


def masked(text: Column | str, formats: dict[str, Automaton], mask: str = "[secret]") -> Column:
    """The text with each span of `find` replaced by ``mask``; spans that overlap become one."""

    def hide(text: str) -> str:
        parts, done = [], 0
        for _, start, end in all_spans(text, formats):
            if start >= done:
                parts += [text[done:start], mask]
            done = max(done, end)
        return "".join([*parts, text[done:]])

    def run(texts: pd.Series) -> pd.Series:
        return texts.map(hide, na_action="ignore")

    return F.pandas_udf(run, "string")(text)
