"""Byte pair encoding of whole texts with a word-end vocabulary, and its decoding.

A word is short, so its parts and the ranks of adjacent pairs lie in two plain lists: find
the smallest rank, delete that boundary, look up the two ranks beside it, and repeat. Words
repeat, so each worker keeps the ids of the words that it has met.
"""

from __future__ import annotations

import functools
import heapq
import json
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panelcast.llm.texts import documents, slices

#: The rank of a pair that never merges.
NEVER = 1 << 30
#: Words with more parts than this keep their pairs in a heap, as scanning would be quadratic.
SHORT = 100
#: Words whose ids a worker keeps; when full, it starts anew.
KEPT_WORDS = 500_000
#: What the shortcut below covers: visible characters and the white space that everyone agrees on.
PLAIN = re.compile(r"[\x20-\x7e\t\n\x0b\x0c\r]*")
#: The vocabulary's split pattern for such text in lower case.
ASCII_SPLIT = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\sa-z0-9]+")


class WordEncoder(dict):
    """Maps a stretch of text without spaces to its ids, as little-endian 32-bit integers."""

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        vocab = model["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.ranks = {(vocab[a], vocab[b]): rank for rank, (a, b) in enumerate(merges)}
        self.merged = [vocab[a + b] for a, b in merges]
        self.inner = vocab
        end = model["end_of_word_suffix"]
        self.last = {k.removesuffix(end): v for k, v in vocab.items() if k.endswith(end)}
        special = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.special = special
        self.special_split = re.compile("(" + "|".join(map(re.escape, special)) + ")")

    def __missing__(self, stretch: str) -> bytes:
        if len(self) >= KEPT_WORDS:
            self.clear()
        ids: list[int] = []
        for piece in self.special_split.split(stretch) if "<" in stretch else (stretch,):
            if piece in self.special:
                ids.append(self.special[piece])
            elif piece:
                for word in self.words(piece):
                    ids += self.merge([*map(self.inner.__getitem__, word[:-1]), self.last[word[-1]]])
        found = self[stretch] = np.array(ids, dtype="<u4").tobytes()
        return found

    def words(self, text: str) -> list[str]:
        """Normalised words, one character for each byte."""
        if PLAIN.fullmatch(text):
            return ASCII_SPLIT.findall(text.lower())
        normal = self.tokenizer.normalizer.normalize_str(text)
        return [word for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)]

    def merge(self, parts: list[int]) -> list[int]:
        if len(parts) > SHORT:
            return self.merge_long(parts)
        rank_of, merged = self.ranks.get, self.merged
        ranks = [rank_of(pair, NEVER) for pair in zip(parts, parts[1:], strict=False)]
        while ranks and (best := min(ranks)) != NEVER:
            i = ranks.index(best)
            parts[i] = merged[best]
            del parts[i + 1], ranks[i]
            if i:
                ranks[i - 1] = rank_of((parts[i - 1], parts[i]), NEVER)
            if i < len(ranks):
                ranks[i] = rank_of((parts[i], parts[i + 1]), NEVER)
        return parts

    def merge_long(self, parts: list[int]) -> list[int]:
        """The same merges for a word of any length, in time n log n."""
        size = len(parts)
        after, before = [*range(1, size), -1], [-1, *range(size - 1)]
        heap = [(r, i) for i in range(size - 1) if (r := self.ranks.get((parts[i], parts[i + 1]))) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            j = after[i]
            if parts[i] < 0 or j < 0 or self.ranks.get((parts[i], parts[j])) != rank:
                continue
            parts[i], parts[j], after[i] = self.merged[rank], -1, after[j]
            if after[i] >= 0:
                before[after[i]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 <= right and (r := self.ranks.get((parts[left], parts[right]))) is not None:
                    heapq.heappush(heap, (r, left))
        return [part for part in parts if part >= 0]


@functools.lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """Kept from task to task, as Spark's Python workers are."""
    return WordEncoder(path)


def encode(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text with the vocabulary file ``tokenizer``.

    Returns ``doc_id``, ``n_tokens`` and ``ids`` (binary: little-endian 32-bit integers).
    A null or empty text, or one of white space only, has no ids. One row comes back for each
    row, repeated ids and texts included.
    """
    source = documents(docs, id_col, text_col)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = word_encoder(tokenizer)
        for batch in slices(batches):
            ids = [
                b"".join(map(known.__getitem__, text.split(" ")))
                for text in batch.column("text").to_pylist()
            ]
            counts = pa.array([len(x) // 4 for x in ids], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), counts, pa.array(ids, pa.binary())], ["doc_id", "n_tokens", "ids"]
            )

    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(run, f"doc_id {kind}, n_tokens bigint, ids binary")


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Replace the column ``ids`` of `encode` by ``decoded``: the ids' tokens, joined by spaces."""
    others = [c for c in encoded.columns if c != "ids"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source = Tokenizer.from_file(tokenizer)
        tokens = np.array([source.id_to_token(i) for i in range(source.get_vocab_size())], dtype=object)
        for batch in slices(batches, "ids"):
            texts = [" ".join(tokens[np.frombuffer(x or b"", "<u4")]) for x in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in others), pa.array(texts, pa.string())], [*others, "decoded"]
            )

    kinds = ", ".join(f"`{c}` {encoded.schema[c].dataType.simpleString()}" for c in others)
    return encoded.select(*others, F.col("ids")).mapInArrow(run, f"{kinds}, decoded string")
