"""Byte pair encoding of whole texts by replaying a rank file's merges over many words at once.

A task gathers the distinct words of the documents at hand. An index holds, for each merge, the
places where its pair stands in any of these words. The merges are then applied in rank order,
each at all its places, and only the pairs beside a merged one change in the index. A text's
ids are the joined ids of its words.
"""

from __future__ import annotations

import base64
import functools
import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.byte_bpe import ENTRY_BYTES, LATIN_WORD, PUNCTUATION
from panelcast.llm.texts import documents, slices

#: The split pattern that the public byte-level rank files are used with.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Bytes that a worker's remembered stretches may take; when full, it starts anew.
KEPT_BYTES = 64 << 20
#: A space with white space after it, for Arrow; and where to cut texts that have one: before single spaces.
SPACE_RUN = r" [\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
BEFORE_SPACE = regex.compile(r"(?<=[^\s\x1c-\x1f\x85])(?= )")
#: Marks what begins a text; no valid text holds this character.
START = "\ud800"


def read_ranks(path: str) -> dict[bytes, int]:
    """Each line of the file has a token in base 64 and its rank."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


@functools.lru_cache(maxsize=1)
def token_bytes(path: str) -> list[bytes]:
    """The bytes of each id."""
    ranks = read_ranks(path)
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return tokens


class Ranks:
    """The merges of a rank file. A token's rank is also its id."""

    def __init__(self, path: str):
        ranks = self.ranks = read_ranks(path)
        #: Above every rank; also the id between two words, which no pair has.
        self.never = max(ranks.values()) + 1
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        self.of_bytes = np.array([[ranks.get(bytes([a, b]), self.never) for b in range(256)] for a in range(256)], dtype=np.int32)
        pairs = np.array(
            [
                (ranks[token[:i]], ranks[token[i:]], rank)
                for token, rank in ranks.items()
                for i in range(1, len(token))
                if token[:i] in ranks and token[i:] in ranks
            ],
            dtype=np.int32,
        ).reshape(-1, 3)
        self.by_first, self.by_second = self.partners(pairs[:, [0, 1, 2]]), self.partners(pairs[:, [1, 0, 2]])

    def partners(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[int]]:
        """The ids that stand beside each id, ascending, the ranks of the two together, and where each id's begin."""
        pairs = pairs[np.lexsort((pairs[:, 1], pairs[:, 0]))]
        starts = np.searchsorted(pairs[:, 0], np.arange(self.never + 1))
        return pairs[:, 1].copy(), pairs[:, 2].copy(), starts.tolist()

    def beside(self, table: tuple[np.ndarray, np.ndarray, list[int]], one: int, others: np.ndarray) -> np.ndarray:
        """The ranks of ``one`` together with each of ``others``."""
        partners, ranks, starts = table
        first, end = starts[one], starts[one + 1]
        if first == end:
            return np.full(len(others), self.never, dtype=np.int32)
        at = partners[first:end].searchsorted(others)
        at[at == end - first] = 0
        at += first
        return np.where(partners[at] == others, ranks[at], self.never)

    def replay(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in one array, and where each word's end.

        Again and again, a word's adjacent pair of the lowest rank becomes one, the first of several.
        """
        ends = np.cumsum([len(word) + 1 for word in words], dtype=np.int64)
        part = np.full(int(ends[-1]) + 1 if words else 1, self.never, dtype=np.int32)
        inside = np.ones(len(part), dtype=bool)
        inside[0] = inside[ends] = False
        text = np.frombuffer(b"".join(words), np.uint8)
        part[inside] = self.bytes[text]
        after, before = np.arange(1, len(part) + 1), np.arange(-1, len(part) - 1)
        # The rank of the pair that starts at each place, and the inverted index: rank to such places.
        pair = np.full(len(part), self.never, dtype=np.int32)
        within = np.flatnonzero(inside[:-1] & inside[1:])
        number = np.cumsum(inside)[within]
        pair[within] = self.of_bytes[text[number - 1], text[number]]
        places: dict[int, list[np.ndarray]] = {}
        waiting: list[int] = []

        def add(ranks: np.ndarray, at: np.ndarray) -> None:
            order = ranks.argsort(kind="stable")
            ranks, at = ranks[order], at[order]
            cuts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(ranks)]
            for a, b, rank in zip(cuts, cuts[1:], ranks[cuts[:-1]].tolist(), strict=False):
                if rank in places:
                    places[rank].append(at[a:b])
                elif rank != self.never:
                    places[rank] = [at[a:b]]
                    heapq.heappush(waiting, rank)

        if len(within):
            add(pair[within], within)
        early: list[np.ndarray] = []
        while waiting:
            rank = heapq.heappop(waiting)
            at = np.concatenate(places.pop(rank))
            at = at[pair[at] == rank]
            if len(at) > 1:
                at.sort()
                at = at[np.append(True, at[1:] != at[:-1])]
                chained = np.append(False, after[at[:-1]] == at[1:])
                if chained.any():  # in a run such as "aaaa", every second pair from its start
                    turn = np.arange(len(at))
                    at = at[(turn - np.maximum.accumulate(np.where(chained, 0, turn))) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            following = after[gone]
            part[at], after[at], before[following] = rank, following, at
            part[gone], pair[gone] = -1, self.never
            preceding = before[at]
            right = self.beside(self.by_first, rank, part[following])
            left = self.beside(self.by_second, rank, part[preceding])
            pair[at], pair[preceding] = right, left
            ranks, changed = np.concatenate([left, right]), np.concatenate([preceding, at])
            if ranks.min() < rank:
                early.append(changed[ranks < rank])
            add(ranks, changed)
        alive = inside & (part >= 0)
        ids, last = part[alive], np.cumsum(alive)[ends]
        if early:  # a lower rank appeared after a higher one had been replayed at all places
            these = np.unique(np.searchsorted(ends, np.concatenate(early)))
            parts = np.split(ids, last[:-1])
            for i in these.tolist():
                parts[i] = np.array(self.one_by_one(words[i]), dtype=np.int32)
            ids, last = np.concatenate(parts), np.cumsum([len(x) for x in parts])
        return ids, last

    def one_by_one(self, word: bytes) -> list[int]:
        """The ids of one word, each merge on its own."""
        parts, token = [word[i : i + 1] for i in range(len(word))], self.ranks.get
        while len(parts) > 1:
            rank, i = min((token(a + b, self.never), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
            if rank == self.never:
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return [self.ranks[part] for part in parts]


class ReplayedWords(dict):
    """Maps what follows a space to its ids (with that space), as little-endian 32-bit integers.

    What begins a text is kept with a mark before it, as it follows no space.
    """

    def __init__(self, path: str, pattern: str):
        super().__init__()
        self.ranks, self.split = Ranks(path), regex.compile(pattern)
        self.held = 0

    def learn(self, stretches: set[str]) -> None:
        """Add the ids of stretches; the distinct words in them are merged together."""
        letters, ended, cut = set(), [], {}
        for stretch in stretches:
            word = stretch.rstrip(PUNCTUATION)
            if not LATIN_WORD.fullmatch(word):
                cut[stretch] = self.split.findall(stretch[1:] if stretch[:1] == START else " " + stretch)
                continue
            letters.add(word)
            if word != stretch:  # what follows the letters is one more word
                ended.append((stretch, word, stretch[len(word) :]))
        whole = [*letters.difference(self)]
        pieces = [*{piece for found in cut.values() for piece in found}.union(tail for _, _, tail in ended)]
        ids, ends = self.ranks.replay([*((" " + word).encode() for word in whole), *map(str.encode, pieces)])
        ids, ends = ids.astype("<u4").tobytes(), [0, *(4 * ends).tolist()]
        known = [ids[a:b] for a, b in zip(ends, ends[1:], strict=False)]
        self.update(zip(whole, known, strict=False))
        found = dict(zip(pieces, known[len(whole) :], strict=True))
        self.update((stretch, self[word] + found[tail]) for stretch, word, tail in ended)
        self.update((stretch, b"".join(map(found.__getitem__, words))) for stretch, words in cut.items())

    def known(self, stretches: list[str]) -> list[bytes]:
        new = set(stretches).difference(self)
        if self.held > KEPT_BYTES:
            self.clear()
            self.held, new = 0, set(stretches)
        before = len(self)
        self.learn(new)
        self.held += ENTRY_BYTES * (len(self) - before) + sum(len(x) + len(self[x]) for x in new)
        return [*map(self.__getitem__, stretches)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts (without nulls) in one array, and how many each text has.

        Texts are cut at their spaces, which no word of the split pattern crosses unless white space follows;
        texts with such places are cut one by one. Only distinct stretches become Python objects.
        """
        uneven = pc.match_substring_regex(texts, SPACE_RUN).to_numpy(zero_copy_only=False)
        cut = pc.split_pattern(texts, " ")
        if uneven.any():
            rows = [BEFORE_SPACE.split(text) for text in texts.filter(pa.array(uneven)).to_pylist()]
            rows = pa.array([[row[0], *(x[1:] for x in row[1:])] for row in rows], pa.list_(pa.string()))
            place = np.where(uneven, len(texts) + np.cumsum(uneven) - 1, np.arange(len(texts)))
            cut = pa.concat_arrays([cut, rows]).take(pa.array(place))
        sizes = pc.list_value_length(cut).to_numpy(zero_copy_only=False).astype(np.int64)
        coded = cut.flatten().dictionary_encode()
        at = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        first = np.cumsum(sizes) - sizes  # every text has a stretch, if only an empty one
        names = coded.dictionary.to_pylist()
        begun = [START + names[i] for i in at[first].tolist()]
        at[first] = len(names) + np.arange(len(first))
        found = self.known(names + begun)
        ids = np.frombuffer(b"".join(found), "<u4")
        counts = np.fromiter(map(len, found), np.int64, len(found)) // 4
        starts, counts = (np.cumsum(counts) - counts)[at], counts[at]
        ends = np.cumsum(counts)
        out = ids[np.arange(counts.sum()) + np.repeat(starts - ends + counts, counts)]
        return out, np.add.reduceat(counts, first) if len(first) else counts


def as_binary(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """One binary value for each of ``sizes``, in elements of ``values``."""
    offsets = np.zeros(len(sizes) + 1, dtype=np.int32)
    np.cumsum(sizes * values.itemsize, out=offsets[1:])
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


@functools.lru_cache(maxsize=1)
def replayed_words(path: str, pattern: str) -> ReplayedWords:
    """Kept from task to task, as Spark's Python workers are."""
    return ReplayedWords(path, pattern)


def encode(docs: DataFrame, ranks: str, pattern: str = SPLIT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text with the rank file ``ranks``; each match of ``pattern`` is merged on its own.

    Returns ``doc_id``, ``n_tokens`` and ``ids`` (binary: little-endian 32-bit integers). A null or
    empty text has no ids. Special tokens are ordinary text. One row comes back for each row,
    repeated ids and texts included; an empty table gives no rows.
    """
    source = documents(docs, id_col, text_col)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = replayed_words(ranks, pattern)
        for batch in slices(batches, limit=8 << 20):
            ids, counts = known.encode(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts), as_binary(ids, counts)], ["doc_id", "n_tokens", "ids"]
            )

    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(run, f"doc_id {kind}, n_tokens bigint, ids binary")


def decode(encoded: DataFrame, ranks: str) -> DataFrame:
    """Replace the column ``ids`` of `encode` by ``decoded``: the ids' bytes, joined (binary)."""
    others = [c for c in encoded.columns if c != "ids"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = token_bytes(ranks)
        sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
        starts, letters = np.cumsum(sizes) - sizes, np.frombuffer(b"".join(tokens), np.uint8)
        for batch in slices(batches, "ids"):
            held = [x or b"" for x in batch.column("ids").to_pylist()]
            ids = np.frombuffer(b"".join(held), "<u4")
            ends = np.cumsum(np.append(0, sizes[ids]))
            places = np.arange(ends[-1]) + np.repeat(starts[ids] - ends[:-1], sizes[ids])
            last = np.cumsum([0, *(len(x) // 4 for x in held)])
            texts = as_binary(letters[places], np.diff(ends[last]))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in others), texts], [*others, "decoded"]
            )

    kinds = ", ".join(f"`{c}` {encoded.schema[c].dataType.simpleString()}" for c in others)
    return encoded.select(*others, F.col("ids")).mapInArrow(run, f"{kinds}, decoded binary")
