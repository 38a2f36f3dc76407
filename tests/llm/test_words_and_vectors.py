"""Merge replay, spelling variants and vector codes against plain Python on small data made up for the tests."""

from __future__ import annotations

import base64
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from panelcast.llm import merge_replay, spelling_variants, vector_codes


def rank_file() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def library() -> tiktoken.Encoding:
    with open(rank_file(), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("test", pat_str=merge_replay.SPLIT, mergeable_ranks=ranks, special_tokens={})


def random_texts(count: int) -> list[str]:
    """Every character below U+0300 and some others, with many spaces and line breaks."""
    rng = random.Random(5)
    alphabet = [*map(chr, range(768)), *"     \n\n\t''sstrellvemd  ", "́", "中", "文", "😀", "½", "　", "\xa0"]
    return ["".join(rng.choice(rng.choice([alphabet, "ab '", "aa\n "])) for _ in range(rng.randint(0, 60))) for _ in range(count)]


def test_replayed_merges_equal_the_library():
    known, expected = merge_replay.ReplayedWords(rank_file(), merge_replay.SPLIT), library()
    texts = [*random_texts(5000), "", "a" * 5000, " " * 300, "ab" * 3000, "<|endoftext|> x"]
    ids, counts = known.encode(pa.array(texts))
    for text, found in zip(texts, np.split(ids, np.cumsum(counts)[:-1]), strict=True):
        assert found.tolist() == expected.encode_ordinary(text)


def test_long_stretches_are_not_kept_for_ever(monkeypatch):
    monkeypatch.setattr(merge_replay, "KEPT_BYTES", 10_000)
    known, expected = merge_replay.ReplayedWords(rank_file(), merge_replay.SPLIT), library()
    for i in range(8):
        text = f"{i}-" * 2000 + " end"  # invented
        assert known.encode(pa.array([text]))[0].tolist() == expected.encode(text)
        assert sum(map(len, known)) < 20_000


def test_replayed_documents_decode_to_their_bytes(spark):
    """Extra columns have names that are used inside."""
    texts = [None, "", *random_texts(50), "same", "same"]
    docs = spark.createDataFrame([(i % 50, t, "x", None) for i, t in enumerate(texts)], "doc_id long, text string, ids string, n_tokens int")
    encoded = merge_replay.encode(docs, rank_file())
    rows = merge_replay.decode(encoded, rank_file()).collect()
    assert Counter((r["doc_id"], bytes(r["decoded"])) for r in rows) == Counter((i % 50, (t or "").encode()) for i, t in enumerate(texts))
    assert merge_replay.encode(docs.limit(0), rank_file()).count() == 0


def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    long, short = sorted((a, b), key=len, reverse=True)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_neighbours_are_all_words_one_edit_apart(spark):
    rng = random.Random(2)
    words = {"".join(rng.choice("abcé") for _ in range(rng.randint(1, 7))) for _ in range(250)}
    words |= {"a" * n for n in range(3, 9)} | {"z" * n for n in (31, 32, 33, 34)} | {"x" * 300, "x" * 299, "x" * 150 + "y" + "x" * 149}
    expected = {(a, b) for a in words for b in words if abs(len(a) - len(b)) < 2 and a != b and one_apart(a, b)}
    table = spark.createDataFrame([(w,) for w in sorted(words)], "word string")
    assert Counter((r["word"], r["near"]) for r in spelling_variants.neighbours(table).collect()) == Counter(expected)


def test_forms_lead_to_the_most_frequent_spelling(spark):
    """"receive" is written wrongly in two steps; a tie goes to the first word in order."""
    counts = {"receive": 900, "recieve": 6, "receve": 100, "recevee": 12, "number": 50, "cumber": 50, "lumber": 5, "single": 7, "short": 99, "rarely": 4}
    table = spark.createDataFrame([*counts.items()], "word string, n long")
    found = {r["word"]: r for r in spelling_variants.group_variants(table).collect()}
    assert set(found) == set(counts) - {"short", "rarely"}
    assert (found["recevee"]["form"], found["recevee"]["root"], found["recevee"]["form_n"]) == ("receve", "receive", 100)
    assert (found["lumber"]["form"], found["lumber"]["n_near"]) == ("cumber", 2)
    assert (found["number"]["form"], found["number"]["root"], found["number"]["form_n"]) == (None, "number", None)
    assert (found["single"]["n_near"], found["single"]["root"]) == (0, "single")
    assert spelling_variants.group_variants(table.limit(0)).count() == 0


def test_words_are_counted_with_dropped_letters(spark):
    texts = [None, "", "Déjà-VU ÀB ab AB", *["some words are here again " * 3] * 300]
    expected: Counter[str] = Counter()
    for i, text in enumerate(texts):
        for run in spelling_variants.RUN.findall(text or ""):
            word = "".join(c.lower() if c.isascii() else c for c in run)
            h = zlib.crc32(f"{i}:{word}".encode())
            expected[word[: h % len(word)] + word[h % len(word) + 1 :] if h % 199 == 0 else word] += 1
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    assert {r["word"]: r["n"] for r in spelling_variants.word_counts(docs).collect()} == expected


def plain_codes(vectors: list[tuple[int, list[float]]], entries: int) -> tuple[dict[int, tuple[str, int]], list[np.ndarray]]:
    rows = sorted(vectors)
    whole = np.array([[int(np.floor(1024 * x)) for x in v] for _, v in rows]).reshape(len(rows), 4, -1)
    books = [whole[:entries, p].copy() for p in range(4)]
    nearest = lambda p: ((whole[:, p, None] - books[p][None]) ** 2).sum(axis=-1)
    for _ in range(4):
        for p in range(4):
            best = nearest(p).argmin(axis=1)
            for e in set(best):
                held = whole[best == e, p]
                books[p][e] = held.sum(axis=0) // len(held)
    codes = np.stack([nearest(p).argmin(axis=1) for p in range(4)], axis=1)
    errors = sum(nearest(p).min(axis=1) for p in range(4))
    return {i: ("".join(f"{c:02x}" for c in code), int(e)) for (i, _), code, e in zip(rows, codes, errors, strict=True)}, books


def test_codes_equal_plain_lloyd_rounds(spark):
    rng = np.random.default_rng(1)
    vectors = [(i, np.round(rng.normal(size=8) * 0.2, 3).tolist()) for i in range(400)] + [(i, [0.25] * 8) for i in range(400, 600)]
    odd = [(900, None, 1), (901, [0.1] * 7 + [None], 1), (902, [float("nan")] * 8, 1), (903, [float("inf")] * 8, None)]
    rows = [(i, v, i % 3 or None) for i, v in vectors] + odd
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(5)
    coded, books = vector_codes.compress(table, entries=30)
    expected, plain = plain_codes(vectors, 30)
    found = vector_codes.with_label_error(coded).collect()
    assert {r["vec_id"]: (r["code"], r["error"]) for r in found} == expected
    assert all((a == b).all() for a, b in zip(books, plain, strict=True))
    totals = Counter()
    for r in found:
        totals[r["label"]] += r["error"]
    assert all(r["label_error"] == totals[r["label"]] for r in found)
    assert vector_codes.compress(table.limit(0))[0].count() == 0
    with pytest.raises(ValueError, match="one length"):
        vector_codes.compress(table.unionByName(spark.createDataFrame([(7, [0.5], 1)], table.schema)))


def test_cover_tree_assigns_every_point_to_its_nearest_entry():
    rng = np.random.default_rng(0)
    tight = rng.integers(-300, 300, (20, 6))[rng.integers(0, 20, 500)] + rng.integers(-2, 3, (500, 6))
    for points in (rng.integers(0, 3, (400, 4)), tight, tight << 17, np.ones((9, 4), dtype=int)):
        tree, book = vector_codes.cover_tree(points), points[:40]
        start, end, best = vector_codes.assign(tree, book)
        expected = ((tree.points[:, None] - book[None]) ** 2).sum(axis=-1).argmin(axis=1)
        assert np.repeat(best, end - start).tolist() == expected.tolist()
