"""Token ids in files compressed by a grammar that can be read from any document on.

Documents are written in ascending id order. Within each block of ids, pairs that occur
often become a new symbol, again and again (Re-Pair), never across two documents. A file
row holds a block: its documents, the rules, the length that each rule expands to, and the
symbols left.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.byte_bpe import kept_encoder
from panelcast.llm.texts import documents, slices, with_global_start

#: Ids in a block, if a document does not hold more.
BLOCK_IDS = 1_000_000
#: The occurrences in a block that make a pair a rule.
FREQUENT = 12


def replace_pairs(ids: np.ndarray, ends: np.ndarray, frequent: int = FREQUENT):
    """Compress ``ids`` of documents that end at ``ends`` (exclusive), until no pair is frequent.

    Returns the symbols, each document's end among them, the rules (one row: left, right)
    and the first rule's number. Rule r stands for symbol ``first + r``.
    """
    n, symbols = len(ids), ids.astype(np.int64)
    first = new = int(symbols.max(initial=0)) + 1
    rules: list[np.ndarray] = []
    closing = np.zeros(n, dtype=bool)  # the last symbol of a document starts no pair
    closing[ends[ends > 0] - 1] = True
    # Symbols stay in their places and name their neighbours, so that a turn only costs what it changes.
    after, before, stays = np.arange(1, n + 1), np.arange(-1, n - 1), np.ones(n, dtype=bool)
    at, salt = np.flatnonzero(~closing), 0x9E3779B97F4A7C1
    while len(at):
        pairs = symbols[at] * new + symbols[after[at]]
        # Pairs are counted by a hash; of pairs with one hash, the last one may become a rule.
        bits = min(18, max(10, len(at).bit_length()))
        slots = (pairs * salt >> 40) & ((1 << bits) - 1)
        salt += 0x2545F4914F6CDD2
        often = np.bincount(slots, minlength=1 << bits)[slots] >= frequent
        at, pairs, slots = at[often], pairs[often], slots[often]
        if not len(at):
            break
        named = np.zeros(1 << bits, dtype=np.int64)
        named[slots] = pairs
        found = named[slots] == pairs
        # Overlapping pairs stand in a row; from its start, every second one is replaced.
        place = np.arange(len(at))
        follows = np.zeros(len(at), dtype=bool)
        follows[1:] = found[1:] & found[:-1] & (after[at[:-1]] == at[1:])
        chosen = found & ((place - np.maximum.accumulate(np.where(follows, 0, place))) % 2 == 0)
        left, slot = at[chosen], slots[chosen]
        number = np.zeros(1 << bits, dtype=np.int64)
        number[slot] = 1
        used = named[number > 0]
        rules.append(np.stack([used // new, used % new], axis=1))
        right = after[left]
        symbols[left] = new + (np.cumsum(number) - 1)[slot]
        closing[left], stays[right] = closing[right], False
        after[left] = after[right]
        inner = after[left] < n
        before[after[left][inner]] = left[inner]
        new += len(used)
        # Only pairs with a new symbol, and frequent ones that are left, can be frequent next time.
        again = np.zeros(n, dtype=bool)
        again[at] = again[left] = True
        again[before[left][before[left] >= 0]] = True
        at = np.flatnonzero(again & stays & ~closing)
    kept = np.concatenate([[0], np.cumsum(stays)])
    return symbols[stays], kept[ends], np.concatenate(rules) if rules else np.zeros((0, 2), np.int64), first


def rule_lengths(rules: np.ndarray, first: int) -> np.ndarray:
    """The number of ids that each rule expands to; a rule only names earlier rules."""
    lengths = np.zeros(len(rules), dtype=np.int64)
    part = lambda x, known: np.where(x < first, 1, known[np.maximum(x - first, 0)])
    while len(rules) and not lengths.all():
        left, right = part(rules[:, 0], lengths), part(rules[:, 1], lengths)
        lengths = np.where((left > 0) & (right > 0), left + right, 0)
    return lengths


def expand(symbols: np.ndarray, rules: np.ndarray, lengths: np.ndarray, first: int) -> np.ndarray:
    """The ids that ``symbols`` stand for; the rules' ``lengths`` tell each part's place at once."""
    sizes = symbol_sizes(symbols, lengths, first)
    places = np.cumsum(sizes) - sizes
    out = np.empty(int(sizes.sum()), dtype="<u4")
    while len(symbols):
        is_rule = symbols >= first
        out[places[~is_rule]] = symbols[~is_rule]
        places = places[is_rule]
        left, right = rules[symbols[is_rule] - first].T
        symbols = np.concatenate([left, right])
        places = np.concatenate([places, places + symbol_sizes(left, lengths, first)])
    return out


def symbol_sizes(symbols: np.ndarray, lengths: np.ndarray, first: int) -> np.ndarray:
    """How many ids each symbol stands for."""
    sizes, is_rule = np.ones(len(symbols), dtype=np.int64), symbols >= first
    sizes[is_rule] = lengths[symbols[is_rule] - first]
    return sizes


def write(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Encode every whole text, append ``end_id`` and write the ids below ``path``.

    A null or empty text is the end id alone. Rows with a repeated id are all kept, in any order.
    """
    source = documents(docs, id_col, text_col)
    end = np.array([end_id], dtype="<u4").tobytes()
    kind = source.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, task, before = kept_encoder(tokenizer), TaskContext.get().partitionId(), 0

        def block() -> pa.RecordBatch:
            ends = np.cumsum([len(x) // 4 for x in ids])
            symbols, symbol_ends, rules, first = replace_pairs(np.frombuffer(b"".join(ids), "<u4"), ends)
            row = {
                "part": pa.array([task], pa.int32()),
                "start": pa.array([before], pa.int64()),
                "n_ids": pa.array([int(ends[-1])], pa.int64()),
                "doc_ids": pa.ListArray.from_arrays([0, len(ids)], pa.chunked_array(names).combine_chunks()),
                "symbol_ends": pa.array([symbol_ends], pa.list_(pa.int64())),
                "first_rule": pa.array([first], pa.int32()),
                "rules": pa.array([rules.astype("<i4").tobytes()], pa.binary()),
                "rule_lengths": pa.array([rule_lengths(rules, first).astype("<i4").tobytes()], pa.binary()),
                "symbols": pa.array([symbols.astype("<i4").tobytes()], pa.binary()),
            }
            return pa.RecordBatch.from_arrays([*row.values()], [*row])

        ids: list[bytes] = []
        names: list[pa.Array] = []
        held = 0
        for batch in slices(batches, limit=1 << 20):
            new = [known.encode(text) + end for text in batch.column("text").to_pylist()]
            ids += new
            names.append(batch.column("doc_id"))
            held += sum(map(len, new)) // 4
            if held >= BLOCK_IDS:
                yield block()
                before += held
                ids, names, held = [], [], 0
        if ids:
            yield block()

    source.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(
        run,
        f"part int, start bigint, n_ids bigint, doc_ids array<{kind}>, symbol_ends array<bigint>, "
        "first_rule int, rules binary, rule_lengths binary, symbols binary",
    ).write.option("compression", "zstd").parquet(path)


def read(spark: SparkSession, path: str, doc_ids: Sequence | None = None) -> DataFrame:
    """The documents of an archive: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids`` (binary: little-endian 32-bit integers).

    With ``doc_ids``, only those documents: no other symbol is expanded, and blocks without them are left out.
    """
    blocks = with_global_start(spark.read.parquet(path), "part", "start", "n_ids")
    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    if doc_ids is not None:
        blocks = blocks.where(F.arrays_overlap("doc_ids", F.array(*map(F.lit, doc_ids)).cast(f"array<{kind}>")))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield documents_of(batch.slice(i, 1), doc_ids)

    columns = ["start", "doc_ids", "symbol_ends", "first_rule", "rules", "rule_lengths", "symbols"]
    return blocks.select(*columns).mapInArrow(run, f"doc_id {kind}, start bigint, n_tokens bigint, ids binary")


def documents_of(block: pa.RecordBatch, doc_ids: Sequence | None = None) -> pa.RecordBatch:
    """All documents of one block, or those among ``doc_ids``."""
    integers = lambda name: np.frombuffer(block.column(name)[0].as_py(), "<i4")
    symbols, rules, lengths = integers("symbols"), integers("rules").reshape(-1, 2), integers("rule_lengths")
    first, names = block.column("first_rule")[0].as_py(), block.column("doc_ids")[0].values
    symbol_ends = block.column("symbol_ends")[0].values.to_numpy()
    # The lengths of all symbols give each document's place before anything is expanded.
    ends = np.cumsum(symbol_sizes(symbols, lengths, first))[symbol_ends - 1]
    starts = np.concatenate([[0], ends[:-1]])
    sizes = ends - starts
    if doc_ids is not None:
        wanted = pc.is_in(names, pa.array(doc_ids, names.type)).to_numpy(zero_copy_only=False)
        symbols = symbols[np.repeat(wanted, np.diff(symbol_ends, prepend=0))]
        names, starts, sizes = names.filter(pa.array(wanted)), starts[wanted], sizes[wanted]
    ids, cuts = expand(symbols, rules, lengths, first).tobytes(), 4 * np.concatenate([[0], np.cumsum(sizes)])
    return pa.RecordBatch.from_arrays(
        [
            names,
            pa.array(starts + block.column("start")[0].as_py()),
            pa.array(sizes),
            pa.array([ids[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary()),
        ],
        ["doc_id", "start", "n_tokens", "ids"],
    )
