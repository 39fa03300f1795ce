"""Packing documents into as few fixed-length sequences as possible.

Linear grouping: the lengths of all long pieces are sorted, cut into groups of
equal size and rounded up to the largest of their group. For these few sizes a
linear programme over whole configurations says how many sequences of each kind
to build. Real pieces then take the places of the rounded ones, longest first.
Best fit fills each sequence's last place and sets short pieces and leftovers.
Sequences that still have room to spare are opened, and their pieces set again.

The plan is made from a histogram of lengths, whose size the sequence length
bounds. It names runs of pieces by length and rank, and every task looks up its
own pieces in it.
"""

from __future__ import annotations

import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalwave.llm.byte_encoder import byte_level_encoder
from vitalwave.llm.storage import map_batches, stored

SEQUENCE_TOKENS = 2048
#: Pieces of up to this share of a sequence are short.
SHORT = 1 / 4
GROUPS = 64
#: Sequences with more than this share of room are opened again.
SPARE = 1 / 256
END_OF_DOCUMENT = b"\0\0\0\0"


@dataclass
class Run:
    """count sequences alike: each holds pieces of these lengths, in order from offset 0."""

    count: int
    free: int
    lengths: list[int]

    def split(self, count: int) -> Run:
        """Cut off count sequences."""
        self.count -= count
        return Run(count, self.free, list(self.lengths))

    def add(self, length: int, left: np.ndarray) -> None:
        self.lengths.append(length)
        self.free -= length
        left[length] -= self.count


def configurations(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[float, np.ndarray]]:
    """How often to use which configuration of sizes, so that all demand is met.

    Solves the linear programme by creating a configuration whenever the
    current prices make it worth more than one sequence.
    """
    basis = np.diag((capacity // sizes).astype(float))
    most = int(capacity // sizes.min())
    reach = np.arange(capacity + 1)[None, :] - sizes[:, None]
    for _ in range(60 * len(sizes)):
        amounts = np.linalg.solve(basis, demand)
        prices = np.linalg.solve(basis.T, np.ones(len(sizes)))
        best, picks = np.zeros(capacity + 1), []
        for _ in range(most):
            worth = np.where(reach >= 0, best[np.maximum(reach, 0)] + prices[:, None], 0)
            pick = worth.argmax(axis=0)
            now = worth[pick, np.arange(capacity + 1)]
            picks.append(np.where(now > best + 1e-12, pick, -1))
            best = np.maximum(best, now)
        if best[capacity] <= 1 + 1e-7:
            break
        column, room = np.zeros(len(sizes)), capacity
        for pick in reversed(picks):
            if pick[room] >= 0:
                column[pick[room]] += 1
                room -= sizes[pick[room]]
        change = np.linalg.solve(basis, column)
        ratios = np.where(change > 1e-9, np.maximum(amounts, 0) / np.maximum(change, 1e-9), np.inf)
        basis[:, int(ratios.argmin())] = column
    return [(float(x), basis[:, k].astype(int)) for k, x in enumerate(np.linalg.solve(basis, demand)) if x > 1e-9]


def plan_sequences(counts: np.ndarray, capacity: int = SEQUENCE_TOKENS) -> list[Run]:
    """Place counts[n] pieces of each length n, for n up to capacity."""
    left = counts.astype(np.int64).copy()
    runs: list[Run] = []
    long = np.arange(int(capacity * SHORT) + 1, capacity + 1)
    total = int(left[long].sum())
    if total >= 4 * GROUPS:
        edges = np.searchsorted(np.cumsum(left[long]), total * np.arange(1, GROUPS + 1) / GROUPS)
        tops = np.unique(long[edges])
        group = np.searchsorted(tops, long)
        demand = np.bincount(group, left[long], len(tops))
        for amount, configuration in configurations(tops, demand, capacity):
            places = np.repeat(np.arange(len(tops)), configuration)[:0:-1]
            runs += _substituted(int(amount + 1e-6), places, group, long, left, capacity)
    runs = _best_fit(runs, left, capacity)
    # Rounding leaves some sequences with room to spare; their pieces are placed again.
    for run in runs:
        if run.free > capacity * SPARE:
            for length in run.lengths:
                left[length] += run.count
    return _best_fit([run for run in runs if run.free <= capacity * SPARE], left, capacity)


def _substituted(count: int, places: np.ndarray, group: np.ndarray, long: np.ndarray, left: np.ndarray, capacity: int) -> list[Run]:
    """Build count sequences whose places hold real pieces of the given groups."""
    todo = [Run(count, capacity, [])] if count else []
    for place in places.tolist():
        lengths = long[group == place][::-1]
        done = []
        while todo:
            run = todo.pop()
            there = lengths[left[lengths] > 0]
            if len(there):  # else rounding asked for more than there are
                length = int(there[0])
                if left[length] < run.count:
                    part = run.split(int(left[length]))
                    todo.append(run)
                    run = part
                run.add(length, left)
            done.append(run)
        todo = done
    return [run for run in todo if run.lengths]


def _best_fit(runs: list[Run], left: np.ndarray, capacity: int) -> list[Run]:
    """Put each remaining piece, longest first, where it leaves the least room."""
    by_room: dict[int, list[Run]] = defaultdict(list)
    for run in runs:
        by_room[run.free].append(run)
    for length in range(capacity, 0, -1):
        room = length
        while left[length]:
            while room <= capacity and not by_room.get(room):
                room += 1
            if room > capacity:
                each = capacity // length
                by_room[capacity].append(Run(-(-int(left[length]) // each), capacity, []))
                room = capacity
            run = by_room[room].pop()
            if left[length] < run.count:
                part = run.split(int(left[length]))
                by_room[room].append(run)
                run = part
            run.add(length, left)
            by_room[run.free].append(run)
            if run.free >= length:
                room = min(room, run.free)
    return [run for same in by_room.values() for run in same if run.lengths]


def _places(runs: list[Run]) -> np.ndarray:
    """Rows of length, first rank, first sequence, offset; sorted by length and rank."""
    rows, sequence = [], 0
    ranks: dict[int, int] = defaultdict(int)
    for run in runs:
        offset = 0
        for length in run.lengths:
            rows.append((length, ranks[length], sequence, offset))
            ranks[length] += run.count
            offset += length
        sequence += run.count
    rows.sort()
    return np.array(rows, np.int64).reshape(-1, 4)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, str]]:
    for batch in batches:
        for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
            yield doc_id.as_py(), text.as_py() or ""


def _pieces(path: str, capacity: int):
    """Cut each document; number the pieces of each length within the task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        seen: dict[int, int] = defaultdict(int)
        rows: list[tuple] = []
        for doc_id, text in _texts(batches):
            ids = array("I", byte_level_encoder(path).encode_with_special(text)).tobytes() + END_OF_DOCUMENT
            tokens = len(ids) // 4
            stop = (tokens - 1) % capacity + 1
            start = piece = 0
            while start < tokens:
                length = stop - start
                rows.append((doc_id, piece, start, length, zlib.crc32(ids[4 * start : 4 * stop]), task, seen[length]))
                seen[length] += 1
                start, stop, piece = stop, stop + capacity, piece + 1
            if len(rows) >= 20_000:
                yield _batch(rows)
                rows = []
        if rows:
            yield _batch(rows)

    return run


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "rank"]
    return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)


def _placed(places: np.ndarray):
    width = int(places[:, 1].max(initial=0)) + 1
    keys = places[:, 0].astype(object) * width + places[:, 1]
    keys = np.array(keys, np.int64) if len(keys) else np.zeros(0, np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (np.asarray(batch.column(name)) for name in ("length", "rank"))
            # A rank beyond the last run's first one belongs to that run.
            at = np.searchsorted(keys, length * width + np.minimum(rank, width - 1), "right") - 1
            sequence = places[at, 2] + rank - places[at, 1]
            columns = [batch.column(name) for name in ("doc_id", "piece", "start", "length", "ids_crc32")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(sequence), pa.array(places[at, 3])], names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    return run


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Place every document, its ids followed by id 0, in sequences of capacity tokens.

    Only a document longer than a sequence is cut; all its pieces but the first
    fill one. Returns a row for each piece: doc_id, piece (from 0), start (the
    document's ids before it), length, ids_crc32 (of its little-endian 32-bit
    ids), sequence_id and offset. Null and empty texts are pieces of one token.
    Rows that repeat a doc_id are packed each; an empty table gives an empty
    result. Other columns are ignored. tokenizer: path of a byte-level tokenizer
    file that every executor can read; special tokens in a text stand for themselves.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, task long, rank long"
    pieces = stored(map_batches(texts, _pieces(tokenizer, capacity), schema), "pieces")
    shares = pieces.groupBy("length", "task").count()
    counts = np.zeros(capacity + 1, np.int64)
    for row in shares.groupBy("length").agg(F.sum("count").alias("n")).collect():  # a row for each length at most
        counts[row["length"]] = row["n"]
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    shares = shares.select("length", "task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    ranked = pieces.join(shares, ["length", "task"]).withColumn("rank", F.col("rank") + F.col("before"))
    out = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return map_batches(ranked, _placed(_places(plan_sequences(counts, capacity))), out)
