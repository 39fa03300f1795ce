"""Phrases whose words stand together more often than their parts suggest.

Every phrase is counted as a pair: first pairs of words, then pairs of the frequent
pairs and words found so far, and so on. The most frequent units have ids in the
order of their frequency, which cut the table of pairs into square tiles. A tile that
fills up is counted by direct address with numpy's bincount; the pairs of sparse
tiles, and those without ids, are sorted and counted as coordinates. The frequent
pairs are then ranked anew as the next round's units.

Spark adds up the tasks' counts. Words are known by 64-bit hashes of language and
word, and phrases by the hashes of all their words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalwave.llm.byte_encoder import gather
from vitalwave.llm.storage import map_batches, stored
from vitalwave.llm.words import blocks, mix

#: Characters that end a piece; phrases don't reach across them.
PIECE_ENDS = b".,;:!?\n\v\f\r"
#: Units and words that get ids, the most frequent first.
RANKED = 1 << 15
#: A tile holds the pairs of this many units with as many words.
TILE = 1 << 10
#: Phrases that are counted at once in a task.
CHUNK = 1 << 20

_SEEN_BITS = 1 << 27
_BITMAP_BITS = 1 << 15  # as bitmap_construct_agg makes them
_SLOTS = 1 << 18


@dataclass
class _Line:
    """The words of some texts in a row."""

    ids: np.ndarray  # int64, of language and word
    texts: np.ndarray  # position of each word's text in the batch
    langs: np.ndarray  # int64, a hash of its language
    joined: np.ndarray  # whether the next word follows in the same piece
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def _lines(batch: pa.RecordBatch) -> Iterator[_Line]:
    """batch: text, lang."""
    keys = {lang: int.from_bytes(blake2b(lang.encode(), digest_size=8).digest(), "little") for lang in batch.column(1).unique().to_pylist()}
    of_text = np.array([keys[lang] for lang in batch.column(1).to_pylist()], np.uint64)
    ends_piece = np.zeros(256, np.int64)
    ends_piece[list(PIECE_ENDS)] = 1
    for words in blocks(batch.column(0), lower=True, also=PIECE_ENDS):
        text = words.first + words.text_of_word()
        passed = np.concatenate(([0], np.cumsum(ends_piece[words.data])))
        joined = np.zeros(len(text), bool)
        joined[:-1] = (text[1:] == text[:-1]) & (passed[words.starts[1:]] == passed[words.ends[:-1]])
        langs = of_text[text]
        yield _Line(mix(words.hashes ^ langs).view(np.int64), text, langs.view(np.int64), joined, words.data, words.starts, words.ends)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each batch's distinct words and their number."""
    for batch in batches:
        for line in _lines(batch):
            ids, first, n = np.unique(line.ids, return_index=True, return_counts=True)
            starts, lengths = line.starts[first], (line.ends - line.starts)[first]
            small = gather(line.data, starts, lengths)
            small = np.where((small >= ord("A")) & (small <= ord("Z")), small + 32, small).astype(np.uint8)
            offsets = np.concatenate(([0], np.cumsum(lengths))).astype(np.int32)
            words = pa.StringArray.from_buffers(len(ids), pa.py_buffer(offsets), pa.py_buffer(small.tobytes()))
            langs = batch.column(1).take(pa.array(line.texts[first]))
            yield pa.RecordBatch.from_arrays([pa.array(ids), langs, words, pa.array(n)], names=["w1", "lang", "word", "n"])


def _unit_hash(words: list[np.ndarray]) -> np.ndarray:
    """One hash for the words of each unit."""
    total = words[0].view(np.uint64)
    for more in words[1:]:
        total = mix(total + np.uint64(0x9E3779B97F4A7C15)) ^ more.view(np.uint64)
    return total


class _Ranks:
    """Ids of the most frequent units, by a table that a unit's hash addresses."""

    def __init__(self, hashes: np.ndarray):
        """hashes: from the most frequent unit on. Where two share a slot, the first has it."""
        self.owner, self.rank = np.zeros(_SLOTS, np.uint64), np.full(_SLOTS, -1, np.int64)
        slots = (hashes & np.uint64(_SLOTS - 1)).astype(np.int64)[::-1]
        self.owner[slots] = hashes[::-1]
        self.rank[slots] = np.arange(len(hashes))[::-1]

    def of(self, hashes: np.ndarray) -> np.ndarray:
        slots = (hashes & np.uint64(_SLOTS - 1)).astype(np.int64)
        return np.where(self.owner[slots] == hashes, self.rank[slots], -1)


def count_pairs(units: np.ndarray, words: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One position of each distinct phrase, and how often it occurs.

    units, words: ranks of each phrase's two parts, -1 without one.
    hashes: of the whole phrase.
    """
    tiles_a_side = RANKED // TILE
    ranked = np.flatnonzero((units >= 0) & (words >= 0))
    tile = units[ranked] // TILE * tiles_a_side + words[ranked] // TILE
    filled = np.bincount(tile, minlength=tiles_a_side**2)
    dense = filled >= TILE * TILE // 16
    positions, counts = [], []
    sparse = np.ones(len(units), bool)
    for k in np.flatnonzero(dense):
        here = ranked[tile == k]
        sparse[here] = False
        cell = units[here] % TILE * TILE + words[here] % TILE
        n = np.bincount(cell, minlength=TILE * TILE)
        one = np.zeros(TILE * TILE, np.int64)
        one[cell] = here
        used = np.flatnonzero(n)
        positions.append(one[used])
        counts.append(n[used])
    others = np.flatnonzero(sparse)
    _, first, n = np.unique(hashes[others], return_index=True, return_counts=True)
    return np.concatenate([*positions, others[first]]), np.concatenate([*counts, n])


def _count_phrases(unit: int, sizes: list[int], frequent: dict[int, np.ndarray], seen: np.ndarray):
    """Distinct phrases of the given sizes and their number, a chunk at a time.

    A phrase is a unit of so many words and the words after it, up to another
    whole unit. frequent: hashes of the ranked phrases, by their size. seen: a
    bitmap with the hashes of all frequent units; a phrase can only be frequent if
    every unit in it is.
    """

    def maybe_frequent(hashes: np.ndarray) -> np.ndarray:
        place = hashes & np.uint64(_SEEN_BITS - 1)
        return (seen[(place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = {size: _Ranks(hashes) for size, hashes in frequent.items()}

        def counted(size: int, chunk: list[list[np.ndarray]]) -> pa.RecordBatch:
            columns = [np.concatenate(parts) for parts in zip(*chunk, strict=True)]
            chunk.clear()  # the parts would double what the count needs
            phrase = columns[1:]
            first, rest = ranks[unit].of(_unit_hash(phrase[:unit])), ranks[size - unit].of(_unit_hash(phrase[unit:]))
            positions, n = count_pairs(first, rest, _unit_hash(phrase))
            absent = [pa.nulls(len(n), pa.int64())] * (sizes[-1] - size)
            return pa.RecordBatch.from_arrays([*(pa.array(c[positions]) for c in columns), *absent, pa.array(n)], names=["of", *_keys(sizes[-1]), "n"])

        chunks = {size: [] for size in sizes}
        waiting = dict.fromkeys(sizes, 0)
        for batch in batches:
            for line in _lines(batch):
                n_units = len(line.ids) - unit + 1
                if n_units < 2:
                    continue
                fits = maybe_frequent(_unit_hash([line.ids[k : n_units + k] for k in range(unit)]))
                for k in range(unit - 1):
                    fits &= line.joined[k : n_units + k]
                at = np.flatnonzero(fits[:-1] & fits[1:] & line.joined[unit - 1 : -1])
                for size in sizes:
                    if size > unit + 1:  # one word more than before
                        at = at[at + size <= len(line.ids)]
                        at = at[fits[at + size - unit] & line.joined[at + size - 2]]
                    chunks[size].append([line.langs[at], *(line.ids[at + k] for k in range(size))])
                    waiting[size] += len(at)
                    if waiting[size] >= CHUNK:
                        yield counted(size, chunks[size])
                        chunks[size], waiting[size] = [], 0
        for size in sizes:
            if waiting[size]:
                yield counted(size, chunks[size])

    return run


def _places(size: int):
    """The bit of each unit in the bitmap of frequent ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = _unit_hash([np.asarray(batch.column(k)) for k in range(size)])
            place = (hashes & np.uint64(_SEEN_BITS - 1)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(place // _BITMAP_BITS), pa.array(place % _BITMAP_BITS)], names=["part", "bit"])

    return run


def _bitmap(frequent: DataFrame, size: int) -> np.ndarray:
    """16 MB that mark every frequent unit, whatever their number."""
    places = map_batches(frequent.select(*_keys(size)), _places(size), "part long, bit long")
    seen = np.zeros((_SEEN_BITS // _BITMAP_BITS, _BITMAP_BITS // 8), np.uint8)
    for part, bits in places.groupBy("part").agg(F.bitmap_construct_agg("bit")).toLocalIterator():
        seen[part] = np.frombuffer(bits, np.uint8)
    return seen.reshape(-1)


def _most_frequent(frequent: DataFrame, size: int) -> np.ndarray:
    """Hashes of the RANKED most frequent units, the most frequent first."""
    rows = frequent.select(*_keys(size), "n").orderBy(F.desc("n"), *_keys(size)).limit(RANKED).collect()
    if not rows:
        return np.zeros(0, np.uint64)
    table = np.array([row[:size] for row in rows], np.int64)
    return _unit_hash([np.ascontiguousarray(table[:, k]) for k in range(size)])


def _keys(size: int) -> list[str]:
    return [f"w{k + 1}" for k in range(size)]


def mine_collocations(
    docs: DataFrame,
    min_count: int = 30,
    max_words: int = 4,
    top: int = 2000,
    contained_percent: int = 80,
    text: str = "text",
    lang: str = "lang",
) -> DataFrame:
    """The top phrases of each language, by how much they belong together.

    Texts, with A-Z in lower case, are split into pieces at ``. , ; : ! ?`` and line
    ends, and pieces into words at spaces and tabs. A phrase is two to max_words
    neighbouring words of a piece that occur min_count times (a) or more. Cut in two
    where that gives the lowest score (ties: the earliest cut), its parts occur l
    and r times and its score is floor(2000000 * a / (l + r)). A phrase is left out
    if a longer one holds it and occurs contained_percent of its times or more.

    Returns lang, rank (from 1), phrase, a, l, r, n (all words of the language) and
    score, ordered by score, a (both descending) and phrase. A null lang counts as
    ``und``, a null text as empty. Repeated rows all count, other columns are
    ignored, and an empty table gives an empty result.
    """
    texts = docs.select(F.coalesce(F.col(text), F.lit("")).alias("text"), F.coalesce(F.col(lang), F.lit("und")).alias("lang"))
    found = map_batches(texts, _count_words, "w1 long, lang string, word string, n long")
    vocabulary = stored(found.groupBy("w1", "lang", "word").agg(F.sum("n").alias("n")), "vocabulary")
    words = vocabulary.filter(F.col("n") >= min_count)
    parts = [words.select(F.lit(None).cast("long").alias("of"), F.array("w1").alias("part"), "n")]
    units, unit, ranks = words, 1, {1: _most_frequent(words, 1)}
    while unit < max_words:
        sizes = list(range(unit + 1, min(2 * unit, max_words) + 1))
        keys = _keys(sizes[-1])
        counted = map_batches(texts, _count_phrases(unit, sizes, ranks, _bitmap(units, unit)), ", ".join(f"{k} long" for k in ["of", *keys, "n"]))
        found = stored(counted.groupBy("of", *keys).agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count), "phrases")
        parts.append(found.select("of", F.array_compact(F.array(*keys)).alias("part"), "n"))
        unit = sizes[-1]
        if unit < max_words:
            for size in sizes:
                ranks[size] = _most_frequent(found.filter(F.size(F.array_compact(F.array(*keys))) == size), size)
            units = found.dropna(subset=keys)
    counts = stored(reduce(DataFrame.union, parts), "counts")
    phrases = counts.filter(F.size("part") > 1).select("of", F.col("part").alias("phrase"), F.col("n").alias("a"))
    counts = counts.drop("of")
    scored = _scores(phrases, counts)
    winners = _without_contained(scored, phrases, contained_percent)
    return _named(winners, vocabulary, top)


def _scores(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """of, phrase, a, and the cut (score, k, l, r) that counts."""
    cuts = phrases.select("of", "phrase", "a", F.explode(F.sequence(F.lit(1), F.size("phrase") - 1)).alias("k"))
    left, right = F.slice("phrase", F.lit(1), F.col("k")), F.slice("phrase", F.col("k") + 1, F.size("phrase"))
    both = _with_count(_with_count(cuts, left, counts, "l"), right, counts, "r")
    # Decimals, as the product may pass 64 bits.
    score = F.expr("cast(2000000 as decimal(38, 0)) * cast(a as decimal(20, 0)) div cast(l + r as decimal(20, 0))")
    return both.groupBy("of", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))


def _with_count(rows: DataFrame, part: Column, counts: DataFrame, name: str) -> DataFrame:
    """rows with the number of times that part occurs.

    Very many phrases share a very frequent part, so the most frequent parts, a
    bounded number, are looked up without moving the rows.
    """
    frequent = counts.orderBy(F.desc("n"), "part").limit(RANKED).select("part", F.col("n").alias(name))
    tried = rows.withColumn("part", part).join(F.broadcast(frequent), "part", "left")
    rest = tried.filter(F.col(name).isNull()).drop(name).join(counts.withColumnRenamed("n", name), "part")
    return tried.filter(F.col(name).isNotNull()).unionByName(rest).drop("part")


def _without_contained(scored: DataFrame, phrases: DataFrame, percent: int) -> DataFrame:
    """The phrases that no longer phrase holds nearly every time."""
    longer = phrases.filter(F.size("phrase") > 2)
    inner = F.expr(
        "flatten(transform(sequence(2, size(phrase) - 1), n -> transform(sequence(1, size(phrase) - n + 1), k -> slice(phrase, k, n))))"
    )
    holders = longer.select(F.explode(inner).alias("phrase"), "a").groupBy("phrase").agg(F.max("a").alias("longest"))
    whole = "cast({} as decimal(20, 0)) * {}"
    held = F.expr(f"{whole.format('longest', 100)} >= {whole.format('a', percent)}")
    return scored.join(holders, "phrase", "left").filter(~F.coalesce(held, F.lit(False))).drop("longest")


def _named(winners: DataFrame, vocabulary: DataFrame, top: int) -> DataFrame:
    """The top phrases of each language, in words."""
    # Phrases that tie for the last place are told apart by their words, further down.
    by_score = Window.partitionBy("of").orderBy(F.desc("cut.score"), F.desc("a"))
    winners = winners.withColumn("place", F.rank().over(by_score)).filter(F.col("place") <= top)
    totals = vocabulary.groupBy("lang").agg(F.sum("n").alias("n"))
    words = vocabulary.select("w1", "lang", "word")
    placed = winners.select("phrase", "a", "cut", F.posexplode("phrase").alias("place", "w1"))
    spelled = (
        placed.join(words, "w1")
        .groupBy("phrase", "a", "cut", "lang")
        .agg(F.array_sort(F.collect_list(F.struct("place", "word"))).alias("words"))
        .select("lang", F.array_join(F.col("words.word"), " ").alias("phrase"), "a", "cut")
    )
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = spelled.withColumn("rank", F.row_number().over(order).cast("long")).filter(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", F.col("cut.l").alias("l"), F.col("cut.r").alias("r"), "n", F.col("cut.score").alias("score"))
