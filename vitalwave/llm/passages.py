"""Removing passages that an earlier document, or an earlier place, already has.

Two equal windows of words share the smallest hash among their eight-word
phrases, so only windows around a phrase that several documents have are
compared at all. Their 128-bit hashes then tell which document has each first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalwave.llm.storage import map_batches, stored
from vitalwave.llm.words import Words, blocks, mix, run_hashes

PHRASE_WORDS = 8


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each width neighbouring values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - (width - span)], values[width - span :]) if span < width else values


def _windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of all windows within one text: first word, two hashes."""
    hashes = run_hashes(words.hashes, size)
    text = words.text_of_word()
    inside = np.flatnonzero(text[: len(hashes)] == text[size - 1 :]) if len(hashes) else np.zeros(0, np.int64)
    second = run_hashes(mix(words.hashes + np.uint64(11)), size)
    return inside, hashes[inside], second[inside]


def _anchors(words: Words, size: int) -> np.ndarray:
    """For every run of size words in the block, the smallest hash of its phrases."""
    phrases = run_hashes(words.hashes, PHRASE_WORDS)
    return _sliding_min(phrases, size - PHRASE_WORDS + 1) if len(words.hashes) >= size else phrases[:0]


def _survey(size: int):
    """Words, a 128-bit digest of all words, and the distinct anchors of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in blocks(batch.column(1)):
                at, _, _ = _windows(words, size)
                text, anchors = words.text_of_word()[at], _anchors(words, size)[at]
                new = np.ones(len(at), bool)
                new[1:] = (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1])
                text, anchors = text[new], anchors[new]
                _, once = np.unique(mix(anchors + mix(text.astype(np.uint64) + np.uint64(1))), return_index=True)
                once.sort()
                edges = np.searchsorted(text[once], np.arange(len(words) + 1)).astype(np.int32)
                place = (np.arange(len(words.hashes)) - words.bounds[words.text_of_word()]).astype(np.uint64)
                digests = []
                for salt in (np.uint64(3), np.uint64(5)):
                    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(words.hashes + mix(place * np.uint64(2) + salt)))))
                    digests.append(pa.array(np.diff(sums[words.bounds]).view(np.int64)))
                lists = pa.ListArray.from_arrays(pa.array(edges), pa.array(anchors[once].view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(words.first, len(words)), pa.array(np.diff(words.bounds)), *digests, lists], names=["doc_id", "n_words", "d1", "d2", "anchors"]
                )

    return run


def _candidate_windows(size: int):
    """The distinct windows of each text around the anchors listed with it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            listed = batch.column(2)
            for words in blocks(batch.column(1)):
                at, first, second = _windows(words, size)
                text, anchors = words.text_of_word()[at], _anchors(words, size)[at]
                wanted = listed.slice(words.first, len(words))
                counts = np.asarray(wanted.value_lengths().fill_null(0), dtype=np.int64)
                salted = mix(np.asarray(wanted.flatten(), dtype=np.int64).view(np.uint64) + mix(np.repeat(np.arange(len(words)), counts).astype(np.uint64) + np.uint64(1)))
                chosen = np.flatnonzero(np.isin(mix(anchors + mix(text.astype(np.uint64) + np.uint64(1))), salted))
                _, once = np.unique(mix(first[chosen] + mix(text[chosen].astype(np.uint64) + np.uint64(1))), return_index=True)
                chosen = chosen[once]
                ids = batch.column(0).slice(words.first, len(words)).take(pa.array(text[chosen]))
                yield pa.RecordBatch.from_arrays([ids, pa.array(first[chosen].view(np.int64)), pa.array(second[chosen].view(np.int64))], names=["doc_id", "w1", "w2"])

    return run


def _cut(size: int):
    """Drop the words of each text that a listed or an earlier equal window covers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            copies = batch.column(3).to_pylist()
            for words in blocks(batch.column(1)):
                at, hashes, _ = _windows(words, size)
                edges = np.searchsorted(at, words.bounds)
                kept_words, removed, texts = np.diff(words.bounds), [], []
                for k in range(len(words)):
                    row, start, stop = words.first + k, int(words.bounds[k]), int(words.bounds[k + 1])
                    raw = words.data[words.edges[k] : words.edges[k + 1]].tobytes().split()
                    if copies[row]:
                        removed.append(len(raw))
                        texts.append(b"")
                        continue
                    own, where = hashes[edges[k] : edges[k + 1]], at[edges[k] : edges[k + 1]] - start
                    listed = batch.column(2)[row]
                    repeated = np.isin(own, np.asarray(listed.values, dtype=np.int64).view(np.uint64)) if listed.is_valid else np.zeros(len(own), bool)
                    ordered = np.sort(own)
                    if (ordered[1:] == ordered[:-1]).any():
                        again = np.ones(len(own), bool)
                        again[np.unique(own, return_index=True)[1]] = False
                        repeated |= again
                    if repeated.any():
                        steps = np.zeros(stop - start + 1, np.int64)
                        np.add.at(steps, where[repeated], 1)
                        np.add.at(steps, where[repeated] + size, -1)
                        keep = np.cumsum(steps[:-1]) == 0
                        raw = [raw[i] for i in np.flatnonzero(keep).tolist()]
                    removed.append(stop - start - len(raw))
                    texts.append(b" ".join(raw))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(words.first, len(words)), pa.array(kept_words), pa.array(removed, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())],
                    names=["doc_id", "n_words", "n_removed", "kept"],
                )

    return run


def remove_repeated_passages(docs: DataFrame, window_words: int = 20, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every word in a window of words that also starts earlier.

    Earlier means in a document with a smaller id, or before in the same one.
    Windows are judged on the texts as given. Returns a row for each row of
    docs: doc_id, n_words, n_removed and kept (the other words, with one space
    between). Words are split at ASCII white space and compared unchanged. Null
    and empty texts have no words, and texts shorter than a window lose none.
    Rows that repeat a doc_id count as one document, and a row without one
    only loses what it repeats itself. Other columns are ignored.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    survey = stored(map_batches(texts, _survey(window_words), "doc_id long, n_words long, d1 long, d2 long, anchors array<long>"), "survey")
    known = survey.filter(F.col("doc_id").isNotNull() & (F.col("n_words") >= window_words))
    # A text that an earlier document has word for word goes as a whole.
    firsts = known.groupBy("d1", "d2").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter("first < last")
    copies = stored(known.join(firsts, ["d1", "d2"]).filter("doc_id > first").select("doc_id").distinct(), "copies")
    anchors = known.join(copies, "doc_id", "left_anti").select("doc_id", F.explode("anchors").alias("anchor"))
    shared = anchors.groupBy("anchor").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter("first < last").select("anchor")
    listed = anchors.join(shared, "anchor").groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors"))
    windows = stored(map_batches(texts.join(listed, "doc_id").select("doc_id", "text", "anchors"), _candidate_windows(window_words), "doc_id long, w1 long, w2 long"), "windows")
    owners = windows.groupBy("w1", "w2").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter("first < last")
    later = windows.join(owners, ["w1", "w2"]).filter("doc_id > first").groupBy("doc_id").agg(F.collect_set("w1").alias("repeated"))
    marked = later.withColumn("copy", F.lit(False)).unionByName(copies.select("doc_id", F.lit(None).cast("array<long>").alias("repeated"), F.lit(True).alias("copy")))
    return map_batches(
        texts.join(marked, "doc_id", "left").select("doc_id", "text", "repeated", F.coalesce("copy", F.lit(False)).alias("copy")),
        _cut(window_words),
        "doc_id long, n_words long, n_removed long, kept string",
    )
