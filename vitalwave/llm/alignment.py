"""How the tokens of two tokenizers line up, document by document.

Both tokenizers cut the same bytes. Where an A token and a B token end at the same
byte, the two are linked and everything up to there is a group of its own. A batch
of documents is merged in lockstep: one state vector holds every document's place
among its A and its B tokens, each step advances all of them at once, and finished
documents leave the vector. A long document is merged in several stretches side by
side, so that it doesn't hold up its batch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalwave.llm.byte_encoder import byte_level_encoder, gather, joined, piece_encoder
from vitalwave.llm.storage import map_batches, stored
from vitalwave.llm.words import text_buffer

#: A tokens that one entry of the state vector merges.
STRETCH = 512
#: Bytes of text that are encoded and merged together; a longer text stands alone.
GROUP_BYTES = 2 << 20


def lockstep_cuts(ends_a: np.ndarray, ends_b: np.ndarray, first_a: np.ndarray, stretch: int = STRETCH) -> tuple[np.ndarray, np.ndarray]:
    """Which A and which B tokens end together.

    ends_a, ends_b: where each token ends, counted over all documents in a row, so
    both last tokens of a document end together. first_a: each document's first A
    token, with the number of tokens last.
    """
    cut_a, cut_b = np.zeros(len(ends_a), bool), np.zeros(len(ends_b), bool)
    counts = -(-np.diff(first_a) // stretch)
    inner = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    a = np.repeat(first_a[:-1], counts) + inner * stretch
    last_a = np.minimum(a + stretch, np.repeat(first_a[1:], counts))
    begin = np.where(a > 0, ends_a[a - 1], 0)
    b, last_b = np.searchsorted(ends_b, begin, "right"), np.searchsorted(ends_b, ends_a[last_a - 1], "right")
    while True:
        going = (a < last_a) & (b < last_b)
        if not going.all():
            a, b, last_a, last_b = a[going], b[going], last_a[going], last_b[going]
        if not len(a):
            return cut_a, cut_b
        end_a, end_b = ends_a[a], ends_b[b]
        together = end_a == end_b
        cut_a[a[together]] = True
        cut_b[b[together]] = True
        a = a + (end_a <= end_b)
        b = b + (end_b <= end_a)


@lru_cache(maxsize=2)
def _pairs(path_a: str, path_b: str) -> np.ndarray:
    """All id pairs that can be linked, as a * size of B + b, in order.

    Tokens that end together cover the same last bytes, so one is an ending of the
    other. Their number is therefore at most that of all bytes of both vocabularies.
    """
    tokens_a, tokens_b = byte_level_encoder(path_a).tokens, piece_encoder(path_b).tokens
    of_a, of_b = {}, {}
    for tokens, ids in ((tokens_a, of_a), (tokens_b, of_b)):
        for k, token in enumerate(tokens):
            ids.setdefault(token, []).append(k)
    size = len(tokens_b)
    found = [a * size + b for a, token in enumerate(tokens_a) for k in range(len(token)) for b in of_b.get(token[k:], ())]
    found += [a * size + b for b, token in enumerate(tokens_b) for k in range(len(token)) for a in of_a.get(token[k:], ())]
    return np.unique(np.array(found, np.int64))


@lru_cache(maxsize=4)
def _digits(size: int) -> np.ndarray:
    """Each id's decimal digits; bytes that it doesn't need are 0."""
    text = np.array([str(k) for k in range(size)], dtype=f"S{len(str(size))}")
    return text.view(np.uint8).reshape(size, -1)


def _encoded(encode, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    ids = [encode(text) for text in texts]
    bounds = np.concatenate(([0], np.cumsum([len(x) for x in ids], dtype=np.int64)))
    return np.fromiter((k for x in ids for k in x), np.int64, bounds[-1]), bounds


def _restored(encoder, ids: np.ndarray, bounds: np.ndarray, data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which texts their tokens' bytes give back, and each token's length."""
    table, starts = _token_bytes(encoder)
    lengths = np.diff(starts)[ids]
    sizes = np.concatenate(([0], np.cumsum(lengths)))[bounds]
    right = np.diff(sizes) == np.diff(edges)
    if right.all():
        same = gather(table, starts[ids], lengths) == data
        if same.all():
            return right, lengths
        wrong = np.searchsorted(edges, np.flatnonzero(~same), "right") - 1
        right[wrong] = False
        return right, lengths
    made = gather(table, starts[ids], lengths)
    for k in np.flatnonzero(right):
        right[k] = np.array_equal(made[sizes[k] : sizes[k + 1]], data[edges[k] : edges[k + 1]])
    return right, lengths


_JOINED: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _token_bytes(encoder) -> tuple[np.ndarray, np.ndarray]:
    if id(encoder) not in _JOINED:
        _JOINED[id(encoder)] = joined(encoder.tokens)
    return _JOINED[id(encoder)]


def _of_texts(ids: np.ndarray, bounds: np.ndarray, kept: np.ndarray) -> np.ndarray:
    return np.repeat(kept, np.diff(bounds))


def _aligned(path_a: str, path_b: str):
    """Counts, the digest of the groups and the linked pairs of every text."""

    def groups(texts: list[str], data: np.ndarray, edges: np.ndarray) -> list[np.ndarray | list]:
        a, b = byte_level_encoder(path_a), piece_encoder(path_b)
        ids_a, bounds_a = _encoded(a.encode, [" " + t if t else "" for t in texts])
        ids_b, bounds_b = _encoded(b.encode, texts)
        right_a, lengths_a = _restored(a, ids_a, bounds_a, data, edges)
        right_b, lengths_b = _restored(b, ids_b, bounds_b, data, edges)
        right = right_a & right_b & (np.diff(edges) > 0)
        if not right.all():
            keep_a, keep_b = _of_texts(ids_a, bounds_a, right), _of_texts(ids_b, bounds_b, right)
            ids_a, lengths_a, ids_b, lengths_b = ids_a[keep_a], lengths_a[keep_a], ids_b[keep_b], lengths_b[keep_b]
            bounds_a = np.concatenate(([0], np.cumsum(np.where(right, np.diff(bounds_a), 0))))
            bounds_b = np.concatenate(([0], np.cumsum(np.where(right, np.diff(bounds_b), 0))))
        cut_a, cut_b = lockstep_cuts(np.cumsum(lengths_a), np.cumsum(lengths_b), bounds_a)
        upto = np.concatenate(([0], np.cumsum(cut_a)))[bounds_a]
        linked = ids_a[cut_a] * len(b.tokens) + ids_b[cut_b]
        places = np.searchsorted(_pairs(path_a, path_b), linked).astype("<i4")
        return [
            np.diff(bounds_a),
            np.diff(bounds_b),
            np.diff(upto),
            _group_digests(ids_a, ids_b, cut_a, cut_b, bounds_a, bounds_b, len(a.tokens), len(b.tokens)),
            [places[i:j].tobytes() for i, j in zip(upto[:-1], upto[1:], strict=True)],
        ]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(1).fill_null("")
            _, offsets = text_buffer(column)
            first = 0
            while first < len(column):
                last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + GROUP_BYTES, "right")) - 1)
                texts = column.slice(first, last - first).to_pylist()
                spaced = [(" " + t).encode() if t else b"" for t in texts]
                data, edges = joined(spaced)
                out = groups(texts, data, edges)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), *(pa.array(x) for x in out)],
                    names=["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "links"],
                )
                first = last

    return run


def _group_digests(ids_a, ids_b, cut_a, cut_b, bounds_a, bounds_b, size_a: int, size_b: int) -> list[str]:
    """SHA-256 of each text's groups, written as ``a1,a2|b1;a3|b2,b3``; empty without tokens."""
    group_a, group_b = np.cumsum(cut_a) - cut_a, np.cumsum(cut_b) - cut_b
    n_groups = int(cut_a.sum())
    # Tokens of the other kind that stand before this one: those of all earlier groups, and for B also its own group's A tokens.
    before_a = np.cumsum(np.bincount(group_b, minlength=n_groups)) - np.bincount(group_b, minlength=n_groups)
    before_b = np.cumsum(np.bincount(group_a, minlength=n_groups))
    digits_a, digits_b = _digits(size_a), _digits(size_b)
    width = max(digits_a.shape[1], digits_b.shape[1])
    text = np.zeros((len(ids_a) + len(ids_b), width + 1), np.uint8)
    at_a, at_b = np.arange(len(ids_a)) + before_a[group_a], np.arange(len(ids_b)) + before_b[group_b]
    text[at_a, : digits_a.shape[1]] = digits_a[ids_a]
    text[at_b, : digits_b.shape[1]] = digits_b[ids_b]
    text[at_a, width] = np.where(cut_a, ord("|"), ord(","))
    text[at_b, width] = np.where(cut_b, ord(";"), ord(","))
    filled = text != 0
    ends = np.concatenate(([0], np.cumsum(filled.sum(axis=1))))[bounds_a + bounds_b]
    flat = text[filled].tobytes()
    # The last separator of a text isn't part of it.
    return [hashlib.sha256(flat[i : j - 1]).hexdigest() if j > i else "" for i, j in zip(ends[:-1], ends[1:], strict=True)]


def _count_pairs(size: int):
    """How often each pair is linked in this task's documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for links in batch.column(0):
                total += 0 if not len(links.as_buffer()) else np.bincount(np.frombuffer(links.as_buffer(), "<i4"), minlength=size)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["pair", "n"])

    return run


def _weigh_links(counts: np.ndarray, best: np.ndarray):
    """Of each document, the links to a B token's most frequent partner, and the sum of the links' counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = [np.frombuffer(x.as_buffer(), "<i4") for x in batch.column("links")]
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(name) for name in ("doc_id", "n_a", "n_b", "n_groups")),
                    pa.array([len(x) for x in links], pa.int64()),
                    pa.array([int(best[x].sum()) for x in links], pa.int64()),
                    pa.array([int(counts[x].sum()) for x in links], pa.int64()),
                    batch.column("groups_sha256"),
                ],
                names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"],
            )

    return run


def align_tokens(docs: DataFrame, byte_level: str, pieces: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Line up each text's tokens of a byte-level (A) and of a sentencepiece tokenizer (B).

    byte_level, pieces: paths of the tokenizer files, which all executors can read.
    Returns one row for each row of docs: doc_id, n_a, n_b (tokens), n_groups,
    n_links, n_best (links whose count is the highest of their B id; a pair's count
    is how often it is linked in all of docs), count_sum (of the links' counts) and
    groups_sha256 (of the groups' ids, ``a1,a2|b1;a3|b2,b3``). A null or empty text,
    and one that either tokenizer's bytes don't give back, has no tokens: zeros and
    an empty digest. Other columns are ignored; an empty table gives an empty result.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    schema = "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, links binary"
    aligned = stored(map_batches(texts, _aligned(byte_level, pieces), schema), "aligned")
    pairs = _pairs(byte_level, pieces)
    counted = map_batches(aligned.select("links"), _count_pairs(len(pairs)), "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    counts = np.zeros(len(pairs), np.int64)
    for place, n in counted.toPandas().itertuples(index=False):  # at most one row for each pair that can be linked
        counts[place] = n
    of_b = pairs % len(piece_encoder(pieces).tokens)
    highest = np.zeros(of_b.max(initial=0) + 1, np.int64)
    np.maximum.at(highest, of_b, counts)
    out = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    return map_batches(aligned, _weigh_links(counts, counts == highest[of_b]), out)
