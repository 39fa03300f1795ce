"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

Every prefix of a word has exactly one last token in its encoding. An automaton
over the vocabulary finds all tokens that end at a position; the one that may
follow the prefix before it is stored, and following the stored tokens back from
the end gives the ids. Whether two tokens may stand side by side depends on them
alone: they may if no merge across their border would have come first.
"""

from __future__ import annotations

import json
import math
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalwave.llm.storage import map_batches

#: How the byte-level scheme splits a text when its file names no pattern.
BYTE_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Words whose ids are remembered at a time.
REMEMBERED_WORDS = 350_000
_END = "\0"
_START = -1


def byte_characters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary.

    A printable Latin-1 character stands for itself; the others follow from 256 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


def latin_split(pattern: str) -> re.Pattern:
    """The same split for texts of Latin-1 characters only, where plain classes do and are faster."""
    letters = "A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\xff"
    numbers = "0-9\xb2\xb3\xb9\xbc-\xbe"
    space = r"\t-\r \x85\xa0"
    for old, new in (
        (r"[\p{L}]", r"\p{L}"),
        (r"[\p{N}]", r"\p{N}"),
        (r"[^\s\p{L}\p{N}]", f"[^{space}{letters}{numbers}]"),
        (r"\p{L}", f"[{letters}]"),
        (r"\p{N}", f"[{numbers}]"),
        (r"\S", f"[^{space}]"),
        (r"\s", f"[{space}]"),
    ):
        pattern = pattern.replace(old, new)
    return re.compile(pattern)


class WordEncoder:
    """Ids of one word at a time, written in the vocabulary's characters."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], end_of_word: str) -> None:
        self._rank: dict[tuple[int, int], int] = {}
        self._parts: dict[int, tuple[int, int]] = {}
        for rank, (left, right) in enumerate(merges):
            pair = vocabulary[left], vocabulary[right]
            self._rank.setdefault(pair, rank)
            self._parts.setdefault(vocabulary[left + right], pair)
        self._ends_words = bool(end_of_word)
        self._length: dict[int, int] = {}
        self._tokens = ahocorasick.Automaton()
        for token, number in vocabulary.items():
            if end_of_word and token.endswith(end_of_word):
                token = token[: -len(end_of_word)] + _END
            self._length[number] = len(token)
            self._tokens.add_word(token, (len(token), number))
        self._tokens.make_automaton()
        self._edges: tuple[dict, dict] = ({}, {})
        self._fits: dict[int, bool] = {}  # by both numbers in one, which takes less memory than a pair

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The pieces at one side of a token, smallest first, each with the rank of the merge that ends it."""
        found = self._edges[side].get(token)
        if found is None:
            found, piece, ended = [], token, math.inf
            while piece is not None:
                found.append((piece, ended))
                parts = self._parts.get(piece)
                ended = self._rank[parts] if parts else 0
                piece = parts[side] if parts else None
            found.reverse()
            self._edges[side][token] = found
        return found

    def fits(self, left: int, right: int) -> bool:
        """Whether encoding the two tokens' joined text gives these two tokens again."""
        if len(self._fits) > REMEMBERED_WORDS:
            self._fits.clear()
        known = self._fits[left << 32 | right] = self._replay(self._edge(left, 1), self._edge(right, 0))
        return known

    def _replay(self, lefts: list[tuple[int, float]], rights: list[tuple[int, float]]) -> bool:
        i = j = 0
        while True:
            (left, left_ends), (right, right_ends) = lefts[i], rights[j]
            rank = self._rank.get((left, right), math.inf)
            # Of equal merges, the one further left comes first.
            if rank < left_ends and rank <= right_ends and rank < math.inf:
                return False
            if left_ends == right_ends == math.inf:
                return True
            if left_ends <= right_ends:
                i += 1
            else:
                j += 1

    def encode(self, word: str) -> list[int]:
        if self._ends_words:
            word += _END
        last: list[int | None] = [None] * (len(word) + 1)
        last[0] = _START
        known = self._fits
        for end, (length, token) in self._tokens.iter(word):
            if last[end + 1] is None:
                before = last[end + 1 - length]
                if before is None:
                    continue
                if before != _START:
                    fit = known.get(before << 32 | token)
                    if not (self.fits(before, token) if fit is None else fit):
                        continue
                last[end + 1] = token
        ids, at = [], len(word)
        while at:
            token = last[at]
            if token is None:
                raise ValueError("the vocabulary lacks a token for one of the bytes")
            ids.append(token)
            at -= self._length[token]
        ids.reverse()
        return ids


class _Remembered(dict):
    """Little-endian 32-bit ids of each word seen lately."""

    def __init__(self, words: WordEncoder) -> None:
        self._words = words
        self._characters = {b: c for b, c in enumerate(byte_characters())}

    def __missing__(self, word: str) -> bytes:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        written = word.encode("utf-8", "surrogatepass").decode("latin-1").translate(self._characters)
        ids = self[word] = np.array(self._words.encode(written), "<u4").tobytes()
        return ids


class TextCodec:
    """Encodes and decodes whole texts as a tokenizer file in JSON describes."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self._ids = _Remembered(WordEncoder(model["vocab"], merges, model.get("end_of_word_suffix") or ""))
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special = {text: np.array([number], "<u4").tobytes() for text, number in added.items()}
        self._cut = regex.compile("(" + "|".join(map(regex.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        steps = [s["type"] for s in (spec["normalizer"] or {}).get("normalizers", [])]
        self._compose, self._lower = "NFC" in steps, "Lowercase" in steps
        splits = [s["pattern"]["Regex"] for s in (spec["pre_tokenizer"] or {}).get("pretokenizers", []) if s["type"] == "Split"]
        split = splits[0] if splits else BYTE_LEVEL_SPLIT
        self._find, self._find_latin = regex.compile(split).findall, latin_split(split).findall
        self._tokens = np.empty(max([*model["vocab"].values(), *added.values()]) + 1, object)
        for token, number in [*model["vocab"].items(), *added.items()]:
            self._tokens[number] = token
        self._joined = (spec["decoder"] or {}).get("type") == "ByteLevel"
        self._bytes = {ord(c): b for b, c in enumerate(byte_characters())}

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        if self._cut is None or "<|" not in text:
            return self._plain(text)
        return b"".join(self._special.get(part) or self._plain(part) for part in self._cut.split(text))

    def _plain(self, text: str) -> bytes:
        if self._compose:
            text = unicodedata.normalize("NFC", text)
        if self._lower:
            # A capital sigma at a word's end has no rule of its own here.
            text = text.replace("Σ", "σ").lower()
        try:
            text.encode("latin-1")
            words = self._find_latin(text)
        except UnicodeEncodeError:
            words = self._find(text)
        return b"".join(map(self._ids.__getitem__, words))

    def decode(self, ids: bytes) -> str:
        """The text of ids: joined bytes for a byte-level decoder, else tokens with spaces between."""
        tokens = self._tokens[np.frombuffer(ids, "<u4")].tolist()
        if not self._joined:
            return " ".join(tokens)
        return "".join(tokens).translate(self._bytes).encode("latin-1").decode("utf-8", "replace")


@lru_cache(maxsize=4)
def codec(path: str) -> TextCodec:
    """One codec for each file and process."""
    return TextCodec(path)


def encoded_batches(path: str, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, bytes]]:
    """doc_id and ids of each row; the columns are doc_id and text, and null text is empty."""
    encode = codec(path).encode
    for batch in batches:
        texts = batch.column(1)
        for row, doc_id in enumerate(batch.column(0).to_pylist()):
            yield doc_id, encode(texts[row].as_py() or "")


def encode_documents(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, ids (little-endian unsigned 32-bit integers) and decoded, a row for each row of docs.

    Whole texts are encoded; null counts as empty and gives no ids. decoded is
    the text that the ids stand for. Other columns are ignored. tokenizer: path
    of a tokenizer file that every executor can read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = codec(tokenizer).decode
        rows, size = [], 0
        for number, ids in encoded_batches(tokenizer, batches):
            rows.append((number, ids, decode(ids)))
            size += len(ids)
            if size > 1 << 22:
                yield _documents(rows)
                rows, size = [], 0
        if rows:
            yield _documents(rows)

    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return map_batches(texts, run, "doc_id long, ids binary, decoded string")


def _documents(rows: list[tuple]) -> pa.RecordBatch:
    numbers, ids, texts = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(numbers, pa.int64()), pa.array(ids, pa.binary()), pa.array(texts, pa.string())], names=["doc_id", "ids", "decoded"])
