"""Ids and bytes of the tokens of two kinds of tokenizer files, for use on executors."""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np

#: How byte-level vocabularies split a text before pairs are merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _shown_bytes() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(hidden)}


class ByteLevelEncoder:
    """Encodes with a byte-level BPE file whose ids are in the order of its merges.

    Special tokens that stand in a text are plain text.
    """

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as source:
            content = json.load(source)
        shown, special = _shown_bytes(), {t["content"] for t in content.get("added_tokens", [])}
        ranks = {bytes(shown[c] for c in token): k for token, k in content["model"]["vocab"].items() if token not in special}
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, k in ranks.items():
            self.tokens[k] = token
        self._path, self._slow = path, None
        self._fast = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._special = {t["content"]: t["id"] for t in content.get("added_tokens", [])}
        self._cut = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")") if special else None

    def encode(self, text: str) -> list[int]:
        try:
            return self._fast.encode_ordinary(text)
        except BaseException as problem:  # very long runs of white space end the split pattern's search
            if isinstance(problem, (KeyboardInterrupt, SystemExit, MemoryError)):
                raise
            return self._encode_slowly(text)

    def encode_with_special(self, text: str) -> list[int]:
        """Ids of a text in which special tokens stand for themselves."""
        if self._cut is None or not self._cut.search(text):
            return self.encode(text)
        ids = []
        for part in self._cut.split(text):
            ids += [self._special[part]] if part in self._special else self.encode(part)
        return ids

    def _encode_slowly(self, text: str) -> list[int]:
        if self._slow is None:
            from tokenizers import Tokenizer

            self._slow = Tokenizer.from_file(self._path)
            self._slow.no_truncation()
            self._slow.no_padding()
            self._slow.encode_special_tokens = True
        return self._slow.encode(text, add_special_tokens=False).ids


class PieceEncoder:
    """Encodes with a sentencepiece model, which puts a space before each text."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self._model = SentencePieceProcessor(model_file=path)
        pieces = [self._model.id_to_piece(k) for k in range(self._model.get_piece_size())]
        self.tokens = [
            bytes([int(p[3:5], 16)]) if self._model.is_byte(k) else p.replace("▁", " ").encode() for k, p in enumerate(pieces)
        ]

    def encode(self, text: str) -> list[int]:
        return self._model.encode(text, num_threads=1)


@lru_cache(maxsize=4)
def byte_level_encoder(path: str) -> ByteLevelEncoder:
    return ByteLevelEncoder(path)


@lru_cache(maxsize=4)
def piece_encoder(path: str) -> PieceEncoder:
    return PieceEncoder(path)


def joined(tokens: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All tokens' bytes in a row, and where each starts, with the end last."""
    return np.frombuffer(b"".join(tokens), np.uint8), np.concatenate(([0], np.cumsum([len(t) for t in tokens], dtype=np.int64)))


def gather(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The bytes of many slices of data, one after another."""
    ends = np.cumsum(lengths)
    if not len(ends):
        return data[:0]
    return data[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1])]
