"""Text quality from how well two compression dictionaries fit a text.

One zstandard dictionary is built from good documents and one from bad ones.
Each document is compressed with both, in pieces, so that the dictionary rather
than the document itself explains most of what is saved. The difference of the
two sizes, relative to their sum, tells which kind of text it resembles.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalwave.llm.labels import chance, fit_logistic, label_counts, labelled_sample
from vitalwave.llm.storage import map_batches, stored
from vitalwave.llm.words import text_buffer

PIECE_BYTES = 1024
LEVEL = 3


@dataclass
class QualityModel:
    good: bytes
    bad: bytes
    beta: np.ndarray

    def __getstate__(self) -> dict:
        return {"good": self.good, "bad": self.bad, "beta": self.beta}

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        made = []
        for content in (self.good, self.bad):
            words = zstandard.ZstdCompressionDict(content)
            words.precompute_compress(level=LEVEL)
            made.append(zstandard.ZstdCompressor(dict_data=words, write_content_size=False, write_checksum=False, write_dict_id=False))
        return made

    def sizes(self, text: memoryview) -> tuple[int, int]:
        """Bytes of the text when compressed with the good and with the bad dictionary."""
        good, bad = self._compressors
        pieces = [text[k : k + PIECE_BYTES] for k in range(0, len(text), PIECE_BYTES)]
        return sum(len(good.compress(p)) for p in pieces), sum(len(bad.compress(p)) for p in pieces)

    def scores(self, sizes: np.ndarray) -> np.ndarray:
        return chance(features(sizes) @ self.beta)


def features(sizes: np.ndarray) -> np.ndarray:
    """Columns for calibration from text bytes, good size and bad size.

    The difference counts less in a short text, and a text that shrinks to
    almost nothing repeats itself whichever dictionary is used.
    """
    length, good, bad = sizes.T.astype(float)
    difference = (bad - good) / np.maximum(good + bad, 1)
    long = np.log1p(length) / 10
    ratio = (good + bad) / (2 * np.maximum(length, 30))
    return np.column_stack((np.ones(len(length)), 10 * difference, 10 * difference * long, ratio, ratio * long, long))


def _sizes(model: QualityModel, column: pa.Array) -> np.ndarray:
    """Text bytes and both compressed sizes of each text."""
    data, offsets = text_buffer(column)
    view, edges = memoryview(data), offsets.tolist()
    return np.array([(b - a, *model.sizes(view[a:b])) for a, b in zip(edges[:-1], edges[1:], strict=True)], np.int64).reshape(-1, 3)


def _measure(model: QualityModel, extra: list[str]):
    """Text bytes and both sizes of each text, after its id and extra columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = _sizes(model, batch.column("text"))
            kept = [batch.column(name) for name in extra]
            if len(model.beta):
                yield pa.RecordBatch.from_arrays([*kept, pa.array(model.scores(sizes))], names=[*extra, "score"])
            else:
                yield pa.RecordBatch.from_arrays([*kept, *(pa.array(x) for x in sizes.T)], names=[*extra, "length", "good", "bad"])

    return run


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 4000, dictionary_bytes: int = 112_640) -> QualityModel:
    """Build both dictionaries and the calibration.

    Uses at most sample_rows labelled documents of each class. Two thirds of
    them supply up to three pieces each for the dictionaries; the others, which
    the dictionaries haven't seen, calibrate the score. Classes are weighted by
    their share among all labels. Without labels of both classes every text
    scores 0.5.
    """
    sample = stored(labelled_sample(docs, labels, "quality", sample_rows).withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(3))), "quality_sample")
    spots = [F.expr(f"substring(text, int(pmod(xxhash64(doc_id, {k}), greatest(1, length(text) - 1500))) + 1, 1500)") for k in range(3)]
    rows = sample.filter("part < 2").select("label", *spots).toPandas()
    pieces = {v: [p.encode() for r in rows[rows.label == v].itertuples(index=False) for p in dict.fromkeys(r[1:]) if p] for v in (0, 1)}
    if min(len(x) for x in pieces.values()) < 8:
        return QualityModel(b" " * 8, b" " * 8, np.zeros(6))
    words = [_dictionary(pieces[v], dictionary_bytes) for v in (1, 0)]
    model = QualityModel(*words, np.zeros(0))
    seen = map_batches(sample.filter("part = 2").select("label", "text"), _measure(model, ["label"]), "label int, length long, good long, bad long").toPandas()
    share = label_counts(labels, "quality")
    y = seen.label.to_numpy()
    weights = np.array([share[v] / max(1, (y == v).sum()) for v in y.tolist()])
    return QualityModel(*words, fit_logistic(features(seen[["length", "good", "bad"]].to_numpy()), y, weights * len(y) / weights.sum()))


def _dictionary(pieces: list[bytes], size: int) -> bytes:
    """A trained dictionary, or the pieces themselves where they are too few to train on."""
    try:
        return zstandard.train_dictionary(min(size, sum(map(len, pieces)) // 4), pieces).as_bytes()
    except zstandard.ZstdError:
        return b"".join(pieces)[:size]


def score_quality(docs: DataFrame, model: QualityModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id and score (the chance that the text is good), one row for each row of docs.

    Whole texts are compressed; null counts as empty, which gets the score that
    calibration gives to a text of no bytes. Other columns are ignored.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return map_batches(texts, _measure(model, ["doc_id"]), "doc_id long, score double")


def keep_good(docs: DataFrame, model: QualityModel, least: float = 0.3, text: str = "text") -> DataFrame:
    """The rows of docs, with all their columns, whose text scores at least least."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.scores(_sizes(model, batch.column(text))) >= least))

    return map_batches(docs, run, docs.schema)
