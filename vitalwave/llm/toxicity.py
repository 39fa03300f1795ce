"""Toxic spans by a linear-chain conditional random field over words.

Labels exist only for whole documents. Words, and first letters of words, that
toxic documents use far more often than others mark their tokens as toxic in
those documents; the field learns from these labelled tokens. Most words carry
no such mark and all look alike to the field, so the stretch between two marked
words is one power of the transition matrix, and forward-backward visits marked
words only. The marginals give the spans and, together, the document's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalwave.llm.labels import chance, fit_logistic, label_counts, labelled_sample
from vitalwave.llm.storage import map_batches, stored
from vitalwave.llm.words import Words, blocks, mix

#: Sizes in bytes of the word beginnings that are features besides the word.
PREFIXES = (5, 6, 7, 8, 9, 10, 12)


@dataclass
class ToxicityModel:
    marks: np.ndarray  # sorted hashes of the marking features
    strength: np.ndarray  # log odds of each
    field: np.ndarray  # token bias, weight of a mark, its offset, stay toxic, become toxic
    beta: np.ndarray  # from marginals to the document's chance

    def tokens(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Marked words and the strength of each one's strongest mark."""
        best = np.full(len(words.hashes), -np.inf)
        for hashes in token_features(words):
            at = np.minimum(np.searchsorted(self.marks, hashes), max(0, len(self.marks) - 1))
            if len(self.marks):
                best = np.maximum(best, np.where(self.marks[at] == hashes, self.strength[at], -np.inf))
        found = np.flatnonzero(best > -np.inf)
        return found, best[found]


def token_features(words: Words) -> Iterator[np.ndarray]:
    yield words.hashes
    for size in PREFIXES:
        yield words.prefix_hashes(size)


def _powers(step: np.ndarray, gaps: np.ndarray) -> np.ndarray:
    """step**gap for a positive 2 x 2 matrix scaled to a largest eigenvalue of 1."""
    (a, b), (c, d) = step
    root = np.sqrt((a - d) ** 2 + 4 * b * c)
    small = (a + d - root) / 2
    lead = (step - small * np.eye(2)) / (1 - small)
    return lead + np.power(small, gaps)[..., None, None] * (np.eye(2) - lead)


def _potentials(field: np.ndarray) -> tuple[np.ndarray, float]:
    """The matrix that leads over one unmarked word, scaled, and the log of its scale."""
    bias, _, _, stay, enter = field
    step = np.array([[1.0, np.exp(enter + bias)], [1.0, np.exp(stay + bias)]])
    a, b, c, d = step.ravel()
    top = (a + d + np.sqrt((a - d) ** 2 + 4 * b * c)) / 2
    return step / top, np.log(top)


def _layout(text: np.ndarray, position: np.ndarray, strength: np.ndarray, lengths: np.ndarray):
    """Marked words as a matrix of texts by order: used, gaps before each, strengths, gap after the last."""
    counts = np.bincount(text, minlength=len(lengths))
    order = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    shape = (len(lengths), counts.max(initial=0))
    used, gaps, marks = np.zeros(shape, bool), np.zeros(shape, np.int64), np.zeros(shape)
    before = np.concatenate(([-1], position[:-1])) if len(text) else position
    used[text, order] = True
    gaps[text, order] = np.where(order == 0, position, position - before - 1)
    marks[text, order] = strength
    last = np.full(len(lengths), -1)
    np.maximum.at(last, text, position)
    return used, gaps, marks, lengths - 1 - last


def _mark_weight(field: np.ndarray, marks: np.ndarray) -> np.ndarray:
    return np.exp(np.clip(field[1] * marks + field[2], -30, 30))


def _forward(field: np.ndarray, used, gaps, marks, tail):
    """Log partition function of each text, and the scaled forward vectors after each marked word."""
    step, top = _potentials(field)
    state = np.tile([1.0, 0.0], (len(tail), 1))
    total = np.zeros(len(tail))
    seen = []
    for k in range(used.shape[1]):
        on = np.flatnonzero(used[:, k])
        moved = np.einsum("ni,nij->nj", state[on], _powers(step, gaps[on, k])) @ step
        moved[:, 1] *= _mark_weight(field, marks[on, k])
        norm = moved.sum(axis=1)
        state[on] = moved / norm[:, None]
        total[on] += np.log(norm) + (gaps[on, k] + 1) * top
        seen.append((on, state[on]))
    end = np.einsum("ni,nij->n", state, _powers(step, tail))
    return total + np.log(end) + tail * top, seen


def marginals(field: np.ndarray, used, gaps, marks, tail) -> np.ndarray:
    """The chance that each marked word is toxic, given its whole text."""
    step, _ = _potentials(field)
    _, seen = _forward(field, used, gaps, marks, tail)
    back = _powers(step, tail).sum(axis=2)
    out = np.zeros(used.shape)
    for k in reversed(range(used.shape[1])):
        on, state = seen[k]
        both = state * back[on]
        out[on, k] = both[:, 1] / both.sum(axis=1)
        ahead = back[on]
        ahead[:, 1] *= _mark_weight(field, marks[on, k])
        moved = np.einsum("nij,nj->ni", _powers(step, gaps[on, k]), ahead @ step.T)
        back[on] = moved / moved.sum(axis=1)[:, None]
    return out


def _label_score(field: np.ndarray, labels, used, gaps, marks, tail) -> np.ndarray:
    """Log score of the labelled sequence; unmarked words are labelled harmless."""
    bias, weight, offset, stay, enter = field
    on = used & labels
    after_toxic = np.zeros_like(on)
    after_toxic[:, 1:] = on[:, :-1] & (gaps[:, 1:] == 0)
    return (on * (bias + weight * marks + offset + np.where(after_toxic, stay, enter))).sum(axis=1)


def fit_field(labels: np.ndarray, layout, rounds: int = 60) -> np.ndarray:
    """Maximise the likelihood of the token labels, with a small penalty on large weights."""
    field = np.array([-4.0, 1.0, 0.0, 0.0, 0.0])

    def loss(f: np.ndarray) -> float:
        return float((_forward(f, *layout)[0] - _label_score(f, labels, *layout)).mean() + 1e-3 * (f**2).sum())

    now, pace = loss(field), 1.0
    for _ in range(rounds):
        slope = np.array([(loss(field + h) - loss(field - h)) / 2e-4 for h in 1e-4 * np.eye(5)])
        # Also steps back from where the loss overflows.
        while pace > 1e-6 and not (then := loss(field - pace * slope)) <= now - 0.3 * pace * (slope @ slope):
            pace /= 2
        if pace <= 1e-6:
            break
        field, now, pace = field - pace * slope, then, pace * 2
    return field


def _evidence(out: np.ndarray) -> np.ndarray:
    """Columns for calibration: the strongest word, and how many are expected."""
    return np.column_stack((np.ones(len(out)), out.max(axis=1, initial=0), np.log1p(out.sum(axis=1))))


def _text_layout(model: ToxicityModel, words: Words):
    at, strength = model.tokens(words)
    text = words.text_of_word()[at]
    return at, text, _layout(text, at - words.bounds[text], strength, np.diff(words.bounds))


def _features_of_labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each feature once for each text that has it, counted over a block of texts."""
    for batch in batches:
        label = np.asarray(batch.column("label"))
        for words in blocks(batch.column("text"), lower=True, letters=True):
            text = words.text_of_word()
            hashes = np.concatenate(list(token_features(words)))
            text = np.tile(text, 1 + len(PREFIXES))
            _, once = np.unique(mix(hashes + mix(text.astype(np.uint64) + np.uint64(1))), return_index=True)
            once = once[hashes[once] != 0]
            toxic = label[words.first + text[once]] == 1
            found, inverse = np.unique(hashes[once], return_inverse=True)
            bad = np.bincount(inverse, toxic, len(found)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(bad), pa.array(np.bincount(inverse, minlength=len(found)) - bad)], names=["feature", "bad", "fine"])


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 3000, marks: int = 4000, least_odds: float = 6.0, field_marks: int = 40) -> ToxicityModel:
    """Learn from at most sample_rows labelled documents of each class.

    Documents that begin alike count once, as copies would make chance words look
    telling. Two thirds choose the features that mark a token: those surely
    least_odds times as frequent in toxic documents, and of these the marks
    strongest. The others, in which chance marks are as rare as in new texts,
    calibrate the score. The field is fitted to the sampled texts with at most
    field_marks marked words, and then scores all texts. Without toxic documents
    every text scores near 0.
    """
    beginning = F.substring("text", 1, 40)
    drawn = labelled_sample(docs, labels, "toxic", sample_rows).withColumn("part", F.pmod(F.xxhash64(beginning), F.lit(3)))
    sample = stored(drawn.withColumn("beginning", beginning).dropDuplicates(["label", "beginning"]).drop("beginning"), "toxic_sample")
    sizes = {r["label"]: r["count"] for r in sample.filter("part < 2").groupBy("label").count().collect()}
    bad, fine = sizes.get(1, 0), sizes.get(0, 0)
    if not bad or not fine:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), np.zeros(5), np.array([8.0 if bad else -8.0, 0, 0]))
    counts = map_batches(sample.filter("part < 2").select("label", "text"), _features_of_labelled, "feature long, bad long, fine long").groupBy("feature").agg(F.sum("bad").alias("bad"), F.sum("fine").alias("fine"))
    # A standard error below what was counted, so that a few chance meetings aren't enough.
    odds = (F.greatest(F.col("bad") - F.sqrt("bad"), F.lit(0.01)) / bad) / ((F.col("fine") + 1) / fine)
    chosen = counts.filter(odds >= least_odds).select("feature", F.log(odds).alias("strength"))
    chosen = chosen.orderBy(F.desc("strength"), "feature").limit(marks).toPandas()
    keys = chosen.feature.to_numpy().astype(np.int64).view(np.uint64)
    order = np.argsort(keys)
    model = ToxicityModel(keys[order], chosen.strength.to_numpy()[order], np.zeros(5), np.zeros(3))
    found = map_batches(sample.select("label", "text", "part"), _marked(model), "label int, part long, words long, positions array<long>, strengths array<double>").toPandas()
    count = found.positions.map(len).to_numpy()
    text = np.repeat(np.arange(len(found)), count)
    layout = _layout(text, np.concatenate(found.positions.to_list()).astype(np.int64), np.concatenate(found.strengths.to_list()), found.words.to_numpy())
    y = found.label.to_numpy()
    brief = count <= field_marks
    width = int(count[brief].max(initial=0))
    small = tuple(x[brief][:, :width] if x.ndim == 2 else x[brief] for x in layout)
    model.field = fit_field((y[brief] == 1)[:, None] & small[0], small)
    unseen = found.part.to_numpy() == 2
    if len(set(y[unseen].tolist())) < 2:
        unseen[:] = True
    share = label_counts(labels, "toxic")
    weights = np.array([share[v] / (y[unseen] == v).sum() for v in y[unseen].tolist()])
    evidence = _evidence(marginals(model.field, *layout))[unseen]
    model.beta = fit_logistic(evidence, y[unseen], weights * len(weights) / weights.sum(), ridge=1e-2)
    return model


def _marked(model: ToxicityModel):
    """Each text's marked words, for training."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in blocks(batch.column("text"), lower=True, letters=True):
                at, strength = model.tokens(words)
                text = words.text_of_word()[at]
                edges = pa.array(np.searchsorted(text, np.arange(len(words) + 1)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("label").slice(words.first, len(words)),
                        batch.column("part").slice(words.first, len(words)),
                        pa.array(np.diff(words.bounds)),
                        pa.ListArray.from_arrays(edges, pa.array(at - words.bounds[text])),
                        pa.ListArray.from_arrays(edges, pa.array(strength)),
                    ],
                    names=["label", "part", "words", "positions", "strengths"],
                )

    return run


def _tag(model: ToxicityModel, least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in blocks(batch.column("text"), lower=True, letters=True):
                at, text, layout = _text_layout(model, words)
                out = marginals(model.field, *layout)
                toxic = out[layout[0]] >= least
                at, text = at[toxic], text[toxic]
                edges = pa.array(np.searchsorted(text, np.arange(len(words) + 1)).astype(np.int32))
                characters = np.concatenate(([0], np.cumsum((words.data & 0xC0) != 0x80)))
                base = characters[words.edges[:-1]][text]
                spans = pa.StructArray.from_arrays(
                    [pa.array(characters[words.starts[at]] - base), pa.array(characters[words.ends[at]] - base)], names=["start", "end"]
                )
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(words.first, len(words)), pa.array(chance(_evidence(out) @ model.beta)), pa.ListArray.from_arrays(edges, spans)],
                    names=["doc_id", "score", "spans"],
                )

    return run


def score_toxicity(docs: DataFrame, model: ToxicityModel, doc_id: str = "doc_id", text: str = "text", least: float = 0.5) -> DataFrame:
    """doc_id, score (the chance that the text is toxic) and spans, one row for each row of docs.

    spans: start and end, in characters, of each word that is toxic with a
    chance of at least least. Null texts count as empty and score like a text
    without any marked word. Other columns are ignored.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return map_batches(texts, _tag(model, least), "doc_id long, score double, spans array<struct<start: long, end: long>>")
