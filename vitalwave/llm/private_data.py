"""Personal data by patterns and a skip-chain conditional random field.

Patterns find addresses, numbers and cards that are written in full. The field
then looks at everything else in a document that resembles such data. Its nodes
are numbers and addresses in text order; neighbours are linked, and so are
distant mentions of the same number or address, however it is written. Loopy
message passing makes linked mentions agree, so a phone number that was found
once is also found where it lacks its country code. Numbers that stand side by
side, which the patterns read as one, are nodes of their own.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalwave.llm.storage import map_batches

KINDS = ("email", "ip", "card", "phone")
#: Labels of the field: not personal, then the kinds.
_LABELS = 1 + len(KINDS)

_AT_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DIGIT = re.compile("[0-9]")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile("[0-9]+")
_NOT_DIGIT = re.compile("[^0-9]+")
_MENTION = re.compile(r"(?<![0-9A-Za-z@.])(?:[+(]?[0-9][0-9 ().-]{5,}[0-9]|[A-Za-z0-9._%+-]{3,64}@[A-Za-z0-9.-]{2,64})(?![0-9A-Za-z@])")
#: What can stand side by side in a run of numbers: phone numbers with an area code, long numbers, and groups of four digits.
_AREA_PHONE = re.compile(r"(?<![0-9])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])")
_LONG = re.compile(r"(?<![0-9])[0-9]{16,}(?![0-9])")
_SOLID = re.compile(r"(?<![0-9])[0-9]{8,}(?![0-9])")
_FOURS = re.compile(r"(?<![0-9])[0-9]{4}(?:[ -][0-9]{4}(?![0-9])){3,}(?:[ -][0-9]{1,3}(?![0-9]))?")
_NUMBER = re.compile(r"[+(]?[0-9][0-9 ().-]{5,}[0-9]")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done = at = 0
    while found := _AT_HOST.search(text, at):
        start = found.start()
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start == found.start():  # nothing before the sign
            at = start + 1
            continue
        yield start, found.end()
        done = at = found.end()


def luhn(digits: str) -> bool:
    """Whether a number's check digit is right."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """Kind, start and end of all data that the patterns find, in that order."""
    found = [(0, *span) for span in _emails(text)] if "@" in text else []
    if _DIGIT.search(text):
        found += [(1, *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in m[0].split("."))]
        for match in _CARD.finditer(text):
            if match.end() - match.start() >= 16:
                digits = _NOT_DIGIT.sub("", match[0])
                if 16 <= len(digits) <= 19 and luhn(digits):
                    found.append((2, *match.span()))
        if "+" in text:
            found += [(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    return found


@dataclass
class PrivateDataField:
    """Weights of node features, of neighbouring labels, and of agreement between like mentions."""

    nodes: np.ndarray = field(default_factory=lambda: _first_weights())
    chain: np.ndarray = field(default_factory=lambda: np.zeros((_LABELS, _LABELS)))
    same: float = 6.0


#: Nine of a mention's form, and for each kind whether its pattern matches the mention by itself (for cards, with the right check digit).
_FEATURES = 9 + len(KINDS)
#: Log odds against personal data where no pattern matches the mention by itself: it takes a like mention to outweigh them.
_DOUBT = 4.0
#: Log odds for a kind whose pattern matches, before anything is learned.
_MATCH = 6.0


def _first_weights() -> np.ndarray:
    return np.vstack((np.zeros((_FEATURES - len(KINDS), _LABELS)), _MATCH * np.eye(_LABELS)[1:]))


def _key(mention: str) -> str:
    """Equal for mentions of the same number or address."""
    if "@" in mention:
        name, _, host = mention.lower().partition("@")
        return f"{name}@{host.split('.')[0]}"
    return _NOT_DIGIT.sub("", mention)[-10:]


def _cards(text: str, start: int, end: int) -> Iterator[tuple[int, int]]:
    """Cards written in groups of four digits, at either end of a row of such groups or next to another card."""
    for row in _FOURS.finditer(text, start, end):
        groups = [m.span() for m in _DIGITS.finditer(text, *row.span())]
        low, high = 0, len(groups)
        while high - low >= 4:
            tail = groups[high - 1][1] - groups[high - 1][0] < 4  # a longer card's last digits
            for first, stop in ((low, low + 4), (high - 4 - tail, high), (high - 4 - tail, high - tail)):
                if first >= low and luhn(_NOT_DIGIT.sub("", text[groups[first][0] : groups[stop - 1][1]])):
                    yield groups[first][0], groups[stop - 1][1]
                    low, high = (stop, high) if first == low else (low, first)
                    break
            else:
                break


def _matched(text: str, start: int, end: int) -> Iterator[tuple[int, int]]:
    """What the patterns find in a part of the text by itself, such as a number with its country code in any groups."""
    return ((start + a, start + b) for _, a, b in base_spans(text[start:end]))


def _each(pattern: re.Pattern):
    return lambda text, start, end: (m.span() for m in pattern.finditer(text, start, end))


def _gaps(start: int, end: int, taken: Iterable[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """What taken spans leave of a span."""
    for a, b in sorted(taken):
        if start < a:
            yield start, a
        start = max(start, b)
    if start < end:
        yield start, end


def _numbers(text: str, start: int, end: int) -> Iterator[tuple[int, int]]:
    """The separate numbers of a run of digits and punctuation."""
    rests = [(start, end)]
    for find in (_each(_AREA_PHONE), _each(_LONG), _cards, _matched, _each(_SOLID)):
        left = []
        for a, b in rests:
            found = list(find(text, a, b))
            yield from found
            left += _gaps(a, b, found)
        rests = left
    for a, b in rests:
        if match := _NUMBER.search(text, a, b):
            yield match.span()


def _mentions(text: str, base: list[tuple[int, int, int]]):
    """Spans, keys, features and known labels of everything that resembles personal data."""
    label_at = sorted((start, end, kind) for kind, start, end in base)
    spans = [(start, end, kind + 1) for start, end, kind in label_at]
    starts = np.array([s[0] for s in label_at], np.int64)
    ends = np.maximum.accumulate(np.array([s[1] for s in label_at], np.int64))
    for match in _MENTION.finditer(text):
        start, end = match.span()
        first, last = np.searchsorted(ends, start, "right"), np.searchsorted(starts, end)
        known = [(a, b) for a, b, _ in label_at[max(0, first - 1) : last] if a < end and start < b]
        if "@" not in match[0]:
            spans += [(a, b, 0) for rest in _gaps(start, end, known) for a, b in _numbers(text, *rest)]
        elif not known:
            spans.append((start, end, 0))
    spans.sort()
    words = [text[a:b] for a, b, _ in spans]
    digits = [len(_NOT_DIGIT.sub("", w)) for w in words]
    forms = [(1, "@" in w, d < 8, 8 <= d < 16, d >= 16, "." in w, " " in w, "-" in w, "(" in w) for w, d in zip(words, digits, strict=True)]
    whole = [{label - 1} if label else {k for k, a, b in base_spans(w) if b - a == len(w)} for w, (_, _, label) in zip(words, spans, strict=True)]
    features = np.array([(*f, *(k in kinds for k in range(len(KINDS)))) for f, kinds in zip(forms, whole, strict=True)], float).reshape(-1, _FEATURES)
    return spans, [_key(w) for w in words], features, np.array([s[2] for s in spans], np.int64)


def _skips(keys: list[str]) -> np.ndarray:
    """Each mention with the last one before it that has the same key."""
    last: dict[str, int] = {}
    pairs = []
    for k, key in enumerate(keys):
        if key in last:
            pairs.append((last[key], k))
        last[key] = k
    return np.array(pairs, np.int64).reshape(-1, 2)


def _matches(features: np.ndarray) -> np.ndarray:
    """Whether a pattern matches the mention by itself."""
    return features[:, -len(KINDS) :].any(axis=1)


def beliefs(model: PrivateDataField, features: np.ndarray, labels: np.ndarray, skips: np.ndarray, rounds: int = 12) -> np.ndarray:
    """Chances of each label for each mention, after loopy message passing."""
    n = len(features)
    own = features @ model.nodes
    own[~_matches(features), 1:] -= _DOUBT
    own[labels > 0] = -30.0
    own[labels > 0, labels[labels > 0]] = 0.0
    steps = np.column_stack((np.arange(n - 1), np.arange(1, n)))
    edges = np.concatenate((steps, skips))
    tables = np.concatenate((np.broadcast_to(model.chain, (len(steps), _LABELS, _LABELS)), np.broadcast_to(model.same * np.eye(_LABELS), (len(skips), _LABELS, _LABELS))))
    source, target = np.concatenate((edges, edges[:, ::-1])).T
    tables = np.concatenate((tables, tables.transpose(0, 2, 1)))
    back = np.concatenate((np.arange(len(edges), 2 * len(edges)), np.arange(len(edges))))
    messages = np.zeros((len(source), _LABELS))
    total = own.copy()
    for _ in range(rounds):
        sent = (total[source] - messages[back])[:, :, None] + tables
        top = sent.max(axis=1)
        new = top + np.log(np.exp(sent - top[:, None, :]).sum(axis=1))
        messages = 0.5 * messages + 0.5 * (new - new.max(axis=1, keepdims=True))
        total = own.copy()
        np.add.at(total, target, messages)
    chances = np.exp(total - total.max(axis=1, keepdims=True))
    return chances / chances.sum(axis=1, keepdims=True)


def all_spans(text: str, model: PrivateDataField) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """What the patterns find, and what the field adds."""
    base = base_spans(text)
    if "@" not in text and not _DIGIT.search(text):
        return base, []
    spans, keys, features, labels = _mentions(text, base)
    if (labels > 0).all():
        return base, []
    chances = beliefs(model, features, labels, _skips(keys))
    best = chances.argmax(axis=1)
    added = [(int(best[k]) - 1, a, b) for k, (a, b, label) in enumerate(spans) if not label and best[k]]
    return base, added


def fit_private_data(docs: DataFrame, sample_rows: int = 4000, doc_id: str = "doc_id", text: str = "text") -> PrivateDataField:
    """Learn the field from what the patterns find in at most sample_rows documents that hold digits or addresses."""
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).filter(F.col("text").rlike("[0-9@]"))
    # At most sample_rows ids.
    picked = F.broadcast(rows.select("doc_id").orderBy(F.xxhash64("doc_id")).limit(sample_rows))
    schema = "kind int, a int, b int, n long, " + ", ".join(f"f{k} int" for k in range(_FEATURES))
    counts = map_batches(rows.join(picked, "doc_id", "left_semi").select("text"), _lessons, schema)
    names = [c for c in counts.columns if c != "n"]
    table = counts.groupBy(*names).agg(F.sum("n").alias("n")).toPandas()  # bounded by features times labels
    mentions, steps, skips = (table[table.kind == k] for k in range(3))
    model = PrivateDataField()
    if not len(mentions):
        return model
    x, y, n = mentions[[f"f{k}" for k in range(_FEATURES)]].to_numpy(float), mentions.a.to_numpy(), mentions.n.to_numpy(float)
    aim = np.eye(_LABELS)[y]
    for _ in range(500):
        scores = x @ model.nodes
        chances = np.exp(scores - scores.max(axis=1, keepdims=True))
        chances /= chances.sum(axis=1, keepdims=True)
        model.nodes += 0.5 * (x.T @ ((aim - chances) * n[:, None]) / n.sum() - 1e-3 * model.nodes)
    seen = np.ones((_LABELS, _LABELS))
    np.add.at(seen, (steps.a.to_numpy(), steps.b.to_numpy()), steps.n.to_numpy(float))
    chance = np.outer(seen.sum(axis=1), seen.sum(axis=0)) / seen.sum()
    model.chain = np.clip(np.log(seen / chance), -1, 1)
    agree = skips[skips.a == skips.b].n.sum()
    model.same = float(np.clip(np.log((agree + 20) / (skips.n.sum() - agree + 0.05)), 0, 10))
    return model


def _lessons(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of labelled mentions (kind 0), neighbouring labels (1) and labels of like mentions (2)."""
    for batch in batches:
        counts: dict[tuple, int] = {}
        none = (0,) * _FEATURES
        for value in batch.column(0):
            text = value.as_py() or ""
            _, keys, features, labels = _mentions(text, base_spans(text))
            skips = _skips(keys)
            found = {key for key, label in zip(keys, labels.tolist(), strict=True) if label}
            # What a pattern matches by itself, or what is like a found mention, isn't known to be harmless.
            unsure = _matches(features)
            rows = [(0, int(b), 0, *map(int, f)) for f, b, key, u in zip(features, labels, keys, unsure, strict=True) if b or not (u or key in found)]
            rows += [(1, int(a), int(b), *none) for a, b in zip(labels[:-1], labels[1:], strict=True)]
            rows += [(2, int(labels[a]), int(labels[b]), *none) for a, b in skips if labels[a] and labels[b]]
            for row in rows:
                counts[row] = counts.get(row, 0) + 1
        if counts:
            columns = list(zip(*((*row[:3], n, *row[3:]) for row, n in counts.items()), strict=True))
            kinds = [pa.int32()] * 3 + [pa.int64()] + [pa.int32()] * _FEATURES
            names = ["kind", "a", "b", "n", *(f"f{k}" for k in range(_FEATURES))]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names=names)


def find_private_data(docs: DataFrame, model: PrivateDataField, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id and spans, one row for each row of docs.

    Each span has kind, start, end (characters, end exclusive) and base (true
    where a pattern matches), ordered by kind and start. Whole texts are read;
    null and empty texts have no spans. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("base", pa.bool_())])
        for batch in batches:
            rows = []
            for value in batch.column(1):
                base, added = all_spans(value.as_py() or "", model)
                tagged = sorted([(*s, True) for s in base] + [(*s, False) for s in added])
                rows.append([{"kind": KINDS[k], "start": a, "end": b, "base": sure} for k, a, b, sure in tagged])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(span))], names=["doc_id", "spans"])

    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return map_batches(texts, run, "doc_id long, spans array<struct<kind: string, start: long, end: long, base: boolean>>")


def redact(docs: DataFrame, model: PrivateDataField, text: str = "text") -> DataFrame:
    """docs with each span of the text column replaced by its kind in brackets; all else stays."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(text)
            texts = [value if value is None else _redacted(value, model) for value in batch.column(at).to_pylist()]
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return map_batches(docs, run, docs.schema)


def _redacted(text: str, model: PrivateDataField) -> str:
    base, added = all_spans(text, model)
    parts, done = [], 0
    for start, end, kind in sorted((a, -b, k) for k, a, b in base + added):
        end = -end
        if end <= done:
            continue
        parts += [text[done : max(start, done)], f"[{KINDS[kind]}]" if start >= done else ""]
        done = end
    return "".join([*parts, text[done:]])
