"""Address verdicts, token alignment and phrases against brute force."""

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitalwave.llm import alignment, collocations, url_filter
from vitalwave.llm.byte_encoder import ByteLevelEncoder, PieceEncoder

BYTE_LEVEL = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

# Invented texts: null, empty, blank, other scripts, marks that a tokenizer uses itself, very long and repeated ones.
TEXTS = [
    None,
    "",
    " ",
    "The cat sat. The cat sat, the cat sat on the mat!",
    "naïve café 北京 😀😀 \t\n x",
    "a▁b <0x41> <s> <|endoftext|> </s>",
    "  two  spaces\r\nand\x00nul ",
    "wordpart " * 700,
    " " * 3000 + "end",
    "The cat sat. The cat sat, the cat sat on the mat!",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, ["en", None, "und"][k % 3]) for k, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("links", F.lit("a clashing name"))


RULES = [
    url_filter.Rule("com", "/", "allow"),
    url_filter.Rule("shop.com", "/en/", "block"),
    url_filter.Rule("www.shop.com", "/en/", "allow"),
    url_filter.Rule("net", "/es/", "block"),
]


@pytest.mark.parametrize(
    ("url", "host", "path", "rule"),
    [
        ("http://Shop.COM/en/Item?x=1", "shop.com", "/en/Item", "shop.com/en/"),
        ("https://m.www.shop.com/en/", "m.www.shop.com", "/en/", "www.shop.com/en/"),
        ("http://workshop.com/en/", "workshop.com", "/en/", "com/"),
        ("http://shop.com", "shop.com", "", None),
        ("http://shop.com#/en/", "shop.com", "", None),
        ("x://a.net/es/?b://c.com/", "a.net", "/es/", "net/es/"),
        ("http://a.net/es", "a.net", "/es", None),
        ("shop.com/en/", "", "", None),
        ("://", "", "", None),
        ("", "", "", None),
        (None, "", "", None),
    ],
)
def test_longest_rule_judges_an_address(spark, url, host, path, rule):
    pages = spark.createDataFrame([(1, url)], "page_id long, url string")
    row = url_filter.judge_urls(pages, RULES, url_filter.UrlModel(None, 0.0)).first()
    verdicts = {r.name: r.verdict for r in RULES}
    assert (row.host, row.path, row.rule, row.verdict) == (host, path, rule, verdicts.get(rule, "allow"))


def test_model_learns_which_addresses_to_block(spark):
    # Invented addresses: those to block sell pills or casino games.
    hosts = [(f"{word}{k}.example.org", bad) for k in range(60) for word, bad in (("garden-news", False), ("cheap-pills", True), ("history", False), ("casino-win", True))]
    table = spark.createDataFrame([(h, f"/{k % 7}/page", bad) for k, (h, bad) in enumerate(hosts)], "host string, path string, blocked boolean")
    model = url_filter.fit_urls(table.filter("cast(regexp_extract(host, '([0-9]+)', 1) as int) < 40").union(spark.createDataFrame([(None, "/", True)], table.schema)))
    pages = table.select(F.monotonically_increasing_id().alias("page_id"), F.concat(F.lit("http://"), "host", "path").alias("url"), "blocked")
    judged = url_filter.judge_urls(pages, [], model).join(pages, "page_id")
    assert judged.filter("(verdict = 'block') = blocked").count() == len(hosts)


def test_model_of_one_label_and_of_no_rows(spark):
    rows = spark.createDataFrame([("a.org", "/", True)], "host string, path string, blocked boolean")
    assert url_filter.fit_urls(rows) == url_filter.UrlModel(None, 1.0)
    assert url_filter.fit_urls(rows.limit(0)) == url_filter.UrlModel(None, 0.0)


def _ends(tokens):
    total, ends = 0, []
    for token in tokens:
        total += len(token)
        ends.append(total)
    return ends


def _aligned_by_sets():
    """Groups and links of TEXTS, from the sets of token ends."""
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(BYTE_LEVEL)
    library.encode_special_tokens = True
    a, b = ByteLevelEncoder(BYTE_LEVEL), PieceEncoder(PIECES)
    rows, pairs = [], Counter()
    for text in TEXTS:
        ids_a = library.encode(" " + text, add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        raw = (" " + text).encode() if text else b""
        if b"".join(a.tokens[k] for k in ids_a) != raw or b"".join(b.tokens[k] for k in ids_b) != raw:
            ids_a, ids_b = [], []
        ends_a, ends_b = _ends([a.tokens[k] for k in ids_a]), _ends([b.tokens[k] for k in ids_b])
        groups, links, i, j = [], [], 0, 0
        for end in sorted(set(ends_a) & set(ends_b)):
            p, q = ends_a.index(end) + 1, ends_b.index(end) + 1
            groups.append(",".join(map(str, ids_a[i:p])) + "|" + ",".join(map(str, ids_b[j:q])))
            links.append((ids_a[p - 1], ids_b[q - 1]))
            i, j = p, q
        pairs.update(links)
        rows.append((len(ids_a), len(ids_b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""))
    best = defaultdict(int)
    for (_, of_b), n in pairs.items():
        best[of_b] = max(best[of_b], n)
    return {
        k: (n_a, n_b, n_groups, len(links), sum(pairs[x] == best[x[1]] for x in links), sum(pairs[x] for x in links), digest)
        for k, (n_a, n_b, n_groups, links, digest) in enumerate(rows)
    }


def test_alignment_equals_common_token_ends(docs):
    found = {row.doc_id: tuple(row)[1:] for row in alignment.align_tokens(docs, BYTE_LEVEL, PIECES).collect()}
    assert found == _aligned_by_sets()
    assert found[5] == (0, 0, 0, 0, 0, 0, "")  # its own mark of a space can't be told from one


def test_alignment_of_an_empty_table(docs):
    assert alignment.align_tokens(docs.limit(0), BYTE_LEVEL, PIECES).count() == 0


@pytest.mark.parametrize("stretch", [1, 3, 512])
def test_lockstep_finds_all_common_ends(stretch):
    rng = np.random.default_rng(5)
    ends_a, ends_b, first = [], [], [0]
    base = 0
    for size in [1, 2, 40, 1, 300]:
        for ends in (ends_a, ends_b):
            ends.extend(base + np.union1d(rng.integers(1, size + 1, size // 2 + 1), [size]))
        base += size
        first.append(len(ends_a))
    a, b = np.array(ends_a), np.array(ends_b)
    cut_a, cut_b = alignment.lockstep_cuts(a, b, np.array(first), stretch)
    assert cut_a.tolist() == np.isin(a, b).tolist()
    assert cut_b.tolist() == np.isin(b, a).tolist()


def _phrases(rows, min_count, top, most):
    """Collocations of (text, lang) rows by plain counting."""
    import re

    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        small = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", small):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, most + 1):
                counts[lang].update(tuple(words[k : k + size]) for k in range(len(words) - size + 1))
    out = []
    for lang, found in counts.items():
        common = {p: a for p, a in found.items() if len(p) > 1 and a >= min_count}
        scored = []
        for p, a in common.items():
            score, k = min((2000000 * a // (found[p[:k]] + found[p[k:]]), k) for k in range(1, len(p)))
            inside = any(len(q) > len(p) and 100 * b >= 80 * a and any(q[i : i + len(p)] == p for i in range(len(q))) for q, b in common.items())
            if not inside:
                scored.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        out += [(lang, r, p.decode(), -a, left, right, totals[lang], -s) for r, (s, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def test_collocations_equal_plain_counting(spark):
    rng = np.random.default_rng(3)
    # Invented words of skewed frequency, with marks between some and fixed phrases among them.
    names = ["Ü", "the", "of", "new", "york", "city", "hall", "x-1", "é", "z"]
    rows = []
    for k in range(300):
        words = [names[min(int(rng.exponential(2.5)), 9)] + rng.choice(["", "", "", ",", "\n", "."]) for _ in range(rng.integers(0, 40))]
        rows.append((" ".join(words) + rng.choice(["", " New York City Hall", "\tin spite  of"]), [None, "und", "en"][k % 3]))
    rows += [(None, "en"), ("", None), ("only one text here", "fr"), ("a b c d " * 40, "de")]
    docs = spark.createDataFrame(rows, "text string, lang string").withColumn("phrase", F.lit(1)).repartition(5)
    for min_count, top, most in ((10, 1000, 4), (30, 7, 3)):
        found = collocations.mine_collocations(docs, min_count, most, top).collect()
        assert sorted(tuple(r) for r in found) == _phrases(rows, min_count, top, most)


def test_collocations_of_an_empty_table(spark):
    assert collocations.mine_collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_full_and_sparse_tiles_count_alike(monkeypatch):
    monkeypatch.setattr(collocations, "TILE", 16)
    monkeypatch.setattr(collocations, "RANKED", 64)
    rng = np.random.default_rng(1)
    units, words = (np.minimum(rng.exponential(9, 20000).astype(np.int64), 70) for _ in range(2))
    hashes = (units * 1000 + words).astype(np.uint64)
    positions, n = collocations.count_pairs(np.where(units < 64, units, -1), np.where(words < 64, words, -1), hashes)
    assert dict(zip(hashes[positions].tolist(), n.tolist(), strict=True)) == Counter(hashes.tolist())
