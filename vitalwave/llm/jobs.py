"""Named jobs over a folder of stored tables, one for each operator."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalwave.llm import (
    alignment,
    bpe,
    collocations,
    exact_dedup,
    knn,
    main_text,
    near_dedup,
    packing,
    passages,
    private_data,
    quality,
    toxicity,
    url_filter,
)
from vitalwave.llm.labels import held_out

#: Which addresses to read and which to leave out, by host and path.
URL_RULES = [
    url_filter.Rule("com", "/", "allow"),
    url_filter.Rule("example.com", "/en/", "block"),
    url_filter.Rule("www.example.com", "/en/", "allow"),
    url_filter.Rule("net", "/es/", "block"),
    url_filter.Rule("net", "/fr/", "block"),
]


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Documents that share at least 85 % of their three-word shingles."""
    return near_dedup.near_duplicates(_table(spark, root, "documents"), shingle_words=3, percent=85)


def exact_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Documents with the same text, white space aside."""
    return exact_dedup.exact_duplicates(_table(spark, root, "documents"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """The chance that each document is toxic, and its toxic words."""
    docs, labels = _table(spark, root, "documents"), _table(spark, root, "labels")
    return _judged(toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)), 0.5)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """The chance that each document is good text."""
    docs, labels = _table(spark, root, "documents"), _table(spark, root, "labels")
    return _judged(quality.score_quality(docs, quality.fit_quality(docs, labels)), 0.3)


def _judged(scores: DataFrame, least: float) -> DataFrame:
    others = [c for c in scores.columns if c not in ("doc_id", "score")]
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"), *others)


def token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Digests of each document's ids and of the text they decode to."""
    coded = bpe.encode_documents(_table(spark, root, "documents"), _tokenizer("word_bpe_49k.json"))
    length = (F.octet_length("ids") / 4).cast("long")
    return coded.select("doc_id", length.alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The place of every document in training sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, root, "documents"), _tokenizer("byte_bpe_50k.json"))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every fiftieth embedding, on components in 1/256 steps."""
    rows = _table(spark, root, "embeddings")
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(F.lit(256) * x.cast("double")))
    vectors = rows.filter(finite).select("vec_id", steps.alias("vector"))
    return knn.top_k(vectors, F.col("vec_id") % 50 == 0)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of each web page."""
    pages = _table(spark, root, "pages")
    texts = main_text.extract_main_text(pages, main_text.fit_page_weights(pages))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def passage_removals(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without the passages that appear earlier."""
    left = passages.remove_repeated_passages(_table(spark, root, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def private_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of personal data in each document."""
    docs = _table(spark, root, "documents")
    found = private_data.find_private_data(docs, private_data.fit_private_data(docs))
    base = F.filter("spans", lambda s: s["base"])
    kinds = F.transform(base, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in private_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def _listed(spans: Column) -> Column:
    """kind:start:end of each span, with commas between."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which pages' addresses to allow; those without a rule are judged by their likeness to those with one."""
    pages = _table(spark, root, "pages")
    return url_filter.judge_urls(pages, URL_RULES, url_filter.fit_urls(url_filter.labels_by_rules(pages, URL_RULES)))


def token_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of a byte-level and of a sentencepiece tokenizer line up in each document."""
    return alignment.align_tokens(_table(spark, root, "documents"), _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"))


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return collocations.mine_collocations(_table(spark, root, "documents"))
