"""Verdicts on web addresses: listed rules first, then a logistic regression.

The regression works on hashed character n-grams of host and path and is trained from a
small table of labelled addresses. All of it runs as SQL functions and Spark's own
learning library, without Python on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalwave.llm.storage import stored

#: Characters of an n-gram; ``^`` and ``$`` mark both ends of a host or path.
GRAM_CHARS = 4
#: N-grams are hashed to this many weights.
BUCKETS = 1 << 14

_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class Rule:
    """A verdict for a host, its subdomains, and all paths that start alike."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """A regression, or the chance that stands for one where all labels were the same."""

    regression: LogisticRegressionModel | None
    constant: float


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host and path of an address; both empty for null or without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.coalesce(F.regexp_extract(url, parts, 1), F.lit(""))
    return F.translate(host, _LETTERS, _LETTERS.lower()), F.coalesce(F.regexp_extract(url, parts, 2), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: list[Rule]) -> tuple[Column, Column]:
    """Name and verdict of the longest rule that fits, both null without one."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.name), len(r.host), r.name)):
        of_host = (host == rule.host) | F.endswith(host, F.lit("." + rule.host))
        fits = of_host & F.startswith(path, F.lit(rule.path))
        name = F.when(fits, F.lit(rule.name)).otherwise(name)
        verdict = F.when(fits, F.lit(rule.verdict)).otherwise(verdict)
    return name, verdict


def _grams(host: Column, path: Column) -> Column:
    """All n-grams, marked as the host's or the path's."""

    def of(text: Column, part: str) -> Column:
        # A look-ahead matches at every character, so the n-grams overlap.
        found = F.regexp_extract_all(F.concat(F.lit("^"), text, F.lit("$")), F.lit(f"(?s)(?=(.{{{GRAM_CHARS}}}))"), F.lit(1))
        return F.transform(found, lambda gram: F.concat(F.lit(part), gram))

    return F.concat(of(host, "host "), of(path, "path "))


def _hashed(rows: DataFrame) -> DataFrame:
    """rows with the numbers of their hashed n-grams in the column features."""
    grams = rows.withColumn("grams", _grams(F.col("host"), F.col("path")))
    return HashingTF(numFeatures=BUCKETS, inputCol="grams", outputCol="features").transform(grams).drop("grams")


def fit_urls(labelled: DataFrame, rows: int = 2000, ridge: float = 0.01) -> UrlModel:
    """Train on a table of addresses: columns host, path and blocked (boolean).

    At most rows distinct addresses of each label are used, in the order of a
    hash. Rows with a null are left out. With one label only, every address gets
    that label; without rows, none is blocked.
    """
    known = labelled.select("host", "path", "blocked").dropna().distinct()
    order = [F.xxhash64("host", "path"), "host", "path"]
    picked = [known.filter(F.col("blocked") == value).orderBy(*order).limit(rows) for value in (True, False)]
    examples = stored(picked[0].union(picked[1]).select("host", "path", F.col("blocked").cast("double").alias("label")), "labelled_urls")
    labels = {row.label for row in examples.select("label").distinct().collect()}
    if len(labels) < 2:
        return UrlModel(None, max(labels, default=0.0))
    regression = LogisticRegression(regParam=ridge, maxIter=25, featuresCol="features", labelCol="label")
    return UrlModel(regression.fit(_hashed(examples)), 0.0)


def _chances(parts: DataFrame, model: UrlModel) -> DataFrame:
    """parts with the chance that each address is one to block, as score."""
    if model.regression is None:
        return parts.withColumn("score", F.lit(model.constant))
    return model.regression.transform(_hashed(parts)).withColumn("score", vector_to_array("probability")[1])


def judge_urls(pages: DataFrame, rules: list[Rule], model: UrlModel, page_id: str = "page_id", url: str = "url") -> DataFrame:
    """``allow`` or ``block`` for every row: the longest fitting rule's verdict, else the model's.

    Returns page_id, host, path, rule (null if none fits), verdict and score (the
    model's chance of ``block``). A null address, or one without ``://``, has an
    empty host and path and is judged by the model. Repeated rows are all
    judged, other columns are ignored, and an empty table gives an empty result.
    """
    host, path = host_and_path(F.col(url))
    parts = pages.select(F.col(page_id).alias("page_id"), host.alias("host"), path.alias("path"))
    name, verdict = fitting_rule(F.col("host"), F.col("path"), rules)
    scored = _chances(parts.select("*", name.alias("rule"), verdict.alias("ruled")), model)
    judged = F.coalesce("ruled", F.when(F.col("score") > 0.5, F.lit("block")).otherwise(F.lit("allow")))
    return scored.select("page_id", "host", "path", "rule", judged.alias("verdict"), "score")


def labels_by_rules(pages: DataFrame, rules: list[Rule], url: str = "url") -> DataFrame:
    """The addresses that a rule judges, as a labelled table for fit_urls."""
    host, path = host_and_path(F.col(url))
    parts = pages.select(host.alias("host"), path.alias("path"))
    _, verdict = fitting_rule(F.col("host"), F.col("path"), rules)
    return parts.select("host", "path", (verdict == "block").alias("blocked")).filter("blocked is not null")
