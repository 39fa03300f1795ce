"""Rows told apart by a long list of values."""

from __future__ import annotations

from pyspark.sql import functions as F

from vitalwave.llm.membership import maybe_listed, without_listed


def test_every_listed_value_is_marked_and_few_others(spark):
    rows = spark.range(40_000).select(F.col("id").alias("doc_id"), F.lit("clash").alias("bit"))
    listed = spark.range(0, 40_000, 3).toDF("value")
    marked = maybe_listed(rows, F.col("doc_id"), listed).filter("maybe_listed").select((F.col("doc_id") % 3 == 0).alias("right")).groupBy("right").count()
    counts = {r.right: r["count"] for r in marked.collect()}
    assert counts[True] == 13_334 and counts.get(False, 0) < 100


def test_listed_rows_go_and_rows_without_a_value_stay(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c"), (None, "d")], "doc_id long, text string")
    listed = spark.createDataFrame([(2,), (None,), (7,)], "doc_id long")
    left = without_listed(rows, "doc_id", listed)
    assert left.columns == rows.columns and sorted(r.text for r in left.collect()) == ["a", "d"]
    assert without_listed(rows, "doc_id", listed.limit(0)).count() == 4
