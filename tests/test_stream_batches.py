"""Streams take many files in one batch, and read what every batch needs only once."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from helpers import facts
from vitalwave.operators.stress import signal_minutes
from vitalwave.sources.tables import feature_rows
from vitalwave.streaming import jobs, pipelines


def _batches(out: str) -> list[str]:
    return [name for name in os.listdir(out) if name.startswith("batch=")]


@pytest.fixture()
def parts(spark, scratch):
    """Made-up samples of ten sessions in eight files."""
    rows = [(f"S{k % 10}", f"S{k % 10}_STRESS", f"2025-02-01 10:{k // 60:02}:{k % 60:02}", s, 0.8, "STRESS") for k in range(240) for s in ("EDA", "IBI")]
    facts(spark, rows).repartition(8).write.parquet(f"{scratch}/facts")
    return f"{scratch}/facts"


def test_small_files_share_a_batch(spark, scratch, parts):
    want = signal_minutes(feature_rows(spark.read.parquet(parts))).count()
    for name, stream, batches in (
        ("one", pipelines.measurement_stream(spark, parts), 1),
        ("many", pipelines.measurement_stream(spark, parts, batch_bytes=1), 8),
    ):
        pipelines.start_minute_stream(stream, f"{scratch}/{name}", f"{scratch}/{name}-progress").awaitTermination()
        assert len(_batches(f"{scratch}/{name}")) == batches
        assert pipelines.latest_versions(spark, f"{scratch}/{name}", jobs.MINUTE_KEYS).count() == want


@pytest.mark.parametrize(
    ("job", "start", "table"),
    [("stream_stress_indicators", "start_stress_stream", "measurements"), ("stream_exercise_zones", "start_zone_stream", "subject_info")],
)
def test_joined_table_is_computed_before_the_batches(spark, data_dir, monkeypatch, job, start, table):
    begin, joined = getattr(pipelines, start), []

    def watched(stream, static, *args):
        joined.extend(static.inputFiles())
        return begin(stream, static, *args)

    monkeypatch.setattr(pipelines, start, watched)
    assert getattr(jobs, job)(spark, f"{data_dir}/sf0.001").count() > 0
    assert joined and not [f for f in joined if table in f]


def test_beats_of_a_batch_are_stored_in_one_file_a_bucket(spark, scratch, parts):
    stream = pipelines.measurement_stream(spark, parts)
    pipelines.start_hrv_stream(stream, f"{scratch}/beats", f"{scratch}/out", f"{scratch}/progress").awaitTermination()
    stored = spark.read.parquet(f"{scratch}/beats")
    assert stored.count() == 240
    assert stored.groupBy("batch", "_bucket").agg(F.count_distinct("_metadata.file_path").alias("files")).filter("files > 1").isEmpty()
