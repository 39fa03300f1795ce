"""Streaming jobs over one study folder, run until every file has arrived.

Each job starts its query with an available-now trigger, waits for it to
finish, and returns the current result table as a batch DataFrame. Progress
and output live in ``target``: a later run with the same folder resumes there
and reads only new files. Without one, a run starts afresh under the shared
checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitalwave.plans.inputs import StudyInputs, SummedInputs
from vitalwave.session import fresh_shared_dir
from vitalwave.sinks.storage import materialize
from vitalwave.sources.tables import table_path
from vitalwave.streaming import pipelines

MINUTE_KEYS = ["subject_id", "session_id", "session_type", "window_start"]


def _stream(spark: SparkSession, root: str) -> DataFrame:
    return pipelines.measurement_stream(spark, table_path(root, "measurements"))


def stream_exercise_zones(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    s = StudyInputs(spark, root)
    run = target or fresh_shared_dir(spark, "stream_exercise_zones")
    # Every batch joins the subjects, so the sheet is cleaned once and stored.
    subjects = materialize(s.subjects, fresh_shared_dir(spark, "subjects"))
    q = pipelines.start_zone_stream(_stream(spark, root), subjects, f"{run}/out", f"{run}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{run}/out")


def stream_signal_minutes(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    StudyInputs(spark, root)
    run = target or fresh_shared_dir(spark, "stream_signal_minutes")
    q = pipelines.start_minute_stream(_stream(spark, root), f"{run}/out", f"{run}/checkpoint")
    q.awaitTermination()
    return pipelines.latest_versions(spark, f"{run}/out", MINUTE_KEYS)


def stream_stress_indicators(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Stream minutes scored against baselines computed from the stored facts."""
    s = SummedInputs(spark, root)
    run = target or fresh_shared_dir(spark, "stream_stress_indicators")
    # Every batch joins the baselines, so they are computed once and stored.
    baselines = materialize(s.baselines, fresh_shared_dir(spark, "baselines"))
    q = pipelines.start_stress_stream(_stream(spark, root), baselines, f"{run}/out", f"{run}/checkpoint")
    q.awaitTermination()
    return pipelines.latest_versions(spark, f"{run}/out", MINUTE_KEYS)


def stream_hrv_metrics(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    StudyInputs(spark, root)
    run = target or fresh_shared_dir(spark, "stream_hrv_metrics")
    q = pipelines.start_hrv_stream(_stream(spark, root), f"{run}/beats", f"{run}/out", f"{run}/checkpoint")
    q.awaitTermination()
    return pipelines.current_hrv(spark, f"{run}/out")
