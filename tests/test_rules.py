"""Hand-computed cases for every segment and stress profile rule, and for a dominant subject."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import facts, subjects
from vitalwave.operators import segments, stress, zones
from vitalwave.sources.tables import feature_rows


@pytest.fixture(scope="module")
def segment_of(spark):
    """Segments of made-up profiles, all in one run: a name for each profile."""
    profiles = {
        "athlete": {"max_aerobic_intensity": 86.0, "avg_rmssd": 31.0, "pct_low_hrv": 0.9},
        "low_hrv": {"pct_low_hrv": 0.51, "avg_stress_level": 0.9},
        "low_rmssd": {"avg_rmssd": 19.9, "max_aerobic_intensity": 90.0},
        "stressed": {"avg_stress_level": 0.51, "avg_aerobic_hr": 100.0, "total_meps": 1.0},
        "often_stressed": {"pct_time_stressed": 0.61},
        "beginner": {"avg_aerobic_hr": 139.9, "total_meps": 99.9, "total_aerobic_minutes": 30.0},
        "active": {"avg_aerobic_hr": 139.9, "total_meps": 100.0, "total_aerobic_minutes": 20.1},
        "at_all_limits": {
            "max_aerobic_intensity": 85.0, "avg_rmssd": 20.0, "pct_low_hrv": 0.5, "avg_stress_level": 0.5,
            "pct_time_stressed": 0.6, "avg_aerobic_hr": 140.0, "total_meps": 100.0, "total_aerobic_minutes": 20.0,
        },
    }
    schema = "subject_id string, " + ", ".join(f"{c} double" for c in segments.PROFILE_METRICS)
    rows = spark.createDataFrame([(name, *(p.get(c) for c in segments.PROFILE_METRICS)) for name, p in profiles.items()], schema)
    found = segments.user_segments(subjects(spark, [(name, 30) for name in profiles]), rows)
    return {r.subject_id: r.user_segment for r in found.collect()}


@pytest.mark.parametrize(
    ("profile", "segment"),
    [
        ("athlete", "ATHLETE"),
        ("low_hrv", "RECOVERY_FOCUSED"),
        ("low_rmssd", "RECOVERY_FOCUSED"),
        ("stressed", "STRESS_MANAGEMENT"),
        ("often_stressed", "STRESS_MANAGEMENT"),
        ("beginner", "BEGINNER"),
        ("active", "ACTIVE"),
        ("at_all_limits", "CASUAL"),
    ],
)
def test_segment_rules(segment_of, profile, segment):
    assert segment_of[profile] == segment


def test_stress_profile_rules(spark):
    cases = [
        (0.51, 0.9, 0.9, 0.0, 1.0, "FAST_REACTOR"),
        (0.5, 0.71, 0.9, 0.0, 1.0, "HIGH_REACTOR"),
        (0.5, 0.7, 0.31, 0.0, 1.0, "VARIABLE_REACTOR"),
        (0.5, 0.7, 0.3, 0.69, 1.0, "GOOD_RECOVERER"),
        (0.5, 0.7, 0.3, 0.71, 1.0, "MODERATE_REACTOR"),
        (None, None, None, None, None, "MODERATE_REACTOR"),
    ]
    rows = spark.createDataFrame(cases, "early double, peak double, sd double, late double, mean double, expected string")
    found = rows.select("expected", stress.stress_profile_type(*(F.col(c) for c in ("early", "peak", "sd", "late", "mean"))).alias("got"))
    assert [r.got for r in found.collect()] == [case[-1] for case in cases]


def test_zones_of_a_dominant_subject_are_spread(spark):
    # Made-up heart rates: one subject holds nearly all of them.
    rows = [("S000", f"S000_AEROBIC_{k % 3}", f"2025-02-01 10:{k // 60:02d}:{k % 60:02d}", "HR", 100.0 + k % 80, "AEROBIC") for k in range(1800)]
    rows += [("S01", "S01_AEROBIC", "2025-02-01 10:00:00", "HR", 120.0, "AEROBIC")]
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "8"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = zones.exercise_zones(feature_rows(facts(spark, rows)), subjects(spark, [("S000", 20), ("S01", 30)]))
        tasks = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(tasks) == 1801 and max(tasks) < 900
