"""Exercise heart-rate zones and per-session zone time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalwave.functions.numeric import round_half_away, safe_div
from vitalwave.schemas import EXERCISE_TYPES

MIN_HR = 40.0
MAX_HR = 220.0
# Parts that one subject's samples are dealt to when they are joined.
SUBJECT_PARTS = 16

# Training zones by heart rate over the age-predicted maximum: upper bounds of
# zones 0 to 4, zone 5 above the last.
ZONE_BOUNDS = [0.5, 0.6, 0.7, 0.8, 0.9]
ZONE_NAMES = [
    "ZONE_0_RECOVERY",
    "ZONE_1_EASY",
    "ZONE_2_MODERATE",
    "ZONE_3_HARD",
    "ZONE_4_VERY_HARD",
    "ZONE_5_MAXIMUM",
]
# Metabolic zones by heart rate as a percentage of the maximum.
METABOLIC_BOUNDS = [70.0, 85.0, 90.0]
METABOLIC_NAMES = ["AEROBIC_LOW", "AEROBIC_MODERATE", "AEROBIC_HIGH", "ANAEROBIC"]


def _banded(x: F.Column, bounds: list[float], values: list) -> F.Column:
    """First band whose upper bound exceeds ``x``; a NULL ``x`` takes the last."""
    out = None
    for bound, value in zip(bounds, values):
        out = (out.when if out is not None else F.when)(x < F.lit(bound), F.lit(value))
    return out.otherwise(F.lit(values[-1]))


def training_zone(ratio: F.Column) -> F.Column:
    return _banded(ratio, ZONE_BOUNDS, ZONE_NAMES)


def zone_points(ratio: F.Column) -> F.Column:
    """Effort points per minute: the zone number plus one."""
    return _banded(ratio, ZONE_BOUNDS, list(range(1, len(ZONE_NAMES) + 1))).cast("int")


def metabolic_zone(pct: F.Column) -> F.Column:
    return _banded(pct, METABOLIC_BOUNDS, METABOLIC_NAMES)


def exercise_hr(m: DataFrame) -> DataFrame:
    """Exercise-session heart-rate rows with a plausible value."""
    return m.filter(
        (F.col("signal_type") == F.lit("HR"))
        & F.col("session_type").isin(EXERCISE_TYPES)
        & (F.col("value") >= F.lit(MIN_HR))
        & (F.col("value") <= F.lit(MAX_HR))
    )


def classify_zones(hr: DataFrame) -> DataFrame:
    """Zone columns for heart-rate rows that already carry ``age``."""
    max_hr = (F.lit(220) - F.col("age")).cast("long")
    ratio = safe_div(F.col("current_hr"), F.col("estimated_max_hr").cast("double"))
    pct = safe_div(F.lit(100.0) * F.col("current_hr"), F.col("estimated_max_hr").cast("double"))
    return (
        hr.withColumn("estimated_max_hr", max_hr)
        .withColumn("hr_percentage", pct)
        .withColumn("_ratio", ratio)
        .select(
            "subject_id",
            "session_id",
            "session_type",
            "measurement_timestamp",
            "current_hr",
            "age",
            "estimated_max_hr",
            "hr_percentage",
            training_zone(F.col("_ratio")).alias("training_zone"),
            zone_points(F.col("_ratio")).alias("effort_points_per_minute"),
            metabolic_zone(F.col("hr_percentage")).alias("metabolic_zone"),
        )
    )


def exercise_zones(m: DataFrame, subjects: DataFrame) -> DataFrame:
    """Classify each exercise heart-rate sample by the subject's age.

    ``m`` is feature rows. The optimizer broadcasts the subject table while it
    is small. Beyond that, each subject's samples are dealt to SUBJECT_PARTS
    parts, so one wearer with a large share of all rows doesn't fill one task.
    """
    part = F.pmod(F.xxhash64("session_id", "measurement_timestamp"), F.lit(SUBJECT_PARTS)).cast("int")
    hr = exercise_hr(m).select(
        "subject_id", "session_id", "session_type", "measurement_timestamp", F.col("value").alias("current_hr"), part.alias("_part")
    )
    ages = subjects.select("subject_id", "age", F.explode(F.sequence(F.lit(0), F.lit(SUBJECT_PARTS - 1))).alias("_part"))
    return classify_zones(hr.join(ages, ["subject_id", "_part"], "inner"))


def session_zone_summary(zones: DataFrame) -> DataFrame:
    """Seconds, minutes, effort points and heart rate per session and zone.

    Each heart-rate row counts as one second; points are summed as integers
    and divided once.
    """
    return zones.groupBy("subject_id", "session_id", "session_type", "training_zone").agg(
        F.count(F.lit(1)).alias("seconds_in_zone"),
        round_half_away(F.count(F.lit(1)) / F.lit(60.0), 2).alias("minutes_in_zone"),
        (F.sum("effort_points_per_minute") / F.lit(60.0)).alias("total_effort_points"),
        F.avg("current_hr").alias("avg_hr_in_zone"),
        F.avg("hr_percentage").alias("avg_hr_pct_in_zone"),
    )
