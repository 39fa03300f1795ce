"""Per-session performance cards and rankings built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalwave.functions.numeric import round_half_away, safe_div
from vitalwave.operators.moments import merged_deviation, merged_mean
from vitalwave.schemas import EXERCISE_TYPES


def _r1(c: F.Column) -> F.Column:
    return round_half_away(c, 1)


def session_performance(
    sessions: DataFrame,
    subjects: DataFrame,
    moments: DataFrame,
    zone_summary: DataFrame,
    stress: DataFrame,
    hrv: DataFrame,
) -> DataFrame:
    """Heart rate, effort, stress and HRV per session with one score.

    ``moments`` are the facts' minute moments. Each source is aggregated to one
    row per session first, then joined on session_id. Exercise sessions score
    min(100, points/2 + max HR %/2), NULL without heart rate; STRESS sessions
    score 100 - 100 x mean stress index, 100 without data.
    """
    hr = (
        moments.filter(F.col("signal_type") == "HR")
        .groupBy("session_id")
        .agg(
            merged_mean().alias("_avg_hr"),
            F.max("high").alias("_max_hr"),
            merged_deviation().alias("_hr_sd"),
        )
    )
    zones = zone_summary.groupBy("session_id").agg(
        F.sum("total_effort_points").alias("_meps"),
        F.sum("minutes_in_zone").alias("_active"),
        F.sum(F.when(F.col("training_zone") == "ZONE_5_MAXIMUM", F.col("minutes_in_zone"))).alias("_z5"),
    )
    st = stress.groupBy("session_id").agg(
        F.avg("stress_index").alias("_avg_idx"),
        F.max("stress_index").alias("_peak_idx"),
        (F.lit(100.0) * F.count_if(F.col("stress_state") == "STRESSED") / F.count(F.lit(1))).alias("_stressed"),
    )
    hv = hrv.groupBy("session_id").agg(F.avg("rmssd").alias("_rmssd"), F.avg("sdnn").alias("_sdnn"))

    base = sessions.select(
        "subject_id", "session_id", "session_type", "session_date", "duration_minutes"
    ).join(subjects.select("subject_id", "age", "gender"), "subject_id", "inner")
    j = (
        base.join(hr, "session_id", "left")
        .join(zones, "session_id", "left")
        .join(st, "session_id", "left")
        .join(hv, "session_id", "left")
    )
    est_max = (F.lit(220) - F.col("age")).cast("long")
    max_pct = safe_div(F.lit(100.0) * F.col("_max_hr"), est_max.cast("double"))
    meps = F.coalesce(F.col("_meps"), F.lit(0.0))
    exercise_score = F.when(max_pct.isNotNull(), F.least(F.lit(100.0), meps / F.lit(2.0) + max_pct / F.lit(2.0)))
    stress_score = F.lit(100.0) - F.lit(100.0) * F.coalesce(F.col("_avg_idx"), F.lit(0.0))
    score = F.when(F.col("session_type").isin(EXERCISE_TYPES), exercise_score).when(
        F.col("session_type") == "STRESS", stress_score
    )
    return j.select(
        "subject_id",
        "session_id",
        "session_type",
        "session_date",
        "duration_minutes",
        "age",
        "gender",
        est_max.alias("estimated_max_hr"),
        _r1(F.col("_avg_hr")).alias("avg_hr"),
        _r1(F.col("_max_hr")).alias("max_hr"),
        _r1(max_pct).alias("max_hr_pct"),
        _r1(F.col("_hr_sd")).alias("hr_variability"),
        meps.alias("total_meps"),
        F.coalesce(F.col("_active"), F.lit(0.0)).alias("active_minutes"),
        F.coalesce(F.col("_z5"), F.lit(0.0)).alias("max_zone_minutes"),
        round_half_away(F.col("_avg_idx"), 3).alias("avg_stress_index"),
        round_half_away(F.col("_peak_idx"), 3).alias("peak_stress_index"),
        _r1(F.col("_stressed")).alias("pct_time_stressed"),
        _r1(F.col("_rmssd")).alias("avg_rmssd"),
        _r1(F.col("_sdnn")).alias("avg_sdnn"),
        _r1(score).alias("performance_score"),
    )


def top_sessions(performance: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best scores, ties by session id."""
    return (
        performance.filter(F.col("performance_score").isNotNull())
        .orderBy(F.col("performance_score").desc(), F.col("session_id"))
        .limit(k)
        .select("subject_id", "session_id", "session_type", "session_date", "performance_score", "total_meps", "max_hr_pct")
    )


def effort_leaderboard(performance: DataFrame) -> DataFrame:
    """Lifetime effort points and sessions per subject, highest first."""
    return (
        performance.groupBy("subject_id")
        .agg(F.sum("total_meps").alias("lifetime_meps"), F.count(F.lit(1)).alias("sessions"))
        .orderBy(F.col("lifetime_meps").desc(), "subject_id")
    )


def session_effort_totals(zone_summary: DataFrame) -> DataFrame:
    """Effort points and minutes per exercise session, most points first."""
    return (
        zone_summary.groupBy("subject_id", "session_id", "session_type")
        .agg(F.sum("total_effort_points").alias("total_points"), F.sum("minutes_in_zone").alias("total_minutes"))
        .orderBy(F.col("total_points").desc(), "session_id")
    )
