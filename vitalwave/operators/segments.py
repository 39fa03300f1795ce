"""Subject profiles, user segments and their distribution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalwave.functions.numeric import round_half_away, safe_div

PROFILE_METRICS = [
    "avg_aerobic_hr",
    "max_aerobic_intensity",
    "total_aerobic_minutes",
    "avg_anaerobic_hr",
    "max_anaerobic_intensity",
    "total_anaerobic_minutes",
    "total_meps",
    "avg_rmssd",
    "avg_sdnn",
    "pct_good_recovery",
    "pct_low_hrv",
    "avg_stress_level",
    "pct_time_stressed",
]


def subject_profiles(zone_summary: DataFrame, hrv: DataFrame, stress: DataFrame) -> DataFrame:
    """Exercise, HRV and stress rollups per subject, NULL where a part is absent.

    The three inputs are tagged and unioned, then one grouped aggregate with
    conditional inputs builds every metric: one shuffle instead of three
    aggregates and two outer joins. Shares are 0-1.
    """
    z = zone_summary.select(
        "subject_id",
        F.lit("zone").alias("_src"),
        "session_type",
        F.col("avg_hr_in_zone").alias("_hr"),
        F.col("avg_hr_pct_in_zone").alias("_hr_pct"),
        F.col("minutes_in_zone").alias("_minutes"),
        F.col("total_effort_points").alias("_points"),
    )
    h = hrv.select(
        "subject_id",
        F.lit("hrv").alias("_src"),
        "rmssd",
        "sdnn",
        "hrv_category",
        "recovery_status",
    )
    s = stress.filter(F.col("session_type") == F.lit("STRESS")).select(
        "subject_id",
        F.lit("stress").alias("_src"),
        "stress_index",
        "stress_state",
    )
    rows = z.unionByName(h, allowMissingColumns=True).unionByName(s, allowMissingColumns=True)
    src = F.col("_src")
    is_zone, is_hrv, is_stress = src == "zone", src == "hrv", src == "stress"
    aer = is_zone & (F.col("session_type") == "AEROBIC")
    ana = is_zone & (F.col("session_type") == "ANAEROBIC")

    def share(part: F.Column, whole: F.Column) -> F.Column:
        return safe_div(F.count_if(part).cast("double"), F.count_if(whole).cast("double"))

    return rows.groupBy("subject_id").agg(
        F.avg(F.when(aer, F.col("_hr"))).alias("avg_aerobic_hr"),
        F.max(F.when(aer, F.col("_hr_pct"))).alias("max_aerobic_intensity"),
        F.sum(F.when(aer, F.col("_minutes"))).alias("total_aerobic_minutes"),
        F.avg(F.when(ana, F.col("_hr"))).alias("avg_anaerobic_hr"),
        F.max(F.when(ana, F.col("_hr_pct"))).alias("max_anaerobic_intensity"),
        F.sum(F.when(ana, F.col("_minutes"))).alias("total_anaerobic_minutes"),
        F.sum(F.when(aer | ana, F.col("_points"))).alias("total_meps"),
        F.avg(F.when(is_hrv, F.col("rmssd"))).alias("avg_rmssd"),
        F.avg(F.when(is_hrv, F.col("sdnn"))).alias("avg_sdnn"),
        share(is_hrv & (F.col("recovery_status") == "GOOD_RECOVERY"), is_hrv).alias("pct_good_recovery"),
        share(is_hrv & F.col("hrv_category").isin("LOW_HRV", "VERY_LOW_HRV"), is_hrv).alias("pct_low_hrv"),
        F.avg(F.when(is_stress, F.col("stress_index"))).alias("avg_stress_level"),
        share(is_stress & (F.col("stress_state") == "STRESSED"), is_stress).alias("pct_time_stressed"),
    )


def user_segment(p: dict[str, F.Column]) -> F.Column:
    """First matching segment rule; NULL metrics fail their tests."""
    return (
        F.when((p["max_aerobic_intensity"] > 85) & (p["avg_rmssd"] > 30), F.lit("ATHLETE"))
        .when((p["pct_low_hrv"] > 0.5) | (p["avg_rmssd"] < 20), F.lit("RECOVERY_FOCUSED"))
        .when((p["avg_stress_level"] > 0.5) | (p["pct_time_stressed"] > 0.6), F.lit("STRESS_MANAGEMENT"))
        .when((p["avg_aerobic_hr"] < 140) & (p["total_meps"] < 100), F.lit("BEGINNER"))
        .when(p["total_aerobic_minutes"] > 20, F.lit("ACTIVE"))
        .otherwise(F.lit("CASUAL"))
    )


def recommended_features(p: dict[str, F.Column]) -> F.Column:
    """Feature names that apply, in a fixed order, joined by ', '."""
    return F.concat_ws(
        ", ",
        F.when(p["avg_stress_level"] > 0.4, F.lit("Stress Tracking")),
        F.when(p["avg_rmssd"] < 25, F.lit("Recovery Coach")),
        F.when(p["total_meps"] > 200, F.lit("Performance Analytics")),
        F.when(p["avg_aerobic_hr"] < 120, F.lit("Beginner Programs")),
        F.when(p["pct_low_hrv"] > 0.3, F.lit("HRV Training")),
    )


SEGMENT_OUTPUT = [
    "avg_aerobic_hr",
    "max_aerobic_intensity",
    "total_meps",
    "avg_rmssd",
    "pct_low_hrv",
    "avg_stress_level",
    "pct_time_stressed",
]


def user_segments(subjects: DataFrame, profiles: DataFrame) -> DataFrame:
    """Every subject with a segment and recommendations.

    Rules see the NULL metrics; the output fills them with 0. The column
    ``pct_good_recovery`` (0 when absent) is kept for the distribution.
    """
    j = subjects.select("subject_id", "age", "gender", "bmi", "cohort").join(profiles, "subject_id", "left")
    p = {c: F.col(c) for c in PROFILE_METRICS}
    return j.select(
        "subject_id",
        "age",
        "gender",
        "bmi",
        "cohort",
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in SEGMENT_OUTPUT],
        user_segment(p).alias("user_segment"),
        recommended_features(p).alias("recommended_features"),
        F.coalesce(F.col("pct_good_recovery"), F.lit(0.0)).alias("pct_good_recovery"),
    )


def segment_distribution(segments: DataFrame) -> DataFrame:
    """Size and profile of each segment, largest first."""
    return (
        segments.groupBy("user_segment")
        .agg(
            F.count(F.lit(1)).alias("users"),
            round_half_away(F.avg("age"), 1).alias("avg_age"),
            round_half_away(F.avg("total_meps"), 1).alias("avg_meps"),
            round_half_away(F.avg("avg_stress_level"), 2).alias("avg_stress"),
            round_half_away(F.lit(100.0) * F.avg("pct_good_recovery"), 1).alias("pct_good_recovery"),
        )
        .orderBy(F.col("users").desc(), "user_segment")
    )


def segment_features(segments: DataFrame) -> DataFrame:
    """Users per (segment, recommendation string)."""
    return segments.groupBy("user_segment", "recommended_features").agg(F.count(F.lit(1)).alias("users"))
