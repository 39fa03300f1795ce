"""Comparison of the two protocol cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalwave.functions.numeric import round_half_away
from vitalwave.functions.time import whole_minutes


def _r1(c: F.Column) -> F.Column:
    return round_half_away(c, 1)


def cohort_comparison(moments: DataFrame, subjects: DataFrame, stress: DataFrame, hrv: DataFrame) -> DataFrame:
    """Per cohort: coverage, session length, stress response and HRV.

    ``moments`` are the facts' minute moments. They are summed per session
    before they meet the subject table, so the join sees one row per session. The mean
    session length is weighted by rows: sum(rows x whole minutes) / rows.
    """
    cohorts = subjects.select("subject_id", "cohort")
    per_session = moments.groupBy("session_id", "subject_id").agg(
        F.sum("row_count").alias("_rows"),
        F.sum(F.when(F.col("signal_type") == "HR", F.col("row_count")).otherwise(0)).alias("_hr_rows"),
        F.sum(F.when(F.col("signal_type") == "EDA", F.col("row_count")).otherwise(0)).alias("_eda_rows"),
        whole_minutes(F.min("first_time"), F.max("last_time")).alias("_minutes"),
    )
    rows = F.sum("_rows")
    facts = (
        per_session.join(cohorts, "subject_id", "inner")
        .groupBy("cohort")
        .agg(
            F.count_distinct("subject_id").alias("unique_subjects"),
            F.count_distinct("session_id").alias("total_sessions"),
            rows.alias("_rows"),
            F.sum(F.col("_rows") * F.col("_minutes")).alias("_row_minutes"),
            F.sum("_hr_rows").alias("_hr"),
            F.sum("_eda_rows").alias("_eda"),
        )
    )
    st = (
        stress.join(cohorts, "subject_id", "inner")
        .groupBy("cohort")
        .agg(
            F.avg("stress_index").alias("_avg_idx"),
            F.stddev_samp("stress_index").alias("_sd_idx"),
            F.avg("eda_change_pct").alias("_eda_resp"),
            F.avg("hr_change_pct").alias("_hr_resp"),
        )
    )
    hv = (
        hrv.join(cohorts, "subject_id", "inner")
        .groupBy("cohort")
        .agg(
            F.avg("rmssd").alias("_rmssd"),
            F.avg("sdnn").alias("_sdnn"),
            (F.count_if(F.col("recovery_status") == "GOOD_RECOVERY") / F.count(F.lit(1))).alias("_good"),
        )
    )
    j = facts.join(st, "cohort", "left").join(hv, "cohort", "left")
    total = F.col("_rows").cast("double")
    return j.select(
        "cohort",
        F.when(F.col("cohort") == "V2", F.lit("IMPROVED_PROTOCOL")).otherwise(F.lit("ORIGINAL_PROTOCOL")).alias(
            "protocol_version"
        ),
        "unique_subjects",
        "total_sessions",
        round_half_away(total / F.col("unique_subjects"), 0).alias("avg_measurements_per_subject"),
        _r1(F.col("_row_minutes") / total).alias("avg_session_duration_min"),
        _r1(F.lit(100.0) * F.col("_hr") / total).alias("hr_coverage_pct"),
        _r1(F.lit(100.0) * F.col("_eda") / total).alias("eda_coverage_pct"),
        _r1(F.col("_avg_idx")).alias("avg_stress_index"),
        round_half_away(F.col("_sd_idx"), 3).alias("stress_variability"),
        _r1(F.lit(100.0) * F.col("_eda_resp")).alias("avg_eda_response_pct"),
        _r1(F.lit(100.0) * F.col("_hr_resp")).alias("avg_hr_response_pct"),
        _r1(F.col("_rmssd")).alias("avg_rmssd"),
        _r1(F.col("_sdnn")).alias("avg_sdnn"),
        _r1(F.lit(100.0) * F.col("_good")).alias("pct_good_recovery"),
    )
