"""Minute signals, subject baselines, stress scores and stress profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalwave.functions.numeric import round_half_away, safe_div
from vitalwave.functions.time import whole_minutes

MINUTE_KEYS = ["subject_id", "session_id", "session_type", "window_start"]
MINUTE_SIGNALS = ["EDA", "TEMP", "HR"]


def signal_minutes(m: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """EDA, skin temperature and heart rate side by side per session minute.

    One grouped aggregate with conditional inputs, so each signal is widened
    without a join; partial aggregation runs before the shuffle. ``keys``
    replaces the session keys (for example ``["subject_id"]`` gives minutes
    per subject across sessions).
    """
    keys = ["subject_id", "session_id", "session_type"] if keys is None else keys
    sig = F.col("signal_type")
    v = F.col("value")
    eda = F.when(sig == "EDA", v)
    temp = F.when(sig == "TEMP", v)
    hr = F.when(sig == "HR", v)
    return (
        m.filter(sig.isin(MINUTE_SIGNALS))
        .withColumn("window_start", F.date_trunc("minute", "measurement_timestamp"))
        .groupBy(*keys, "window_start")
        .agg(
            F.avg(eda).alias("avg_eda"),
            F.avg(temp).alias("avg_temp"),
            F.avg(hr).alias("avg_hr"),
            F.stddev_samp(hr).alias("hr_std"),
            F.stddev_samp(eda).alias("eda_std"),
            (F.max(eda) - F.min(eda)).alias("eda_range"),
        )
    )


def subject_baselines(minutes: DataFrame, sessions: DataFrame, max_minute: int = 3) -> DataFrame:
    """Resting baseline per subject from the first minutes of every session.

    A minute is kept when the whole minutes from the session start to its
    bucket (truncated toward zero) are at most ``max_minute``. All of a
    subject's sessions are pooled. Subjects without an EDA baseline drop out.
    """
    starts = sessions.select("session_id", "session_start_time")
    early = minutes.join(starts, "session_id", "inner").filter(
        whole_minutes(F.col("session_start_time"), F.col("window_start")) <= F.lit(max_minute)
    )
    return (
        early.groupBy("subject_id")
        .agg(
            F.avg("avg_eda").alias("baseline_eda"),
            F.avg("avg_temp").alias("baseline_temp"),
            F.avg("avg_hr").alias("baseline_hr"),
            F.avg("hr_std").alias("baseline_hr_std"),
        )
        .filter(F.col("baseline_eda").isNotNull())
    )


def stress_index(e: F.Column, h: F.Column, t: F.Column, hr_std: F.Column) -> F.Column:
    """Weighted stress score; NULL when any input is NULL, and unbounded."""
    return (
        F.lit(0.4) * e
        + F.lit(0.3) * h
        + F.lit(0.2) * t / F.lit(2.0)
        + F.lit(0.1) * (F.lit(1.0) - hr_std / F.lit(100.0))
    )


def stress_indicators(minutes: DataFrame, baselines: DataFrame) -> DataFrame:
    """Each session minute scored against its subject's baseline.

    The baseline table has one row per subject; the join is left to the
    optimizer, which broadcasts it while it is small and shuffles otherwise.
    """
    j = minutes.join(baselines, "subject_id", "inner")
    e = safe_div(F.col("avg_eda") - F.col("baseline_eda"), F.col("baseline_eda"))
    h = safe_div(F.col("avg_hr") - F.col("baseline_hr"), F.col("baseline_hr"))
    t = F.col("avg_temp") - F.col("baseline_temp")
    scored = j.withColumns({"eda_change_pct": e, "hr_change_pct": h, "temp_delta_celsius": t})
    state = F.when(
        (F.col("eda_change_pct") > F.lit(0.2)) | (F.col("hr_change_pct") > F.lit(0.15)), F.lit("STRESSED")
    ).otherwise(F.lit("CALM"))
    return scored.select(
        *MINUTE_KEYS,
        "avg_eda",
        "avg_temp",
        "avg_hr",
        "hr_std",
        "eda_change_pct",
        "hr_change_pct",
        "temp_delta_celsius",
        stress_index(
            F.col("eda_change_pct"), F.col("hr_change_pct"), F.col("temp_delta_celsius"), F.col("hr_std")
        ).alias("stress_index"),
        state.alias("stress_state"),
    )


def session_phase(minutes_in: F.Column) -> F.Column:
    return (
        F.when(minutes_in < 10, F.lit("EARLY")).when(minutes_in < 20, F.lit("MIDDLE")).otherwise(F.lit("LATE"))
    )


def stress_timeline(stress: DataFrame) -> DataFrame:
    """STRESS-session minutes on a session clock with EARLY/MIDDLE/LATE phases.

    The session's first bucket comes from an aggregate joined back, rather
    than a window over the whole session.
    """
    s = stress.filter(F.col("session_type") == F.lit("STRESS"))
    first = s.groupBy("session_id").agg(F.min("window_start").alias("_first"))
    mins = whole_minutes(F.col("_first"), F.col("window_start"))
    return s.join(first, "session_id", "inner").select(
        "subject_id",
        "session_id",
        "window_start",
        "stress_index",
        "stress_state",
        "eda_change_pct",
        "hr_change_pct",
        "temp_delta_celsius",
        mins.alias("minutes_into_session"),
        session_phase(mins).alias("session_phase"),
    )


def stress_profile_type(
    early: F.Column, peak: F.Column, sd: F.Column, late: F.Column, mean: F.Column
) -> F.Column:
    return (
        F.when(early > 0.5, F.lit("FAST_REACTOR"))
        .when(peak > 0.7, F.lit("HIGH_REACTOR"))
        .when(sd > 0.3, F.lit("VARIABLE_REACTOR"))
        .when(late < F.lit(0.7) * mean, F.lit("GOOD_RECOVERER"))
        .otherwise(F.lit("MODERATE_REACTOR"))
    )


def stress_patterns(timeline: DataFrame, subjects: DataFrame) -> DataFrame:
    """Per-subject stress response profile with a reactor type.

    The time to peak is the smallest minute whose index equals the subject's
    maximum; it comes from a max over (index, -minute) pairs in the same
    aggregate, so no second pass over the rows is needed.
    """
    idx = F.col("stress_index")
    mins = F.col("minutes_into_session")
    agg = timeline.groupBy("subject_id").agg(
        F.avg(idx).alias("avg_stress_index"),
        F.max(idx).alias("max_stress_index"),
        F.stddev_samp(idx).alias("stress_variability"),
        F.max("eda_change_pct").alias("max_eda_spike"),
        F.max("hr_change_pct").alias("max_hr_spike"),
        F.max("temp_delta_celsius").alias("max_temp_rise"),
        F.max(F.when(idx.isNotNull(), F.struct(idx.alias("i"), (-mins).alias("neg_m")))).alias("_peak"),
        F.max(F.when(mins <= 5, idx)).alias("early_stress_response"),
        F.avg(F.when(F.col("session_phase") == "LATE", idx)).alias("late_session_stress"),
        (F.lit(100.0) * F.count_if(F.col("stress_state") == "STRESSED") / F.count(F.lit(1))).alias(
            "pct_time_stressed"
        ),
    )
    prof = agg.join(subjects.select("subject_id", "age", "gender", "cohort"), "subject_id", "inner")
    return prof.select(
        "subject_id",
        "avg_stress_index",
        "max_stress_index",
        "stress_variability",
        "max_eda_spike",
        "max_hr_spike",
        "max_temp_rise",
        (-F.col("_peak.neg_m")).alias("time_to_peak_stress_min"),
        "early_stress_response",
        "late_session_stress",
        "pct_time_stressed",
        "age",
        "gender",
        "cohort",
        stress_profile_type(
            F.col("early_stress_response"),
            F.col("max_stress_index"),
            F.col("stress_variability"),
            F.col("late_session_stress"),
            F.col("avg_stress_index"),
        ).alias("stress_profile_type"),
    )


def stress_profile_summary(patterns: DataFrame) -> DataFrame:
    """Subjects and mean stress figures per profile type, highest stress first."""
    return (
        patterns.groupBy("stress_profile_type")
        .agg(
            F.count(F.lit(1)).alias("subject_count"),
            round_half_away(F.avg("avg_stress_index"), 3).alias("avg_stress"),
            round_half_away(F.avg("max_eda_spike") * F.lit(100.0), 1).alias("avg_max_eda_increase_pct"),
            round_half_away(F.avg("pct_time_stressed"), 1).alias("avg_pct_time_stressed"),
            round_half_away(F.avg("time_to_peak_stress_min"), 1).alias("avg_time_to_peak_min"),
        )
        .orderBy(F.col("avg_stress").desc_nulls_last(), "stress_profile_type")
    )
