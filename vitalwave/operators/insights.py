"""Lookups and summaries that analysts run against the facts and reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalwave.functions.numeric import nan_to_null
from vitalwave.functions.time import minus_days, ts_lit
from vitalwave.schemas import EXERCISE_TYPES
from vitalwave.sources.tables import FEATURE_SINCE

SLICE_COLUMNS = ["subject_id", "session_id", "signal_type", "measurement_timestamp", "value"]


def high_reactors(patterns: DataFrame) -> DataFrame:
    """HIGH_REACTOR subjects with peak index and time stressed, highest first."""
    return (
        patterns.filter(F.col("stress_profile_type") == "HIGH_REACTOR")
        .select("subject_id", "max_stress_index", "pct_time_stressed")
        .orderBy(F.col("max_stress_index").desc(), "subject_id")
    )


def stress_upsell(patterns: DataFrame, enrolled: DataFrame, min_peak: float = 0.7) -> DataFrame:
    """Highly reactive subjects not enrolled in the programme.

    NULL member ids are ignored, so an anti-join is the exact meaning.
    """
    members = enrolled.select("subject_id").filter(F.col("subject_id").isNotNull())
    return (
        patterns.filter(F.col("max_stress_index") > F.lit(min_peak))
        .join(members, "subject_id", "left_anti")
        .select("subject_id", "max_stress_index", "stress_profile_type")
    )


def top_stress_moments(stress: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` STRESSED minutes with the highest index."""
    return (
        stress.filter((F.col("stress_state") == "STRESSED") & F.col("stress_index").isNotNull())
        .orderBy(F.col("stress_index").desc(), "session_id", "window_start")
        .limit(k)
        .select("subject_id", "session_id", "window_start", "stress_index", "eda_change_pct", "hr_change_pct")
    )


def exercise_hrv_breakdown(hrv: DataFrame) -> DataFrame:
    """Minutes and mean RMSSD per subject, HRV category and recovery status
    in exercise sessions."""
    return (
        hrv.filter(F.col("session_type").isin(EXERCISE_TYPES))
        .groupBy("subject_id", "hrv_category", "recovery_status")
        .agg(F.count(F.lit(1)).alias("minutes"), F.avg("rmssd").alias("avg_rmssd"))
    )


def _window(as_of: str | dt.datetime, days: float) -> F.Column:
    ts = F.col("measurement_timestamp")
    return (ts >= minus_days(as_of, days)) & (ts <= ts_lit(as_of))


def subject_measurement_count(
    m: DataFrame, subject: str, as_of: str | dt.datetime, days: float = 7, since: str = FEATURE_SINCE
) -> DataFrame:
    """One subject's rows overall (from ``since``) and in a trailing window.

    The subject and time filters reach the Parquet scan; an unknown subject
    gives one row of zeros because the aggregate is global.
    """
    rows = m.filter((F.col("subject_id") == F.lit(subject)) & (F.col("measurement_timestamp") >= ts_lit(since)))
    return rows.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(_window(as_of, days)).alias("recent_rows"),
    ).select(F.lit(subject).alias("subject_id"), "total_rows", "recent_rows")


def measurement_slice(
    m: DataFrame,
    since: str | dt.datetime,
    until: str | dt.datetime | None = None,
    subject: str | None = None,
    session_type: str | None = None,
    signal: str | None = None,
    columns: list[str] | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Rows by time range and any of the clustering keys, chosen columns only."""
    if since is None:
        raise ValueError("measurement_slice needs a lower time bound")
    cond = F.col("measurement_timestamp") >= ts_lit(since)
    if until is not None:
        cond = cond & (F.col("measurement_timestamp") < ts_lit(until))
    for col, value in (("subject_id", subject), ("session_type", session_type), ("signal_type", signal)):
        if value is not None:
            cond = cond & (F.col(col) == F.lit(value))
    out = m.filter(cond).select(*(columns or SLICE_COLUMNS))
    return out.limit(limit) if limit is not None else out


def latest_measurements(m: DataFrame, since: str | dt.datetime, k: int = 100) -> DataFrame:
    """The ``k`` newest rows since a date, ties by id then the other columns.

    A bounded top-k: each task keeps at most ``k`` rows before the merge.
    """
    return (
        m.filter(F.col("measurement_timestamp") >= ts_lit(since))
        .orderBy(
            F.col("measurement_timestamp").desc(),
            F.col("measurement_id").asc_nulls_last(),
            F.col("subject_id").asc_nulls_last(),
            F.col("session_id").asc_nulls_last(),
            F.col("signal_type").asc_nulls_last(),
            F.col("value").asc_nulls_last(),
            F.col("session_type").asc_nulls_last(),
            F.col("data_quality_flag").asc_nulls_last(),
        )
        .limit(k)
        .select(*SLICE_COLUMNS, "measurement_id")
    )


def distinct_subjects(m: DataFrame, approx: bool = False, since: str = FEATURE_SINCE) -> DataFrame:
    """Exact number of distinct subjects, or one from a sketch that is exact while they are few."""
    rows = m.filter(F.col("measurement_timestamp") >= ts_lit(since))
    if approx:
        return rows.agg(F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("subject_id", 12)), F.lit(0)).alias("subjects_approx"))
    return rows.agg(F.count_distinct("subject_id").alias("subjects"))


def daily_summaries(m: DataFrame, as_of: str | dt.datetime, days: float = 90) -> DataFrame:
    """Rows and mean value per UTC day, subject, session type and signal."""
    return (
        m.filter(_window(as_of, days))
        .groupBy(
            F.to_date("measurement_timestamp").alias("measurement_date"), "subject_id", "session_type", "signal_type"
        )
        .agg(F.count(F.lit(1)).alias("measurement_count"), F.avg(nan_to_null(F.col("value"))).alias("avg_value"))
    )


def session_type_counts(m: DataFrame, as_of: str | dt.datetime, days: float = 30) -> DataFrame:
    """Distinct subjects and rows per session type in a trailing window."""
    return (
        m.filter(_window(as_of, days))
        .groupBy("session_type")
        .agg(F.count_distinct("subject_id").alias("subjects"), F.count(F.lit(1)).alias("measurements"))
    )


def align_signals_join(m: DataFrame, a: str = "HR", b: str = "EDA", since: str = FEATURE_SINCE) -> DataFrame:
    """Pairs of two signals at the identical session and instant; matches only."""
    rows = m.filter(F.col("measurement_timestamp") >= ts_lit(since))
    left = rows.filter(F.col("signal_type") == F.lit(a)).select(
        "session_id", "measurement_timestamp", F.col("value").alias("value_a")
    )
    right = rows.filter(F.col("signal_type") == F.lit(b)).select(
        "session_id", "measurement_timestamp", F.col("value").alias("value_b")
    )
    return left.join(right, ["session_id", "measurement_timestamp"], "inner")


def align_signals_pivot(
    m: DataFrame, signals: list[str] | None = None, since: str = FEATURE_SINCE
) -> DataFrame:
    """One row per session instant with each signal's max value side by side.

    A grouped aggregate with one conditional max per signal; instants where a
    signal is absent keep a NULL for it.
    """
    signals = signals or ["HR", "EDA", "TEMP"]
    v = nan_to_null(F.col("value"))
    return (
        m.filter((F.col("measurement_timestamp") >= ts_lit(since)) & F.col("signal_type").isin(signals))
        .groupBy("session_id", "measurement_timestamp")
        .agg(*[F.max(F.when(F.col("signal_type") == s, v)).alias(s.lower()) for s in signals])
    )
