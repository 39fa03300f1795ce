"""Mergeable sums per session, minute and signal.

Most features of a session need the facts only minute by minute. One pass
reduces them to counts, sums and squared deviations; sessions, minute signals,
baselines and coverage then follow from a table that no longer grows with a
signal's sample rate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalwave.functions.numeric import nan_to_null, safe_div

MOMENT_KEYS = ["subject_id", "session_id", "session_type", "window_start", "signal_type"]


def minute_moments(m: DataFrame) -> DataFrame:
    """One row per session minute and signal of the facts ``m``.

    ``row_count``, ``first_time`` and ``last_time`` cover every row. ``n``,
    ``total``, ``squares`` (squared deviations from the minute's mean), ``low``
    and ``high`` cover the values that are neither NULL nor NaN. A very long
    session is spread over its minutes, and partial sums are made before the
    shuffle.
    """
    v = F.col("_value")
    return (
        m.withColumns({"window_start": F.date_trunc("minute", "measurement_timestamp"), "_value": nan_to_null("value")})
        .groupBy(*MOMENT_KEYS)
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.min("measurement_timestamp").alias("first_time"),
            F.max("measurement_timestamp").alias("last_time"),
            F.count(v).alias("n"),
            F.sum(v).alias("total"),
            (F.var_pop(v) * F.count(v)).alias("squares"),
            F.min(v).alias("low"),
            F.max(v).alias("high"),
        )
    )


def sample_deviation(squares: Column, n: Column) -> Column:
    """Sample standard deviation; NULL for fewer than two values."""
    return F.when(n > 1, F.sqrt(squares / (n - 1)))


def merged_mean() -> Column:
    """Mean of all values in a group of moment rows, as an aggregate."""
    return safe_div(F.sum("total"), F.sum("n").cast("double"))


def merged_deviation() -> Column:
    """Sample standard deviation of all values in a group of moment rows.

    The means' own spread is a difference of sums, so this loses digits where
    the mean is millions of times the deviation; no sensor here comes near.
    """
    between = F.sum(safe_div(F.col("total") * F.col("total"), F.col("n").cast("double"))) - F.sum("total") * merged_mean()
    return sample_deviation(F.sum("squares") + F.greatest(between, F.lit(0.0)), F.sum("n"))


def signals_by_minute(moments: DataFrame) -> DataFrame:
    """EDA, skin temperature and heart rate side by side, as ``signal_minutes`` gives them."""

    def of(signal: str, value: Column) -> Column:
        # A minute has one row a signal, which max picks out.
        return F.max(F.when(F.col("signal_type") == signal, value))

    mean = safe_div(F.col("total"), F.col("n").cast("double"))
    deviation = sample_deviation(F.col("squares"), F.col("n"))
    return (
        moments.filter(F.col("signal_type").isin("EDA", "TEMP", "HR"))
        .groupBy("subject_id", "session_id", "session_type", "window_start")
        .agg(
            of("EDA", mean).alias("avg_eda"),
            of("TEMP", mean).alias("avg_temp"),
            of("HR", mean).alias("avg_hr"),
            of("HR", deviation).alias("hr_std"),
            of("EDA", deviation).alias("eda_std"),
            of("EDA", F.col("high") - F.col("low")).alias("eda_range"),
        )
    )
