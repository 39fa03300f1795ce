"""Heart-rate recovery after each exercise session's peak."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalwave.functions.ids import SESSION_KEYS
from vitalwave.functions.numeric import round_half_away, safe_div
from vitalwave.functions.time import whole_seconds

PEAK_ZONES = ["ZONE_4_VERY_HARD", "ZONE_5_MAXIMUM"]
RECOVERED_RATIO = 0.6


def exercise_peaks(zones: DataFrame) -> DataFrame:
    """Per session: highest zone 4/5 heart rate and the last such sample's time."""
    return (
        zones.filter(F.col("training_zone").isin(PEAK_ZONES))
        .groupBy(*SESSION_KEYS)
        .agg(
            F.max("current_hr").alias("peak_hr"),
            F.max("hr_percentage").alias("peak_hr_pct"),
            F.max("measurement_timestamp").alias("peak_time"),
        )
    )


def recovery_timeline(zones: DataFrame, peaks: DataFrame | None = None) -> DataFrame:
    """Heart-rate samples at or after the session's peak time.

    An equi-join on the session keys with a time residual; the peak table is
    one row per session.
    """
    peaks = exercise_peaks(zones) if peaks is None else peaks
    j = zones.join(peaks.select(*SESSION_KEYS, "peak_hr", "peak_time"), SESSION_KEYS, "inner").filter(
        F.col("measurement_timestamp") >= F.col("peak_time")
    )
    status = F.when(
        safe_div(F.col("current_hr"), F.col("estimated_max_hr").cast("double")) < F.lit(RECOVERED_RATIO),
        F.lit("RECOVERED"),
    ).otherwise(F.lit("RECOVERING"))
    return j.select(
        *SESSION_KEYS,
        "measurement_timestamp",
        "current_hr",
        "peak_hr",
        whole_seconds(F.col("peak_time"), F.col("measurement_timestamp")).alias("seconds_since_peak"),
        safe_div(F.lit(100.0) * (F.col("peak_hr") - F.col("current_hr")), F.col("peak_hr")).alias("recovery_pct"),
        status.alias("recovery_status"),
        "peak_time",
    )


def recovery_time(timeline: DataFrame) -> DataFrame:
    """Minutes from peak to 25/50/75 % and full recovery, and the mean rate."""
    secs = F.col("seconds_since_peak")
    pct = F.col("recovery_pct")

    def first_reaching(level: float) -> F.Column:
        return F.min(F.when(pct >= F.lit(level), secs)) / F.lit(60.0)

    g = timeline.groupBy(*SESSION_KEYS).agg(
        F.max("peak_hr").alias("peak_hr"),
        F.max("peak_time").alias("peak_time"),
        first_reaching(25.0).alias("time_to_25pct_recovery_min"),
        first_reaching(50.0).alias("time_to_50pct_recovery_min"),
        first_reaching(75.0).alias("time_to_75pct_recovery_min"),
        (F.min(F.when(F.col("recovery_status") == "RECOVERED", secs)) / F.lit(60.0)).alias(
            "time_to_full_recovery_min"
        ),
        F.max(pct).alias("_max_pct"),
        F.max(secs).alias("_max_secs"),
    )
    return g.select(
        *SESSION_KEYS,
        "peak_hr",
        "peak_time",
        "time_to_25pct_recovery_min",
        "time_to_50pct_recovery_min",
        "time_to_75pct_recovery_min",
        "time_to_full_recovery_min",
        safe_div(F.col("_max_pct"), F.col("_max_secs") / F.lit(60.0)).alias("avg_recovery_rate_pct_per_min"),
    )


def recovery_summary(recovery: DataFrame) -> DataFrame:
    """Per session type, over sessions that reached 50 % recovery."""
    return (
        recovery.filter(F.col("time_to_50pct_recovery_min").isNotNull())
        .groupBy("session_type")
        .agg(
            F.count_distinct("subject_id").alias("subjects"),
            round_half_away(F.avg("peak_hr"), 1).alias("avg_peak_hr"),
            round_half_away(F.avg("time_to_50pct_recovery_min"), 1).alias("avg_time_to_50pct_min"),
            round_half_away(F.avg("time_to_75pct_recovery_min"), 1).alias("avg_time_to_75pct_min"),
            round_half_away(F.avg("avg_recovery_rate_pct_per_min"), 2).alias("avg_recovery_rate"),
        )
    )


def recovery_forecast(recovery: DataFrame, peaks: DataFrame) -> DataFrame:
    """Minutes to 50 % recovery that a session's peak heart rate lets expect.

    Each session type has its own least-squares line over the sessions that
    reached 50 %, from sums alone. Where all their peaks are the same, it is the
    mean time; without any such session there is no forecast.
    """
    points = recovery.join(peaks.select(*SESSION_KEYS, "peak_hr_pct"), SESSION_KEYS, "inner").select(
        *SESSION_KEYS, "peak_hr_pct", F.col("time_to_50pct_recovery_min").alias("actual_min")
    )
    x, y = F.col("peak_hr_pct"), F.col("actual_min")
    fits = (
        points.filter(x.isNotNull() & y.isNotNull())
        .groupBy("session_type")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.avg(x).alias("_mean_x"),
            F.avg(y).alias("_mean_y"),
            F.when(F.min(x) < F.max(x), F.regr_slope(y, x)).otherwise(F.lit(0.0)).alias("_slope"),
        )
    )
    return points.join(fits, "session_type", "left").select(
        *SESSION_KEYS,
        "peak_hr_pct",
        "actual_min",
        (F.col("_mean_y") + F.col("_slope") * (x - F.col("_mean_x"))).alias("predicted_min"),
        F.coalesce("_n", F.lit(0)).cast("long").alias("sessions_fitted"),
    )


def subject_recovery_means(recovery: DataFrame) -> DataFrame:
    """Mean time to 50 % recovery per subject, NULL means left out."""
    return (
        recovery.groupBy("subject_id")
        .agg(F.avg("time_to_50pct_recovery_min").alias("avg_time_to_50pct_min"))
        .filter(F.col("avg_time_to_50pct_min").isNotNull())
    )


def fastest_recoverers(recovery: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` subjects with the lowest mean time to 50 % recovery."""
    return subject_recovery_means(recovery).orderBy("avg_time_to_50pct_min", "subject_id").limit(k)


def slow_recoverers(recovery: DataFrame, minutes: float = 10.0) -> DataFrame:
    """Subjects whose mean time to 50 % recovery exceeds ``minutes``."""
    return subject_recovery_means(recovery).filter(F.col("avg_time_to_50pct_min") > F.lit(float(minutes)))


def recovery_alerts(recovery: DataFrame, min_rate: float = 5.0, max_75pct_min: float = 15.0) -> DataFrame:
    """Sessions recovering slower than ``min_rate`` %/min or later than
    ``max_75pct_min`` minutes to 75 %."""
    return recovery.filter(
        (F.col("avg_recovery_rate_pct_per_min") < F.lit(min_rate))
        | (F.col("time_to_75pct_recovery_min") > F.lit(max_75pct_min))
    ).select(*SESSION_KEYS, "avg_recovery_rate_pct_per_min", "time_to_75pct_recovery_min")
