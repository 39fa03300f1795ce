"""Heart-rate variability from inter-beat intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalwave.operators.ordering import with_neighbours

MIN_IBI_MS = 300.0
MAX_IBI_MS = 2000.0

_BEAT_KEYS = ["subject_id", "session_id"]


def successive_beats(m: DataFrame, ibi_unit: str = "s") -> DataFrame:
    """Kept beats (300-2000 ms) each paired with the previous kept beat of its
    subject and session in time order; see :func:`paired_beats`."""
    return paired_beats(m, ibi_unit).drop("_minute")


def paired_beats(m: DataFrame, ibi_unit: str = "s") -> DataFrame:
    """Kept beats (300-2000 ms) each paired with the previous kept beat of its
    subject and session in time order, across minutes and gaps.

    ``m`` is feature rows. Stored IBI values are seconds; ``ibi_unit='ms'``
    takes them as milliseconds unchanged.

    The previous beat comes from :func:`with_neighbours`, which orders beats
    inside (session, minute) buckets and carries bucket edges through
    per-minute and per-hour summaries, so one very long session never lands
    in a single task. The result keeps the minute as ``_minute`` and is
    partitioned by it, which the minute HRV aggregate reuses.
    """
    scale = 1000.0 if ibi_unit == "s" else 1.0
    beats = (
        m.filter(F.col("signal_type") == F.lit("IBI"))
        .select(
            "subject_id",
            "session_id",
            "session_type",
            "measurement_timestamp",
            (F.col("value") * F.lit(scale)).alias("ibi_ms"),
        )
        .filter((F.col("ibi_ms") >= F.lit(MIN_IBI_MS)) & (F.col("ibi_ms") <= F.lit(MAX_IBI_MS)))
    )
    paired = with_neighbours(beats, _BEAT_KEYS, value="ibi_ms", tie="ibi_ms", keep_minute=True)
    return paired.select(
        "subject_id",
        "session_id",
        "session_type",
        "measurement_timestamp",
        "ibi_ms",
        F.col("_prev").alias("prev_ibi_ms"),
        "_minute",
    )


def hrv_category(sdnn: F.Column) -> F.Column:
    return (
        F.when(sdnn < 20, F.lit("VERY_LOW_HRV"))
        .when(sdnn < 50, F.lit("LOW_HRV"))
        .when(sdnn < 100, F.lit("NORMAL_HRV"))
        .otherwise(F.lit("HIGH_HRV"))
    )


def recovery_status(rmssd: F.Column) -> F.Column:
    return (
        F.when(rmssd < 15, F.lit("POOR_RECOVERY"))
        .when(rmssd < 30, F.lit("MODERATE_RECOVERY"))
        .otherwise(F.lit("GOOD_RECOVERY"))
    )


def hrv_from_pairs(pairs: DataFrame, min_beats: int = 5) -> DataFrame:
    """Minute HRV from beats that carry ``prev_ibi_ms``."""
    d = F.col("ibi_ms") - F.col("prev_ibi_ms")
    # Grouping on the bucket column the pairing was partitioned by lets the
    # aggregate reuse that partitioning instead of shuffling the beats again.
    minute = F.col("_minute") if "_minute" in pairs.columns else F.date_trunc("minute", "measurement_timestamp")
    g = (
        pairs.filter(F.col("prev_ibi_ms").isNotNull())
        .withColumn("window_start", minute)
        .groupBy("subject_id", "session_id", "session_type", "window_start")
        .agg(
            F.count(F.lit(1)).alias("beat_count"),
            F.stddev_samp("ibi_ms").alias("sdnn"),
            F.sqrt(F.avg(d * d)).alias("rmssd"),
            F.count_if(F.abs(d) > F.lit(50.0)).alias("_n50"),
            F.avg("ibi_ms").alias("mean_ibi_ms"),
            F.min("ibi_ms").alias("min_ibi_ms"),
            F.max("ibi_ms").alias("max_ibi_ms"),
        )
        .filter(F.col("beat_count") >= F.lit(min_beats))
    )
    return g.select(
        "subject_id",
        "session_id",
        "session_type",
        "window_start",
        "beat_count",
        "sdnn",
        "rmssd",
        (F.lit(100.0) * F.col("_n50") / F.col("beat_count")).alias("pnn50"),
        "mean_ibi_ms",
        (F.lit(60000.0) / F.col("mean_ibi_ms")).alias("avg_hr_bpm"),
        "min_ibi_ms",
        "max_ibi_ms",
        hrv_category(F.col("sdnn")).alias("hrv_category"),
        recovery_status(F.col("rmssd")).alias("recovery_status"),
    )


def hrv_metrics(m: DataFrame, min_beats: int = 5, ibi_unit: str = "s") -> DataFrame:
    """HRV per session minute with at least ``min_beats`` paired beats."""
    return hrv_from_pairs(paired_beats(m, ibi_unit=ibi_unit), min_beats=min_beats)
