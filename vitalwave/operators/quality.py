"""Data-quality operators over the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalwave import schemas
from vitalwave.functions.numeric import nan_to_null, round_half_away, safe_div
from vitalwave.functions.time import whole_seconds

def signal_stats(m: DataFrame) -> DataFrame:
    """Mean and sample sd of non-NULL values per signal, over all subjects.

    One row per signal type: the aggregate combines map-side, and its result is
    bounded by the number of signal types, so joining it back is a broadcast.
    """
    return m.groupBy("signal_type").agg(
        F.avg("value").alias("_mean"), F.stddev_samp("value").alias("_sd")
    )


def _outlier_flag(k: float) -> F.Column:
    is_out = F.abs(F.col("value") - F.col("_mean")) > F.lit(k) * F.col("_sd")
    return F.when(is_out, F.lit(1)).otherwise(F.lit(0))


def signal_outliers(m: DataFrame, k: float = 3.0) -> DataFrame:
    """Flag samples more than ``k`` sample sds from their signal's mean.

    ``m`` is feature rows (NaN already NULL). A NULL value or sd gives 0.
    """
    stats = signal_stats(m)
    return m.join(F.broadcast(stats), "signal_type", "left").select(
        "measurement_id",
        "subject_id",
        "session_id",
        "signal_type",
        "measurement_timestamp",
        "value",
        _outlier_flag(k).alias("is_outlier"),
    )


def data_quality_report(m: DataFrame, catalog: DataFrame, k: float = 3.0) -> DataFrame:
    """Per subject, session type and signal: counts, span, statistics, nulls,
    outliers and completeness against the catalog's nominal rate."""
    stats = signal_stats(m)
    rates = catalog.select("signal_type", F.col("sample_rate_hz").alias("_rate"))
    flagged = m.join(F.broadcast(stats), "signal_type", "left").withColumn("_out", _outlier_flag(k))
    g = flagged.groupBy("subject_id", "session_type", "signal_type").agg(
        F.count(F.lit(1)).alias("total_measurements"),
        F.count_distinct(F.to_date("measurement_timestamp")).alias("days_recorded"),
        F.min("measurement_timestamp").alias("first_measurement"),
        F.max("measurement_timestamp").alias("last_measurement"),
        F.avg("value").alias("avg_value"),
        F.stddev_samp("value").alias("stddev_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.count_if(F.col("value").isNull()).alias("null_count"),
        F.sum("_out").cast("long").alias("outlier_count"),
    )
    total = F.col("total_measurements")
    duration = whole_seconds(F.col("first_measurement"), F.col("last_measurement")) / F.lit(60.0)
    expected = F.when(
        F.col("signal_type") != F.lit("IBI"), F.col("duration_minutes") * F.lit(60.0) * F.col("_rate")
    )
    return (
        g.join(F.broadcast(rates), "signal_type", "left")
        .withColumn("duration_minutes", duration)
        .withColumn("expected_sample_count", expected)
        .select(
            "subject_id",
            "session_type",
            "signal_type",
            "total_measurements",
            "days_recorded",
            "first_measurement",
            "last_measurement",
            "duration_minutes",
            "avg_value",
            "stddev_value",
            "min_value",
            "max_value",
            "null_count",
            "outlier_count",
            round_half_away(F.lit(100.0) * F.col("outlier_count") / total, 2).alias("outlier_percentage"),
            round_half_away(F.lit(100.0) * F.col("null_count") / total, 2).alias("null_percentage"),
            "expected_sample_count",
            round_half_away(
                safe_div(F.lit(100.0) * total, F.col("expected_sample_count")), 2
            ).alias("data_completeness_pct"),
        )
    )


def flag_quality(m: DataFrame, catalog: DataFrame) -> DataFrame:
    """Recompute the quality flag: MISSING, ARTIFACT outside the normal range,
    else VALID. Bounds are inclusive; a signal without a range is VALID."""
    ranges = catalog.select("signal_type", F.col("normal_range_min").alias("_lo"), F.col("normal_range_max").alias("_hi"))
    v = nan_to_null(F.col("value"))
    flag = (
        F.when(v.isNull(), F.lit("MISSING"))
        .when(F.col("_lo").isNotNull() & (v < F.col("_lo")), F.lit("ARTIFACT"))
        .when(F.col("_hi").isNotNull() & (v > F.col("_hi")), F.lit("ARTIFACT"))
        .otherwise(F.lit("VALID"))
    )
    cols = [c for c in schemas.MEASUREMENTS.fieldNames() if c != "data_quality_flag"]
    return m.join(F.broadcast(ranges), "signal_type", "left").select(*cols, flag.alias("data_quality_flag"))


def conform_measurements(m: DataFrame) -> DataFrame:
    """Check rows against the fact table's rules before a write.

    ``valid`` is false when a required column is NULL or blank, when the signal
    is not a known one, or when a given session type is not a known one.
    ``reason`` names the first rule broken.
    """
    reason = None
    for c in schemas.FACT_REQUIRED:
        col = F.col(c)
        missing = col.isNull() | (F.trim(col.cast("string")) == F.lit("")) if c != "measurement_timestamp" else col.isNull()
        reason = (reason.when if reason is not None else F.when)(missing, F.lit(f"missing {c}"))
    reason = reason.when(~F.col("signal_type").isin(schemas.SIGNAL_TYPES), F.lit("bad signal_type"))
    reason = reason.when(
        F.col("session_type").isNotNull() & ~F.col("session_type").isin(schemas.SESSION_TYPES),
        F.lit("bad session_type"),
    )
    cols = [nan_to_null(F.col(c)).alias(c) if c == "value" else F.col(c) for c in schemas.MEASUREMENTS.fieldNames()]
    return m.select(
        *cols,
        reason.isNull().alias("valid"),
        reason.alias("reason"),
    )
