"""Profiles of the recorded signals and of the subject population."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalwave.functions.numeric import safe_div


def signal_summary(m: DataFrame, rates: DataFrame) -> DataFrame:
    """Per session and signal: nominal rate, samples, implied minutes, stats."""
    g = m.groupBy("session_id", "signal_type").agg(
        F.count(F.lit(1)).alias("samples"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("sd"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    r = rates.select("signal_type", "sample_rate_hz")
    return g.join(F.broadcast(r), "signal_type", "left").select(
        "session_id",
        "signal_type",
        "sample_rate_hz",
        "samples",
        (safe_div(F.col("samples").cast("double"), F.col("sample_rate_hz")) / F.lit(60.0)).alias("duration_min"),
        "mean",
        "sd",
        "min",
        "max",
    )


def signal_histogram(m: DataFrame, bins: int = 50) -> DataFrame:
    """Equal-width histogram of each signal between its min and max.

    Bounds are one row per signal, broadcast back onto the rows; the max
    falls in the last bin and a constant signal fills bin 1.
    """
    vals = m.filter(F.col("value").isNotNull())
    bounds = vals.groupBy("signal_type").agg(
        F.min("value").alias("_lo"), F.max("value").alias("_hi"), F.avg("value").alias("signal_mean")
    )
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    low = lambda b: F.col("_lo") + (b - F.lit(1)) * width
    guess = F.least(F.lit(bins), F.floor((F.col("value") - F.col("_lo")) / width).cast("int") + F.lit(1))
    # Division can put a value that lies on an edge into the bin beside it.
    exact = guess + (F.col("value") >= low(guess + 1)).cast("int") - (F.col("value") < low(guess)).cast("int")
    b = F.when(F.col("_hi") == F.col("_lo"), F.lit(1)).otherwise(F.least(F.lit(bins), exact))
    counted = (
        vals.join(F.broadcast(bounds), "signal_type", "inner")
        .withColumn("bin", b)
        .groupBy("signal_type", "bin", "_lo", "_hi", "signal_mean")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    last = (F.col("_hi") == F.col("_lo")) | (F.col("bin") == bins)
    return counted.select(
        "signal_type",
        "bin",
        low(F.col("bin")).alias("bin_low"),
        F.when(last, F.col("_hi")).otherwise(low(F.col("bin") + 1)).alias("bin_high"),
        "count",
        "signal_mean",
    )


def signal_preview(m: DataFrame, seconds: float = 10.0) -> DataFrame:
    """The first ``seconds`` of every signal of every session.

    The start of each series is an aggregate joined back, not a window over
    the whole series.
    """
    t0 = m.groupBy("session_id", "signal_type").agg(F.min("measurement_timestamp").alias("_t0"))
    limit_us = int(round(seconds * 1_000_000))
    offset_us = F.unix_micros("measurement_timestamp") - F.unix_micros("_t0")
    return (
        m.join(t0, ["session_id", "signal_type"], "inner")
        .filter(offset_us < F.lit(limit_us))
        .select(
            "session_id",
            "signal_type",
            "measurement_timestamp",
            (offset_us / F.lit(1_000_000.0)).alias("seconds_from_start"),
            "value",
        )
    )


def demographics_summary(subjects: DataFrame) -> DataFrame:
    """Subjects per cohort and gender with age and BMI ranges."""
    return subjects.groupBy("cohort", "gender").agg(
        F.count(F.lit(1)).alias("subjects"),
        F.min("age").alias("min_age"),
        F.max("age").alias("max_age"),
        F.avg("age").alias("avg_age"),
        F.min("bmi").alias("min_bmi"),
        F.max("bmi").alias("max_bmi"),
        F.avg("bmi").alias("avg_bmi"),
    )


def age_distribution(subjects: DataFrame) -> DataFrame:
    """Count, mean, sd, min, exact quartiles and max of age.

    Ages are whole years, so the exact quartiles come from the value counts:
    a histogram bounded by the number of distinct ages, never the list of
    subjects. Quartile p sits at position p(n-1) from 0, interpolated
    linearly between the neighbouring order statistics.
    """
    ages = subjects.filter(F.col("age").isNotNull()).select("age")
    hist = ages.groupBy("age").agg(F.count(F.lit(1)).alias("_n"))
    # The windows below run over the histogram, at most one row per distinct age.
    whole = Window.partitionBy(F.lit(1))
    cum = Window.partitionBy(F.lit(1)).orderBy("age").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spans = (
        hist.withColumn("_to", F.sum("_n").over(cum) - F.lit(1))
        .withColumn("_from", F.col("_to") - F.col("_n") + F.lit(1))
        .withColumn("_total", F.sum("_n").over(whole))
        .withColumn("_mean", F.sum(F.col("age") * F.col("_n")).over(whole) / F.col("_total"))
    )

    def order_stat(pos: F.Column) -> F.Column:
        return F.min(F.when((F.col("_from") <= pos) & (pos <= F.col("_to")), F.col("age")))

    parts = []
    names = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    for name, p in names.items():
        pos = F.lit(p) * (F.col("_total") - F.lit(1))
        parts += [
            order_stat(F.floor(pos)).alias(f"_{name}_lo"),
            order_stat(F.ceil(pos)).alias(f"_{name}_hi"),
            F.max(pos - F.floor(pos)).alias(f"_{name}_frac"),
        ]
    dev2 = F.col("_n") * (F.col("age") - F.col("_mean")) * (F.col("age") - F.col("_mean"))
    q = spans.agg(
        F.sum("_n").alias("count"),
        F.max("_mean").alias("mean"),
        F.sqrt(safe_div(F.sum(dev2), (F.sum("_n") - F.lit(1)).cast("double"))).alias("sd"),
        F.min("age").alias("min"),
        F.max("age").alias("max"),
        *parts,
    )
    qcols = [
        (F.col(f"_{n}_lo") + (F.col(f"_{n}_hi") - F.col(f"_{n}_lo")) * F.col(f"_{n}_frac")).alias(n)
        for n in names
    ]
    return q.select(F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"), "mean", "sd", "min", *qcols, "max")
