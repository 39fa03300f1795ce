"""Cleaning the fact table: one row per measurement, and where signal is usable."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalwave import schemas
from vitalwave.functions.numeric import nan_to_null
from vitalwave.operators.quality import flag_quality
from vitalwave.session import partitions_for


def repair_measurements(m: DataFrame) -> DataFrame:
    """One row per measurement id, kept whole.

    A row with a value comes before one without, then the latest, then the highest
    value, then the first by subject, session, signal, session type and flag
    (NULL last). That order is total, so the result doesn't depend on the order of
    the rows, and repairing it again changes nothing. NaN becomes NULL. The rows are
    counted first and dealt to as many tasks as they need before any is sorted.
    """
    texts = ["subject_id", "session_id", "signal_type", "session_type", "data_quality_flag"]
    clean = m.select(*schemas.MEASUREMENTS.fieldNames()).withColumn("value", nan_to_null(F.col("value")))
    best = Window.partitionBy("measurement_id").orderBy(
        F.col("value").isNull(),
        F.col("measurement_timestamp").desc(),
        F.col("value").desc(),
        *(F.col(c).asc_nulls_last() for c in texts),
    )
    dealt = clean.repartition(partitions_for(m.count()), "measurement_id")
    return dealt.withColumn("_place", F.row_number().over(best)).filter(F.col("_place") == 1).drop("_place")


def usable_stretches(m: DataFrame, catalog: DataFrame, max_gap: float = 2.0) -> DataFrame:
    """Runs of usable instants of each session and signal with a sample rate.

    ``m`` is feature rows. A run ends where the next usable instant comes more than
    ``max_gap`` seconds later. Runs are found inside each minute first; only those,
    about one a minute, are put in order over the whole session. The facts are counted
    first, so that they can be dealt to as many tasks as they need.
    """
    sampled = catalog.filter(F.col("sample_rate_hz").isNotNull()).select("signal_type")
    usable = flag_quality(m.join(F.broadcast(sampled), "signal_type", "left_semi"), catalog).filter(F.col("data_quality_flag") == "VALID")
    keys = ["session_id", "signal_type"]
    instants = (
        usable.select(*keys, "subject_id", F.date_trunc("minute", "measurement_timestamp").alias("_minute"), F.unix_micros("measurement_timestamp").alias("_at"))
        .repartition(partitions_for(m.count()), *keys, "_minute")
        .groupBy(*keys, "_minute", "_at")
        .agg(F.min("subject_id").alias("subject_id"))
    )
    gap = F.lit(int(max_gap * 1_000_000))

    def numbered(rows: DataFrame, group: list[str], start: str, end: str) -> DataFrame:
        order = Window.partitionBy(*group).orderBy(start)
        opens = F.coalesce((F.col(start) - F.lag(end).over(order) > gap).cast("long"), F.lit(1).cast("long"))
        return rows.withColumn("_opens", opens).withColumn("_run", F.sum("_opens").over(order))

    parts = (
        numbered(instants, [*keys, "_minute"], "_at", "_at")
        .groupBy(*keys, "_minute", "_run")
        .agg(F.min("subject_id").alias("subject_id"), F.min("_at").alias("_start"), F.max("_at").alias("_end"), F.count(F.lit(1)).alias("_n"))
        .drop("_run")
    )
    runs = (
        numbered(parts, keys, "_start", "_end")
        .groupBy(*keys, "_run")
        .agg(F.min("subject_id").alias("subject_id"), F.min("_start").alias("_start"), F.max("_end").alias("_end"), F.sum("_n").alias("samples"))
    )
    before = F.lag("_end").over(Window.partitionBy(*keys).orderBy("_run"))
    return runs.select(
        "subject_id",
        *keys,
        F.col("_run").alias("stretch_number"),
        F.timestamp_micros("_start").alias("stretch_start"),
        F.timestamp_micros("_end").alias("stretch_end"),
        "samples",
        ((F.col("_start") - before) / F.lit(1_000_000.0)).alias("gap_before_seconds"),
    )
