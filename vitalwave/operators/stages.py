"""Protocol stages cut at the button presses, and per-stage metrics.

A session runs from its first to its last sample. Each press inside that span
closes one stage and opens the next, so n presses give n + 1 stages, numbered
from 1 and named by the protocol's stage of that order for the session type
and protocol version. Presses less than a second after the previous press are
double presses and are dropped. Stages are half-open [start, end); the last
one also holds the session's final sample.

Samples are matched to stages with a binned equi-join: each stage is expanded
into the minutes it touches, samples join on (session, minute), and the exact
bounds are checked after. A sample meets at most two candidate stages, so the
join never multiplies a session's rows by its stage count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalwave.functions.numeric import safe_div
from vitalwave.operators.hrv import successive_beats
from vitalwave.operators.ordering import with_neighbours
from vitalwave.operators.zones import training_zone

DOUBLE_PRESS_US = 1_000_000


def session_stages(tags: DataFrame, sessions: DataFrame, stages: DataFrame) -> DataFrame:
    """One row per stage of every session with its bounds and protocol name."""
    presses = tags.select("session_id", "tag_time").dropDuplicates(["session_id", "tag_time"])
    by_time = Window.partitionBy("session_id").orderBy("tag_time")
    presses = presses.withColumn("_prev", F.lag("tag_time").over(by_time)).filter(
        F.col("_prev").isNull()
        | ((F.unix_micros("tag_time") - F.unix_micros("_prev")) >= F.lit(DOUBLE_PRESS_US))
    )
    span = sessions.select(
        "session_id", "subject_id", "session_type", "protocol_version", "session_start_time", "session_end_time"
    )
    inner = presses.join(span, "session_id", "inner").filter(
        (F.col("tag_time") > F.col("session_start_time")) & (F.col("tag_time") < F.col("session_end_time"))
    )
    bounds = inner.select("session_id", F.col("tag_time").alias("_b")).unionByName(
        span.select("session_id", F.col("session_start_time").alias("_b"))
    )
    order = Window.partitionBy("session_id").orderBy("_b")
    cut = bounds.select(
        "session_id",
        F.col("_b").alias("stage_start_time"),
        F.lead("_b").over(order).alias("_next"),
        F.row_number().over(order).cast("long").alias("stage_order"),
    )
    names = stages.select("session_type", "protocol_version", "stage_order", "stage_id", "stage_name", "expected_duration_seconds")
    out = cut.join(span, "session_id", "inner").withColumn(
        "stage_end_time", F.coalesce(F.col("_next"), F.col("session_end_time"))
    )
    out = out.join(F.broadcast(names), ["session_type", "protocol_version", "stage_order"], "left")
    return out.select(
        "session_id",
        "subject_id",
        "session_type",
        "protocol_version",
        "stage_order",
        "stage_id",
        "stage_name",
        "stage_start_time",
        "stage_end_time",
        (F.col("_next").isNull()).alias("is_last_stage"),
        ((F.unix_micros("stage_end_time") - F.unix_micros("stage_start_time")) / F.lit(1_000_000.0)).alias(
            "duration_seconds"
        ),
        "expected_duration_seconds",
    )


def _stage_bins(stages: DataFrame) -> DataFrame:
    return stages.select(
        "session_id",
        "stage_order",
        "stage_start_time",
        "stage_end_time",
        "is_last_stage",
        F.explode(
            F.sequence(
                F.date_trunc("minute", "stage_start_time"),
                F.date_trunc("minute", "stage_end_time"),
                F.expr("INTERVAL 1 MINUTE"),
            )
        ).alias("_bin"),
    )


def assign_stages(rows: DataFrame, stages: DataFrame, ts: str = "measurement_timestamp") -> DataFrame:
    """Each row of ``rows`` with the stage of its session that holds ``ts``.

    ``rows`` may already carry its minute bin as ``_bin``.
    """
    bins = _stage_bins(stages)
    t = F.col(ts)
    inside = (t >= F.col("stage_start_time")) & (
        (t < F.col("stage_end_time")) | (F.col("is_last_stage") & (t == F.col("stage_end_time")))
    )
    keyed = rows if "_bin" in rows.columns else rows.withColumn("_bin", F.date_trunc("minute", ts))
    return keyed.join(bins, ["session_id", "_bin"], "inner").filter(inside).drop("_bin")


STAGE_KEYS = ["session_id", "stage_order"]


def session_stage_metrics(
    m: DataFrame,
    stages: DataFrame,
    subjects: DataFrame,
    baselines: DataFrame,
    stress: DataFrame,
    ratings: DataFrame | None = None,
) -> DataFrame:
    """Per-stage metrics: heart rate, HRV, EDA peaks and area, temperature
    change, movement, stress index, the zone of the mean heart rate, and the mean
    stress level that the subject reported during the stage.

    ``m`` is feature rows. Ordered features (EDA peaks and area, successive
    beats) find their neighbours per minute bucket with carries across
    buckets, so no window holds a whole stage or session.
    """
    sig = F.col("signal_type")
    v = F.col("value")
    staged = assign_stages(
        m.filter(sig.isin("HR", "EDA", "TEMP")).select(
            "session_id", "measurement_id", "measurement_timestamp", "signal_type", "value"
        ),
        stages,
    )

    # One grouped aggregate for every plain per-stage statistic.
    hr, eda, temp = (F.when(sig == s_, v) for s_ in ("HR", "EDA", "TEMP"))
    plain = staged.groupBy(*STAGE_KEYS).agg(
        F.avg(hr).alias("avg_hr"),
        F.max(hr).alias("max_hr"),
        F.min(hr).alias("min_hr"),
        F.stddev_samp(hr).alias("hr_std"),
        F.avg(eda).alias("avg_eda"),
        F.max(eda).alias("max_eda"),
        F.avg(temp).alias("avg_temp"),
    )

    # Neighbours in time order are found once per session (per minute bucket,
    # so one long session never sits in a single task); stages are contiguous
    # time spans, so a neighbour belongs to the row's stage exactly when its
    # time falls inside that stage.
    eda_all = m.filter((sig == "EDA") & v.isNotNull()).select(
        "session_id", "measurement_id", "measurement_timestamp", "value"
    )
    eda_staged = assign_stages(with_neighbours(eda_all, ["session_id"], tie="measurement_id"), stages)
    prev_inside = F.col("_prev_ts") >= F.col("stage_start_time")
    next_inside = (F.col("_next_ts") < F.col("stage_end_time")) | (
        F.col("is_last_stage") & (F.col("_next_ts") == F.col("stage_end_time"))
    )
    eda_rows = eda_staged.select(
        *STAGE_KEYS,
        "value",
        F.when(prev_inside, F.col("_prev")).alias("_prev"),
        F.when(next_inside, F.col("_next")).alias("_next"),
        F.unix_micros("measurement_timestamp").alias("_us"),
        F.when(next_inside, F.unix_micros("_next_ts")).alias("_next_us"),
    )
    eda_shape = eda_rows.groupBy(*STAGE_KEYS).agg(
        F.count_if((F.col("value") > F.col("_prev")) & (F.col("value") > F.col("_next"))).alias("eda_peaks_count"),
        F.coalesce(
            F.sum((F.col("value") + F.col("_next")) / F.lit(2.0) * (F.col("_next_us") - F.col("_us")) / F.lit(1e6)),
            F.lit(0.0),
        ).alias("eda_auc"),
    )

    # Accelerometer rows are the bulk of the samples: one shuffle by
    # (session, minute bin) serves both the per-instant magnitude and the
    # stage join, which are keyed by supersets of those columns.
    axes = ("ACC_X", "ACC_Y", "ACC_Z")
    magnitudes = (
        m.filter(sig.isin(*axes))
        .withColumn("_bin", F.date_trunc("minute", "measurement_timestamp"))
        .repartition("session_id", "_bin")
        .groupBy("session_id", "_bin", "measurement_timestamp")
        .agg(*[F.max(F.when(sig == a, v)).alias(a) for a in axes])
        .withColumn("_mag", F.sqrt(F.col("ACC_X") ** 2 + F.col("ACC_Y") ** 2 + F.col("ACC_Z") ** 2))
        .select("session_id", "_bin", "measurement_timestamp", "_mag")
    )
    acc = (
        assign_stages(magnitudes, stages)
        .groupBy(*STAGE_KEYS)
        .agg(F.sum("_mag").alias("total_movement_magnitude"), F.avg("_mag").alias("avg_acceleration"))
    )

    beats = assign_stages(successive_beats(m), stages).filter(F.col("prev_ibi_ms").isNotNull())
    d = F.col("ibi_ms") - F.col("prev_ibi_ms")
    hrv = beats.groupBy(*STAGE_KEYS).agg(
        F.stddev_samp("ibi_ms").alias("hrv_sdnn"),
        F.sqrt(F.avg(d * d)).alias("hrv_rmssd"),
        (F.lit(100.0) * F.count_if(F.abs(d) > F.lit(50.0)) / F.count(F.lit(1))).alias("hrv_pnn50"),
    )

    st = (
        assign_stages(stress.select("session_id", "window_start", "stress_index"), stages, ts="window_start")
        .groupBy(*STAGE_KEYS)
        .agg(F.avg("stress_index").alias("stress_index"))
    )

    parts = [plain, eda_shape, acc, hrv, st]
    if ratings is not None:
        given = ratings.filter(F.col("rating").isNotNull()).select("session_id", "rated_at", "rating")
        parts.append(assign_stages(given, stages, ts="rated_at").groupBy(*STAGE_KEYS).agg(F.avg("rating").alias("self_reported_stress")))

    base = stages.join(subjects.select("subject_id", "age"), "subject_id", "left").join(
        baselines.select("subject_id", "baseline_temp"), "subject_id", "left"
    )
    j = base
    for part in parts:
        j = j.join(part, STAGE_KEYS, "left")
    zone = training_zone(safe_div(F.col("avg_hr"), (F.lit(220) - F.col("age")).cast("double")))
    return j.select(
        F.concat_ws("_", F.col("session_id"), F.col("stage_order").cast("string")).alias("metric_id"),
        "subject_id",
        "session_id",
        "session_type",
        "stage_name",
        "stage_order",
        "stage_start_time",
        "stage_end_time",
        F.col("duration_seconds").cast("long").alias("duration_seconds"),
        "avg_hr",
        "max_hr",
        "min_hr",
        "hr_std",
        "hrv_sdnn",
        "hrv_rmssd",
        "hrv_pnn50",
        "avg_eda",
        "max_eda",
        F.col("eda_peaks_count").cast("long").alias("eda_peaks_count"),
        "eda_auc",
        "avg_temp",
        (F.col("avg_temp") - F.col("baseline_temp")).alias("temp_change_from_baseline"),
        "total_movement_magnitude",
        "avg_acceleration",
        "stress_index",
        F.when(F.col("avg_hr").isNotNull(), zone).alias("exertion_level"),
        "self_reported_stress" if ratings is not None else F.lit(None).cast("double").alias("self_reported_stress"),
    )
