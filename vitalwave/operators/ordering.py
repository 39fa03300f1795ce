"""Previous and next rows in time order without a window over a whole group.

A window partitioned by a session (or a stage) puts all of its rows in one
task. Here rows are ordered inside (keys, minute) buckets instead. The first
and last row of a bucket take their outer neighbour from the edges of the
neighbouring minutes, which are ordered inside (keys, hour); the edge minutes
of an hour take theirs from the neighbouring hours, ordered over the keys.
The largest window therefore holds one row per hour of a group.

A bucket's edges are its rows whose in-bucket neighbour is missing; they are
gathered with one grouped aggregate on the bucket keys, which runs on the
window's own partitioning without another shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _edge_aggregate(first: Column, last: Column, v_first: str, t_first: str, v_last: str, t_last: str) -> list[Column]:
    return [
        F.max(F.when(first, F.col(v_first))).alias("_fv"),
        F.max(F.when(first, F.col(t_first))).alias("_ft"),
        F.max(F.when(last, F.col(v_last))).alias("_lv"),
        F.max(F.when(last, F.col(t_last))).alias("_lt"),
    ]


def _carry(edges: DataFrame, keys: list[str], inner: str) -> DataFrame:
    """Outer neighbours of each minute bucket's edges through hourly buckets.

    ``edges`` has ``keys``, ``inner`` and the edge columns ``_fv``/``_ft``
    (first value and time) and ``_lv``/``_lt`` (last). Returns, per (keys,
    inner): ``_bv`` and ``_bt`` (last value and time of the previous bucket),
    ``_av`` and ``_at`` (first value and time of the next bucket).
    """
    tagged = edges.withColumn("_hour", F.date_trunc("hour", inner))
    within = Window.partitionBy(*keys, "_hour").orderBy(inner)
    local = tagged.select(
        *keys,
        "_hour",
        inner,
        "_fv",
        "_ft",
        "_lv",
        "_lt",
        F.lag("_lv").over(within).alias("_bv_in"),
        F.lag("_lt").over(within).alias("_bt_in"),
        F.lead("_fv").over(within).alias("_av_in"),
        F.lead("_ft").over(within).alias("_at_in"),
    )
    first, last = F.col("_bv_in").isNull(), F.col("_av_in").isNull()
    hours = (
        local.filter(first | last)
        .groupBy(*keys, "_hour")
        .agg(*_edge_aggregate(first, last, "_fv", "_ft", "_lv", "_lt"))
    )
    across = Window.partitionBy(*keys).orderBy("_hour")
    hour_carry = hours.select(
        *keys,
        "_hour",
        F.lag("_lv").over(across).alias("_hbv"),
        F.lag("_lt").over(across).alias("_hbt"),
        F.lead("_fv").over(across).alias("_hav"),
        F.lead("_ft").over(across).alias("_hat"),
    )
    return local.join(hour_carry, [*keys, "_hour"], "inner").select(
        *keys,
        inner,
        F.coalesce(F.col("_bv_in"), F.col("_hbv")).alias("_bv"),
        F.when(F.col("_bv_in").isNotNull(), F.col("_bt_in")).otherwise(F.col("_hbt")).alias("_bt"),
        F.coalesce(F.col("_av_in"), F.col("_hav")).alias("_av"),
        F.when(F.col("_av_in").isNotNull(), F.col("_at_in")).otherwise(F.col("_hat")).alias("_at"),
    )


def with_neighbours(
    rows: DataFrame,
    keys: list[str],
    value: str = "value",
    ts: str = "measurement_timestamp",
    tie: str | None = None,
    keep_minute: bool = False,
) -> DataFrame:
    """Adds ``_prev``, ``_prev_ts``, ``_next`` and ``_next_ts`` of each row.

    Order is by ``ts`` then ``tie`` within ``keys``. ``value`` must be
    non-NULL. The first row of a group has no ``_prev`` and the last no
    ``_next``. With ``keep_minute`` the minute bucket stays as ``_minute``.
    """
    order_cols = [ts] + ([tie] if tie else [])
    bucketed = rows.withColumn("_minute", F.date_trunc("minute", ts))
    inner = Window.partitionBy(*keys, "_minute").orderBy(*order_cols)
    local = bucketed.select(
        "*",
        F.lag(value).over(inner).alias("_prev_in"),
        F.lag(ts).over(inner).alias("_prev_ts_in"),
        F.lead(value).over(inner).alias("_next_in"),
        F.lead(ts).over(inner).alias("_next_ts_in"),
    )
    first, last = F.col("_prev_in").isNull(), F.col("_next_in").isNull()
    minutes = (
        local.filter(first | last)
        .groupBy(*keys, "_minute")
        .agg(*_edge_aggregate(first, last, value, ts, value, ts))
    )
    carry = _carry(minutes, keys, "_minute")
    out = (
        local.join(carry, [*keys, "_minute"], "inner")
        .withColumn("_prev", F.coalesce(F.col("_prev_in"), F.col("_bv")))
        .withColumn("_prev_ts", F.when(F.col("_prev_in").isNotNull(), F.col("_prev_ts_in")).otherwise(F.col("_bt")))
        .withColumn("_next", F.coalesce(F.col("_next_in"), F.col("_av")))
        .withColumn("_next_ts", F.when(F.col("_next_in").isNotNull(), F.col("_next_ts_in")).otherwise(F.col("_at")))
        .drop("_prev_in", "_prev_ts_in", "_next_in", "_next_ts_in", "_bv", "_bt", "_av", "_at")
    )
    return out if keep_minute else out.drop("_minute")
