"""Storage and query-usage analytics over a table catalog and a job history.

Sizes are powers of 1024. "Selects" are jobs of type QUERY with statement
type SELECT. Prices are arguments; the defaults are list prices per GiB-month
of storage and per TiB scanned.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalwave.functions.numeric import round_half_away, safe_div
from vitalwave.functions.time import as_utc_micros, minus_days, sunday_week_start, ts_lit

GIB = float(1024**3)
TIB = float(1024**4)
ACTIVE_PER_GIB_MONTH = 0.02
LONG_TERM_PER_GIB_MONTH = 0.01
SCAN_PER_TIB = 6.25

# Table categories by name prefix, first match wins.
CATEGORY_PREFIXES = [("dim_", "Dimension"), ("fact_", "Fact"), ("derived_", "Derived"), ("analytics_", "Analytics")]


def _selects(jobs: DataFrame) -> DataFrame:
    return jobs.filter((F.col("job_type") == "QUERY") & (F.col("statement_type") == "SELECT"))


def table_stats(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """Name, type, rows, size and layout of stored Parquet tables.

    ``tables`` maps a name to its folder or file; see :func:`_stored_stats`.
    """
    parts = [_stored_stats(spark.read.parquet(path), name, "TABLE", 0) for name, path in sorted(tables.items())]
    return reduce(DataFrame.unionByName, parts).orderBy("table_name")


def catalog_stats(spark: SparkSession, database: str | None = None) -> DataFrame:
    """The same figures for every table and view that the session's catalog lists.

    Types and bucketing come from the catalog. A view has NULL rows and no bytes.
    Tables have to be stored as files. An empty catalog gives an empty result.
    """
    parts = [_no_stats(spark).limit(0)]
    for t in spark.catalog.listTables(database):
        path = ".".join(f"`{part}`" for part in [*(t.namespace or []), t.name])
        if t.tableType in ("VIEW", "TEMPORARY"):
            parts.append(_no_stats(spark).withColumns({"table_name": F.lit(t.name), "table_type": F.lit("VIEW")}))
        else:
            kind = "EXTERNAL" if t.tableType == "EXTERNAL" else "TABLE"
            buckets = sum(c.isBucket for c in spark.catalog.listColumns(path))
            parts.append(_stored_stats(spark.table(path), t.name, kind, buckets))
    return reduce(DataFrame.unionByName, parts).orderBy("table_name")


def _stored_stats(table: DataFrame, name: str, table_type: str, clustering: int) -> DataFrame:
    """One row for a table of files, from the files' own metadata; no data column is read.

    ``partitioning_type`` is DAY where folders are named by date, VALUE for other
    partition folders, and NULL without any.
    """
    file = F.col("_metadata.file_path")
    per_file = table.select(file.alias("_f"), F.col("_metadata.file_size").alias("_size")).groupBy("_f").agg(
        F.count(F.lit(1)).alias("_rows"), F.max("_size").alias("_bytes")
    )
    by_day = F.col("_f").rlike(r"/[^/=]+=\d{4}-\d{2}-\d{2}/")
    kind = F.when(by_day, F.lit("DAY")).when(F.col("_f").rlike(r"/[^/=]+=[^/]*/[^/]+$"), F.lit("VALUE"))
    size = F.coalesce(F.sum("_bytes"), F.lit(0)).cast("long")
    return per_file.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("row_count"),
        size.alias("size_bytes"),
        (size / F.lit(1024.0 * 1024.0)).alias("size_mib"),
        F.min(kind).alias("partitioning_type"),
    ).select(
        F.lit(name).alias("table_name"),
        F.lit(table_type).alias("table_type"),
        "row_count",
        "size_bytes",
        "size_mib",
        "partitioning_type",
        F.lit(False).alias("require_partition_filter"),  # no table of files can ask for one
        F.lit(clustering).alias("num_clustering_fields"),
    )


def _no_stats(spark: SparkSession) -> DataFrame:
    """One row of figures for something that stores nothing itself."""
    return spark.range(1).selectExpr(
        "'' AS table_name",
        "'' AS table_type",
        "CAST(NULL AS bigint) AS row_count",
        "0L AS size_bytes",
        "0D AS size_mib",
        "CAST(NULL AS string) AS partitioning_type",
        "false AS require_partition_filter",
        "0 AS num_clustering_fields",
    )


def category(name: F.Column) -> F.Column:
    out = None
    for prefix, label in CATEGORY_PREFIXES:
        out = (out.when if out is not None else F.when)(name.startswith(prefix), F.lit(label))
    return out.otherwise(F.lit("Other"))


def storage_cost_report(stats: DataFrame, per_gib_month: float = ACTIVE_PER_GIB_MONTH, per_tib: float = SCAN_PER_TIB) -> DataFrame:
    """Non-empty tables by size with storage and full-scan cost."""
    b = F.col("size_bytes")
    return (
        stats.filter(b > 0)
        .select(
            "table_name",
            "table_type",
            "row_count",
            round_half_away(b / F.lit(GIB), 2).alias("size_gib"),
            round_half_away(b / F.lit(GIB) * F.lit(per_gib_month), 4).alias("storage_cost_monthly"),
            round_half_away(b / F.lit(TIB) * F.lit(per_tib), 4).alias("full_scan_cost"),
            category(F.col("table_name")).alias("category"),
            "size_bytes",
        )
        .orderBy(F.col("size_bytes").desc(), "table_name")
        .drop("size_bytes")
    )


def storage_projection(
    stats: DataFrame, active: float = ACTIVE_PER_GIB_MONTH, long_term: float = LONG_TERM_PER_GIB_MONTH
) -> DataFrame:
    """Total stored GiB priced as active and as long-term storage."""
    return stats.agg(
        F.count(F.lit(1)).alias("tables"),
        F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("double").alias("_bytes"),
    ).select(
        "tables",
        (F.col("_bytes") / F.lit(GIB)).alias("total_gib"),
        (F.col("_bytes") / F.lit(GIB) * F.lit(active)).alias("active_cost"),
        (F.col("_bytes") / F.lit(GIB) * F.lit(long_term)).alias("long_term_cost"),
    )


# Layout rules: (priority, recommendation, advice).
LAYOUT_RULES = [
    ("HIGH", "PARTITIONING", "Partition this large table by its date column so filters prune files."),
    ("MEDIUM", "CLUSTERING", "Sort or cluster by the most filtered keys so row groups can be skipped."),
    ("LOW", "PARTITION_FILTER", "Require a partition filter so no query scans every partition."),
]


def layout_recommendations(stats: DataFrame, big: int = 100_000, medium: int = 10_000) -> DataFrame:
    """Up to three layout advices per non-empty table."""
    rows = F.col("row_count")
    tests = [
        (rows > F.lit(big)) & F.col("partitioning_type").isNull(),
        (rows > F.lit(medium)) & (F.col("num_clustering_fields") == 0),
        F.col("partitioning_type").isNotNull() & ~F.coalesce(F.col("require_partition_filter"), F.lit(False)),
    ]
    advices = [
        F.when(t, F.struct(F.lit(p).alias("priority"), F.lit(r).alias("recommendation"), F.lit(a).alias("advice")))
        for t, (p, r, a) in zip(tests, LAYOUT_RULES)
    ]
    return (
        stats.filter(rows > 0)
        .select("table_name", "row_count", F.explode(F.array_compact(F.array(*advices))).alias("_a"))
        .select("table_name", "row_count", "_a.priority", "_a.recommendation", "_a.advice")
    )


def query_audit(
    jobs: DataFrame,
    as_of: str | dt.datetime,
    days: float = 7,
    k: int = 20,
    user: str | None = None,
    per_tib: float = SCAN_PER_TIB,
) -> DataFrame:
    """The most expensive finished, error-free selects of the last days."""
    cond = (
        (F.col("creation_time") >= minus_days(as_of, days))
        & (F.col("state") == "DONE")
        & F.col("error_result").isNull()
    )
    if user is not None:
        cond = cond & (F.col("user_email") == F.lit(user))
    billed = F.col("total_bytes_billed")
    flag = (
        F.when(billed > F.lit(TIB), F.lit("EXPENSIVE")).when(billed > F.lit(100 * GIB), F.lit("MODERATE")).otherwise(
            F.lit("EFFICIENT")
        )
    )
    elapsed = (F.unix_micros("end_time") - F.unix_micros("start_time")) / F.lit(1_000_000.0)
    return (
        _selects(jobs)
        .filter(cond)
        .orderBy(billed.desc_nulls_last(), "job_id")
        .limit(k)
        .select(
            "job_id",
            "user_email",
            (F.col("total_slot_ms") / F.lit(1000.0)).alias("slot_seconds"),
            (F.col("total_bytes_processed") / F.lit(GIB)).alias("gib_processed"),
            (billed / F.lit(GIB)).alias("gib_billed"),
            (billed / F.lit(TIB) * F.lit(per_tib)).alias("cost"),
            elapsed.alias("elapsed_seconds"),
            safe_div(billed.cast("double"), F.col("total_bytes_processed").cast("double")).alias("billed_ratio"),
            "cache_hit",
            flag.alias("cost_flag"),
        )
    )


def daily_usage(jobs: DataFrame, as_of: str | dt.datetime, days: float = 30, per_tib: float = SCAN_PER_TIB) -> DataFrame:
    """Selects per UTC day: count, TiB billed, cost, mean GiB, cache-hit rate."""
    t = F.col("creation_time")
    return (
        _selects(jobs)
        .filter((t >= minus_days(as_of, days)) & (t <= ts_lit(as_of)))
        .groupBy(F.to_date(t).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("queries"),
            (F.sum("total_bytes_billed") / F.lit(TIB)).alias("tib_billed"),
            F.avg(F.col("total_bytes_processed") / F.lit(GIB)).alias("avg_gib_processed"),
            (F.count_if(F.col("cache_hit")) / F.count(F.lit(1))).alias("cache_hit_rate"),
        )
        .select(
            "day",
            "queries",
            "tib_billed",
            (F.col("tib_billed") * F.lit(per_tib)).alias("cost"),
            "avg_gib_processed",
            "cache_hit_rate",
        )
        .orderBy(F.col("day").desc())
    )


def usage_totals(daily: DataFrame) -> DataFrame:
    """Sums over the daily rows and the unweighted mean of daily hit rates."""
    return daily.agg(
        F.sum("queries").alias("queries"),
        F.sum("tib_billed").alias("tib_billed"),
        F.sum("cost").alias("cost"),
        F.avg("cache_hit_rate").alias("avg_cache_hit_rate"),
    )


def monthly_budget_status(
    jobs: DataFrame,
    as_of: str | dt.datetime,
    budget_tib: float = 1.0,
    warn: float = 0.8,
    per_tib: float = SCAN_PER_TIB,
) -> DataFrame:
    """Month-to-date select spend against a budget: HEALTHY, WARNING or ALERT."""
    as_of_dt = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=as_utc_micros(as_of))
    month_start = as_of_dt.replace(day=1, hour=0, minute=0, second=0, microsecond=0)
    t = F.col("creation_time")
    month = _selects(jobs).filter((t >= ts_lit(month_start)) & (t <= ts_lit(as_of)))
    g = month.agg(
        F.coalesce(F.sum("total_bytes_billed") / F.lit(TIB), F.lit(0.0)).alias("tib_billed"),
        F.count(F.lit(1)).alias("queries"),
    )
    share = F.col("tib_billed") / F.lit(float(budget_tib))
    status = F.when(share >= F.lit(1.0), F.lit("ALERT")).when(share >= F.lit(warn), F.lit("WARNING")).otherwise(
        F.lit("HEALTHY")
    )
    return g.select(
        "tib_billed",
        (F.col("tib_billed") * F.lit(per_tib)).alias("cost"),
        "queries",
        share.alias("share_used"),
        (F.lit(float(budget_tib)) - F.col("tib_billed")).alias("remaining_tib"),
        status.alias("status"),
    )


def budget_exit_code(status: DataFrame) -> int:
    """Process exit code for a budget check: 1 on ALERT, else 0.

    Collects the single status row the check produces.
    """
    row = status.select("status").first()
    return 1 if row is not None and row["status"] == "ALERT" else 0


def weekly_usage(jobs: DataFrame, as_of: str | dt.datetime, days: float = 90) -> DataFrame:
    """GiB billed per Sunday-based week over every job kind, newest first."""
    return (
        jobs.filter(F.col("creation_time") >= minus_days(as_of, days))
        .groupBy(sunday_week_start(F.to_date("creation_time")).alias("week_start"))
        .agg(
            F.coalesce(F.sum("total_bytes_billed") / F.lit(GIB), F.lit(0.0)).alias("gib_billed"),
            F.count(F.lit(1)).alias("jobs"),
        )
        .orderBy(F.col("week_start").desc())
    )


def expensive_queries(jobs: DataFrame, as_of: str | dt.datetime, days: float = 7, k: int = 10) -> DataFrame:
    """The ``k`` largest jobs of any kind by billed bytes over recent days."""
    return (
        jobs.filter((F.col("creation_time") >= minus_days(as_of, days)) & F.col("total_bytes_billed").isNotNull())
        .orderBy(F.col("total_bytes_billed").desc(), "job_id")
        .limit(k)
        .select(
            "job_id",
            "user_email",
            "job_type",
            "statement_type",
            (F.col("total_bytes_billed") / F.lit(GIB)).alias("gib_billed"),
            "creation_time",
        )
    )


def query_pattern(query: Column) -> Column:
    """A query's text without comments, literals, layout and letter case."""
    # Quoted text comes first in the pattern, so marks of a comment inside it stay.
    text = r"'[^']*+(?:''[^']*+)*+'"
    plain = F.regexp_replace(query, F.lit(rf"(?s)({text})|--[^\r\n]*+|/\*.*?\*/"), F.lit("$1"))
    plain = F.regexp_replace(plain, text, "?")
    plain = F.regexp_replace(plain, r"(?<![\p{L}\p{N}_])[0-9]++(?:\.[0-9]++)?+(?![\p{L}\p{N}_])", "?")
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.trim(F.regexp_replace(plain, r"[ \t\r\n]+", " ")), letters, letters.lower())


def repeated_queries(jobs: DataFrame, price_per_tib: float = SCAN_PER_TIB, min_runs: int = 2) -> DataFrame:
    """Select queries run again and again with other literals, the most expensive first."""
    done = (F.col("state") == "DONE") & F.col("error_result").isNull() & F.col("query").isNotNull()
    selects = jobs.filter(done & (F.col("job_type") == "QUERY") & (F.col("statement_type") == "SELECT"))
    return (
        selects.withColumn("query_pattern", query_pattern(F.col("query")))
        .groupBy("query_pattern")
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.count_distinct("user_email").alias("users"),
            (F.coalesce(F.sum("total_bytes_billed"), F.lit(0)) / F.lit(float(1024**4))).alias("tib_billed"),
            F.count_if(F.coalesce("cache_hit", F.lit(False))).alias("cached_runs"),
        )
        .filter(F.col("runs") >= min_runs)
        .withColumn("cost", F.lit(price_per_tib) * F.col("tib_billed"))
        .select("query_pattern", "runs", "users", "tib_billed", "cost", "cached_runs")
        .orderBy(F.col("cost").desc(), "query_pattern")
    )
