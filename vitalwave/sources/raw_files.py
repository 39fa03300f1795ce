"""Raw sensor recordings: one row per file with its whole text body.

A folder ``raw/<SESSION_TYPE>/<subject>/`` holds one session's files. A
sample's time follows from its line number, so each file is kept whole in
one row and split into an array of lines; validation, numbering and timing
are array expressions on that row. Files therefore parse in parallel across
executors with no shuffle, and a bad cell rejects its file without a
per-file aggregate.

Files can come from ``sensor_files``-like tables (path, body, modified_at) or
from a directory tree through :func:`read_sensor_tree`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalwave.functions.numeric import plain_decimal
from vitalwave.functions.time import as_utc_micros, parse_start_cell
from vitalwave.operators.sessions import distinct_issues
from vitalwave.sources.catalog import DEFAULT_RATES

SIGNAL_FILES = ["BVP", "EDA", "TEMP", "ACC", "HR", "IBI"]
UNIFORM_FILES = ["BVP", "EDA", "TEMP", "HR"]
TAGS_FILE = "tags"
EXPECTED_FILES = SIGNAL_FILES + [TAGS_FILE]
ACC_AXES = ["ACC_X", "ACC_Y", "ACC_Z"]
# Raw accelerometer units per g.
ACC_COUNTS_PER_G = 64.0

_PATH_KEYS = r"([^/]+)/([^/]+)/([^/]+)\.csv$"
# Columns carried onto each exploded sample (the body itself never is).
_ROW_KEYS = ["subject_id", "session_id", "session_type", "signal_file", "start_time", "sample_rate"]


def read_sensor_tree(spark: SparkSession, root: str) -> DataFrame:
    """Every ``*.csv`` under ``root`` as (path, body, modified_at).

    Uses the whole-file text source, so each file is one row. Spark's sources
    read no zero-byte files, though their listing has them: those get an empty
    body and no modification time.
    """
    tree = {"recursiveFileLookup": "true", "pathGlobFilter": "*.csv"}
    files = (
        spark.read.options(**tree)
        .text(root, wholetext=True)
        .select(
            F.col("_metadata.file_path").alias("path"),
            F.col("value").alias("body"),
            F.col("_metadata.file_modification_time").alias("modified_at"),
        )
    )
    # The binary source opens no file for its path alone.
    listing = spark.read.format("binaryFile").options(**tree).load(root)
    # Local paths start with file:/// here and with file:/ in the file metadata.
    names = [(name.replace("file:///", "file:/", 1),) for name in listing.inputFiles()]
    names = spark.createDataFrame(names, "path string")
    empty = names.join(listing.select(F.col("_metadata.file_path").alias("path")), "path", "left_anti")
    return files.unionByName(empty.select("path", F.lit("").alias("body"), F.lit(None).cast("timestamp").alias("modified_at")))


def spread_files(files: DataFrame, partitions: int | None = None) -> DataFrame:
    """Spread file rows over ``partitions`` tasks.

    The default is the session's shuffle partition count, which follows the
    size of the data, or the number of cores if that is larger.

    Many files can share one Parquet row group, which Spark reads as a single
    task; splitting a file into its samples is the expensive step, so the
    bodies are shuffled once by path before it.
    """
    spark = files.sparkSession
    n = partitions or max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return files.repartition(n, "path")


def with_path_keys(files: DataFrame) -> DataFrame:
    """Session type, subject, file name, session id and folder from the path."""
    p = F.col("path")
    return files.withColumns(
        {
            "session_type": F.regexp_extract(p, _PATH_KEYS, 1),
            "subject_id": F.regexp_extract(p, _PATH_KEYS, 2),
            "signal_file": F.regexp_extract(p, _PATH_KEYS, 3),
            "folder": F.regexp_replace(p, r"[^/]+$", ""),
        }
    ).withColumn("session_id", F.concat_ws("_", F.col("subject_id"), F.col("session_type")))


def _lines(body: Column) -> Column:
    """Non-blank lines of a body; CRLF is the same as LF."""
    split = F.split(F.regexp_replace(F.coalesce(body, F.lit("")), "\r", ""), "\n")
    return F.filter(split, lambda x: F.trim(x) != F.lit(""))


def _cell(line: Column, i: int) -> Column:
    return F.trim(F.get(F.split(line, ","), i))


def _is_number(text: Column) -> Column:
    return plain_decimal(text).isNotNull()


def with_lines(files: DataFrame, ibi_header_rows: int = 1) -> DataFrame:
    """Adds the parsed header and the data lines of each signal file.

    Columns: ``start_time``, ``sample_rate`` (NULL for IBI, whose second line
    is data), ``data`` (array of data lines), ``header_ok`` and ``cells_ok``.
    IBI files have one header line; ``ibi_header_rows=2`` skips a second one.
    """
    lines = _lines(F.col("body"))
    is_ibi = F.col("signal_file") == F.lit("IBI")
    is_acc = F.col("signal_file") == F.lit("ACC")
    first = F.get(F.col("_lines"), 0)
    second = F.get(F.col("_lines"), 1)
    start = parse_start_cell(F.get(F.split(first, ","), 0))
    rate = F.when(~is_ibi, plain_decimal(_cell(second, 0)))
    data = F.when(is_ibi, F.filter(F.col("_lines"), lambda x, i: i >= ibi_header_rows)).otherwise(
        F.filter(F.col("_lines"), lambda x, i: i >= 2)
    )

    def bad_line(x: Column) -> Column:
        one = ~_is_number(_cell(x, 0))
        two = one | ~_is_number(_cell(x, 1))
        three = two | ~_is_number(_cell(x, 2))
        return F.when(is_acc, three).when(is_ibi, two).otherwise(one)

    header_ok = start.isNotNull() & (is_ibi | rate.isNotNull())
    return (
        files.withColumn("_lines", lines)
        .withColumns(
            {
                "start_time": start,
                "sample_rate": rate,
                "data": data,
                "line_count": F.size(F.col("_lines")),
            }
        )
        .withColumn("header_ok", header_ok)
        .withColumn("cells_ok", ~F.exists(F.col("data"), bad_line))
        .drop("_lines")
    )


def signal_headers(files: DataFrame) -> DataFrame:
    """Recording start, sample rate and data line count of each signal file."""
    parsed = with_lines(with_path_keys(files).filter(F.col("signal_file").isin(SIGNAL_FILES)))
    return parsed.select(
        "path",
        "start_time",
        "sample_rate",
        F.size("data").cast("long").alias("data_lines"),
        F.coalesce(F.col("header_ok"), F.lit(False)).alias("header_ok"),
    )


def loadable(parsed: DataFrame) -> Column:
    """A file loads when its header parses, its rate is positive (IBI has
    none) and every needed data cell is a number."""
    rate_ok = (F.col("signal_file") == F.lit("IBI")) | (F.col("sample_rate") > F.lit(0.0))
    return F.coalesce(F.col("header_ok") & rate_ok & F.col("cells_ok"), F.lit(False))


def _offset_micros(i: Column, rate: Column) -> Column:
    """start + i/rate, rounded to the microsecond."""
    return F.round(i.cast("double") * F.lit(1_000_000.0) / rate, 0).try_cast("long")


def _measurement(signal: Column, i: Column, ts_us: Column, value: Column) -> list[Column]:
    return [
        F.concat_ws("_", F.col("session_id"), signal, i.cast("string")).alias("measurement_id"),
        "subject_id",
        "session_id",
        F.timestamp_micros(ts_us).alias("measurement_timestamp"),
        signal.alias("signal_type"),
        value.alias("value"),
        "session_type",
        F.lit("VALID").alias("data_quality_flag"),
    ]


def uniform_signal(parsed: DataFrame) -> DataFrame:
    """BVP, EDA, TEMP and HR: data line i is one sample at start + i/rate."""
    rows = parsed.filter(F.col("signal_file").isin(UNIFORM_FILES)).select(
        *_ROW_KEYS, F.posexplode("data").alias("_i", "_line")
    )
    ts = F.unix_micros("start_time") + _offset_micros(F.col("_i"), F.col("sample_rate"))
    return rows.select(*_measurement(F.col("signal_file"), F.col("_i"), ts, _cell(F.col("_line"), 0).cast("double")))


def accelerometer(parsed: DataFrame) -> DataFrame:
    """ACC: each x,y,z line gives ACC_X, ACC_Y and ACC_Z rows in g with the
    same time and index."""
    rows = parsed.filter(F.col("signal_file") == F.lit("ACC")).select(
        *_ROW_KEYS, F.posexplode("data").alias("_i", "_line")
    )
    axes = F.array(
        *[
            F.struct(F.lit(axis).alias("_axis"), (_cell(F.col("_line"), k).cast("double") / F.lit(ACC_COUNTS_PER_G)).alias("_v"))
            for k, axis in enumerate(ACC_AXES)
        ]
    )
    ts = F.unix_micros("start_time") + _offset_micros(F.col("_i"), F.col("sample_rate"))
    return rows.select(*_ROW_KEYS, "_i", F.inline(axes)).select(*_measurement(F.col("_axis"), F.col("_i"), ts, F.col("_v")))


def beat_intervals(parsed: DataFrame) -> DataFrame:
    """IBI: line i is (offset s, interval s) at start + offset."""
    rows = parsed.filter(F.col("signal_file") == F.lit("IBI")).select(
        *_ROW_KEYS, F.posexplode("data").alias("_i", "_line")
    )
    offset = F.round(plain_decimal(_cell(F.col("_line"), 0)) * F.lit(1_000_000.0), 0).try_cast("long")
    ts = F.unix_micros("start_time") + offset
    return rows.select(*_measurement(F.lit("IBI"), F.col("_i"), ts, _cell(F.col("_line"), 1).cast("double")))


def parse_signal_files(files: DataFrame, ibi_header_rows: int = 1) -> DataFrame:
    """Measurement rows from every loadable signal file."""
    parsed = with_lines(with_path_keys(files).filter(F.col("signal_file").isin(SIGNAL_FILES)), ibi_header_rows)
    good = parsed.filter(loadable(parsed))
    return uniform_signal(good).unionByName(accelerometer(good)).unionByName(beat_intervals(good))


def event_tags(files: DataFrame) -> DataFrame:
    """Button presses numbered from 1 in file order with time since the first.

    Unparseable lines are dropped before numbering. The earliest press is an
    array minimum inside the file's row.
    """
    tags = with_path_keys(files).filter(F.col("signal_file") == F.lit(TAGS_FILE))
    times = F.filter(
        F.transform(_lines(F.col("body")), lambda x: F.unix_micros(parse_start_cell(x))), lambda t: t.isNotNull()
    )
    rows = tags.select("session_id", times.alias("_t")).withColumn("_first", F.array_min("_t"))
    exploded = rows.select("session_id", "_first", F.posexplode("_t").alias("_i", "_us"))
    secs = (F.col("_us") - F.col("_first")) / F.lit(1_000_000.0)
    return exploded.select(
        "session_id",
        (F.col("_i") + F.lit(1)).cast("long").alias("event_number"),
        F.timestamp_micros("_us").alias("tag_time"),
        secs.alias("seconds_since_first"),
        (secs / F.lit(60.0)).alias("minutes_since_first"),
    )


def headerless_signal(files: DataFrame, default_start: str | dt.datetime) -> DataFrame:
    """Single-column files whose first cell is no start time: every numeric
    line is data at the signal's default rate from ``default_start``."""
    keyed = with_path_keys(files).filter(F.col("signal_file").isin(UNIFORM_FILES))
    lines = _lines(F.col("body"))
    first_start = parse_start_cell(F.get(F.split(F.get(lines, 0), ","), 0))
    rates = F.create_map(*[x for name, rate in DEFAULT_RATES.items() for x in (F.lit(name), F.lit(rate))])
    values = F.filter(F.transform(lines, lambda x: plain_decimal(_cell(x, 0))), lambda v: v.isNotNull())
    rows = (
        keyed.filter(first_start.isNull() & (F.size(lines) > 0))
        .select("session_id", "signal_file", rates[F.col("signal_file")].alias("_rate"), values.alias("_v"))
        .select("session_id", "signal_file", "_rate", F.posexplode("_v").alias("_i", "value"))
    )
    ts = F.lit(as_utc_micros(default_start)) + _offset_micros(F.col("_i"), F.col("_rate"))
    return rows.select(
        F.concat_ws("_", F.col("session_id"), F.col("signal_file"), F.col("_i").cast("string")).alias("measurement_id"),
        "session_id",
        F.col("signal_file").alias("signal_type"),
        F.timestamp_micros(ts).alias("measurement_timestamp"),
        "value",
    )


def dataset_inventory(files: DataFrame, issues: DataFrame) -> DataFrame:
    """Per folder: expected files present, missing names, MiB, issue, quality.

    One aggregate per folder (bounded by the files in it), then the issue
    lookup, which has one row per (subject, session type).
    """
    keyed = with_path_keys(files)
    expected = F.array(*[F.lit(n) for n in EXPECTED_FILES])
    folders = keyed.groupBy("session_type", "subject_id").agg(
        F.collect_set(F.when(F.col("signal_file").isin(EXPECTED_FILES), F.col("signal_file"))).alias("_present"),
        (F.sum(F.octet_length("body")) / F.lit(1048576.0)).alias("size_mib"),
    )
    inv = folders.join(distinct_issues(issues), ["subject_id", "session_type"], "left")
    missing = F.array_sort(F.array_except(expected, F.col("_present")))
    quality = (
        F.when(F.col("issue").isNotNull(), F.lit("PROBLEMATIC"))
        .when(F.size(missing) > 0, F.lit("INCOMPLETE"))
        .otherwise(F.lit("GOOD"))
    )
    return inv.select(
        "session_type",
        "subject_id",
        F.size("_present").cast("int").alias("files_present"),
        missing.alias("missing_files"),
        F.coalesce(F.col("size_mib"), F.lit(0.0)).alias("size_mib"),
        "issue",
        quality.alias("quality"),
    )


def inventory_summary(inventory: DataFrame) -> DataFrame:
    """Folders, counts per quality and total MiB per session type."""
    q = F.col("quality")
    return inventory.groupBy("session_type").agg(
        F.count(F.lit(1)).alias("folders"),
        F.count_if(q == "GOOD").alias("good"),
        F.count_if(q == "INCOMPLETE").alias("incomplete"),
        F.count_if(q == "PROBLEMATIC").alias("problematic"),
        F.sum("size_mib").alias("total_mib"),
    )
