"""The ingest job: raw recording folders into the fact and session tables.

Order of work, all on executors:

1. Parse every signal file of every folder (array expressions per file).
2. Decide per session from the known-issue registry (always-excluded issues
   never load; on-request issues load only when asked).
3. Drop sessions that have a session row already, before their files are split.
4. Append the facts by day, and after them the session rows. A load that was
   stopped in between lacks its session rows; the next run appends only the
   samples that are missing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalwave import schemas
from vitalwave.operators.sessions import apply_known_issues, build_sessions
from vitalwave.session import fresh_shared_dir, partitions_for
from vitalwave.sinks.storage import conform, materialize, write_measurements
from vitalwave.sources import raw_files


def session_folders(files: DataFrame) -> DataFrame:
    """One row per recording folder: subject, session type and session id."""
    return (
        raw_files.with_path_keys(files)
        .select("subject_id", "session_type", "session_id")
        .dropDuplicates(["session_id"])
    )


def _loaded_sessions(existing: DataFrame | None) -> DataFrame | None:
    if existing is None:
        return None
    return existing.select("session_id").distinct()


def sessions_to_load(
    files: DataFrame, issues: DataFrame, existing: DataFrame | None, include_problematic: bool = False
) -> DataFrame:
    """Session ids that pass the registry and are not loaded yet."""
    decided = apply_known_issues(session_folders(files), issues, include_problematic)
    ok = decided.filter(F.col("load")).select("session_id")
    loaded = _loaded_sessions(existing)
    return ok if loaded is None else ok.join(loaded, "session_id", "left_anti")


def ingest_sensor_files(
    files: DataFrame, issues: DataFrame, existing: DataFrame | None = None, include_problematic: bool = False
) -> DataFrame:
    """Measurement rows that an ingest run appends to the fact table."""
    keep = sessions_to_load(files, issues, existing, include_problematic)
    # Whole files of other sessions go before any is split into samples.
    wanted = raw_files.with_path_keys(files).join(keep, "session_id", "left_semi").select(*files.columns)
    return raw_files.parse_signal_files(raw_files.spread_files(wanted)).select(*schemas.MEASUREMENTS.fieldNames())


def load_measurements(
    spark: SparkSession,
    root: str,
    issues: DataFrame,
    session_type: str | None = None,
    subject: str | None = None,
    include_problematic: bool = False,
    existing: DataFrame | None = None,
) -> DataFrame:
    """Measurement rows from a raw recording tree, for one or all subjects.

    ``root`` holds ``<SESSION_TYPE>/<subject>/<SIGNAL>.csv`` folders. The
    type and subject filters apply to the path keys before any body is split.
    """
    files = raw_files.read_sensor_tree(spark, root)
    keyed = raw_files.with_path_keys(files)
    if session_type is not None:
        keyed = keyed.filter(F.col("session_type") == F.lit(session_type))
    if subject is not None:
        keyed = keyed.filter(F.col("subject_id") == F.lit(subject))
    return ingest_sensor_files(keyed.select("path", "body", "modified_at"), issues, existing, include_problematic)


def ingest_report(
    files: DataFrame, issues: DataFrame, existing: DataFrame | None = None, include_problematic: bool = False
) -> DataFrame:
    """Per signal file (and per expected file that is absent): status and rows.

    Status checks go MISSING, SKIPPED, EMPTY, BAD, then LOADED.
    """
    keyed = raw_files.with_path_keys(files)
    present = raw_files.with_lines(keyed.filter(F.col("signal_file").isin(raw_files.SIGNAL_FILES)))
    present = present.select(
        "path",
        "session_id",
        "signal_file",
        F.lit(False).alias("_missing"),
        (F.col("line_count") == 0).alias("_empty"),
        (~raw_files.loadable(present)).alias("_bad"),
        (F.size("data") * F.when(F.col("signal_file") == "ACC", F.lit(3)).otherwise(F.lit(1))).alias("_rows"),
    )
    expected = F.array(*[F.lit(n) for n in raw_files.SIGNAL_FILES])
    folders = keyed.groupBy("folder", "session_id").agg(
        F.collect_set(F.when(F.col("signal_file").isin(raw_files.SIGNAL_FILES), F.col("signal_file"))).alias("_have")
    )
    missing = folders.select(
        "folder", "session_id", F.explode(F.array_except(expected, F.col("_have"))).alias("signal_file")
    ).select(
        F.concat(F.col("folder"), F.col("signal_file"), F.lit(".csv")).alias("path"),
        "session_id",
        "signal_file",
        F.lit(True).alias("_missing"),
        F.lit(False).alias("_empty"),
        F.lit(False).alias("_bad"),
        F.lit(0).alias("_rows"),
    )
    keep = sessions_to_load(files, issues, existing, include_problematic).withColumn("_load", F.lit(True))
    report = present.unionByName(missing).join(keep, "session_id", "left")
    status = (
        F.when(F.col("_missing"), F.lit("MISSING"))
        .when(F.col("_load").isNull(), F.lit("SKIPPED"))
        .when(F.col("_empty"), F.lit("EMPTY"))
        .when(F.col("_bad"), F.lit("BAD"))
        .otherwise(F.lit("LOADED"))
    )
    return report.select(
        "path",
        "session_id",
        "signal_file",
        status.alias("status"),
        F.when(status == "LOADED", F.col("_rows")).otherwise(F.lit(0)).cast("long").alias("rows_loaded"),
    )


def run_ingest(
    spark: SparkSession,
    files: DataFrame,
    issues: DataFrame,
    fact_path: str,
    sessions_path: str,
    include_problematic: bool = False,
    elsewhere: DataFrame | None = None,
) -> DataFrame:
    """Append new sessions' facts and session rows; return the file report.

    ``fact_path`` and ``sessions_path`` are Parquet folders; missing folders
    start empty. ``elsewhere`` holds sessions that are loaded already in another
    table. A session row is written last and marks a complete load: a session
    that has facts but no such row was cut short, and gets the samples it lacks.
    """
    stored, done = _read_or_none(spark, fact_path), _read_or_none(spark, sessions_path)
    loaded = [t.select("session_id") for t in (elsewhere, done) if t is not None]
    existing = reduce(DataFrame.union, loaded) if loaded else None
    report = materialize(ingest_report(files, issues, existing, include_problematic), fresh_shared_dir(spark, "ingest_report"))
    # Files are parsed once; laying out the facts and the session rows start from what that gave.
    parsed = materialize(ingest_sensor_files(files, issues, existing, include_problematic), fresh_shared_dir(spark, "parsed_files"))
    rows = parsed
    if stored is not None:
        first, last = parsed.agg(F.to_date(F.min("measurement_timestamp")), F.to_date(F.max("measurement_timestamp"))).first()
        # Only the days of the new samples can hold some of them already.
        same_days = stored.filter(F.col("measurement_date").between(F.lit(first), F.lit(last)))
        rows = rows.join(same_days.select("measurement_id"), "measurement_id", "left_anti")
    write_measurements(rows, fact_path, mode="append", partitions=partitions_for(parsed.count()))
    conform(build_sessions(parsed, issues), schemas.SESSIONS).write.mode("append").parquet(sessions_path)
    return report


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise
