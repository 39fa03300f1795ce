"""Writing and reading the stored tables.

The fact table is Parquet partitioned by UTC day and sorted inside each file
by subject, session type, signal and time, so day filters prune folders and
key filters skip row groups by their statistics.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vitalwave import schemas
from vitalwave.functions.time import ts_lit
from vitalwave.sinks import versions

CLUSTER_KEYS = ["subject_id", "session_type", "signal_type"]


def create_tables(spark: SparkSession, warehouse: str) -> list[str]:
    """Create the base tables as Parquet tables under ``warehouse`` if absent.

    Returns the table names. The fact table is partitioned by day.
    """
    layouts = {
        "fact_physiological_measurements": (schemas.FACT_TABLE, ["measurement_date"]),
        "dim_sessions": (schemas.SESSIONS, []),
        "dim_subjects": (schemas.SUBJECTS, []),
        "dim_signal_types": (schemas.SIGNAL_CATALOG, []),
        "dim_protocol_stages": (schemas.PROTOCOL_STAGES, []),
        "fact_session_metrics": (schemas.SESSION_METRICS, []),
    }
    for name, (schema, parts) in layouts.items():
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        if parts:
            cols += ", `measurement_date` date"
        part_sql = f" PARTITIONED BY ({', '.join(parts)})" if parts else ""
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet{part_sql} "
            f"LOCATION '{warehouse.rstrip('/')}/{name}'"
        )
    return list(layouts)


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast to the table's types and fail the job on a NULL required column.

    A required column that is NULL raises inside the task, so no partial file
    of a bad batch is ever committed.
    """
    cols = []
    for f in schema.fields:
        c = F.col(f.name).cast(f.dataType)
        if not f.nullable:
            c = F.when(c.isNull(), F.raise_error(F.lit(f"NULL in required column {f.name}"))).otherwise(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def write_measurements(m: DataFrame, path: str, mode: str = "append", partitions: int | None = None) -> None:
    """Write facts by day, each file sorted by the clustering keys and time.

    Range partitioning on (day, keys, time) splits even a very large subject
    across tasks, and gives each task a contiguous key range so its files'
    row-group statistics are tight.
    """
    rows = conform(m, schemas.FACT_TABLE).withColumn("measurement_date", F.to_date("measurement_timestamp"))
    order = ["measurement_date", *CLUSTER_KEYS, "measurement_timestamp"]
    laid = rows.repartitionByRange(partitions, *order) if partitions else rows.repartitionByRange(*order)
    (
        laid.sortWithinPartitions(*order)
        .write.mode(mode)
        .partitionBy("measurement_date")
        .parquet(path)
    )


def replace_measurements(m: DataFrame, path: str, partitions: int | None = None) -> DataFrame:
    """Make ``m`` the whole fact table at ``path`` and read it back.

    ``m`` may itself be read from that table: the new facts are a version of their
    own, and take the place of the old ones once they are complete. ``partitions`` is
    the number of tasks that sort them.
    """
    spark = m.sparkSession
    number, folder = versions.new_version(spark, path)
    write_measurements(m, f"{path.rstrip('/')}/{folder}", mode="errorifexists", partitions=partitions)
    versions.finish_version(spark, path, number, folder)
    return versions.read_current(spark, path, schemas.MEASUREMENTS)


def write_conformed(checked: DataFrame, fact_path: str, quarantine_path: str, mode: str = "append") -> None:
    """Valid rows go to the fact table, invalid rows with their reason to a
    quarantine table. ``checked`` is the output of conform_measurements."""
    write_measurements(checked.filter(F.col("valid")).drop("valid", "reason"), fact_path, mode=mode)
    checked.filter(~F.col("valid")).drop("valid").write.mode(mode).parquet(quarantine_path)


def materialize(df: DataFrame, path: str | None = None, view: str | None = None) -> DataFrame:
    """Replace a derived table whole (Parquet at ``path``) or a temp view.

    Returns the stored table read back, which also cuts the lineage of later
    layers built on it.
    """
    if view is not None:
        df.createOrReplaceTempView(view)
        return df
    if path is None:
        raise ValueError("materialize needs a path or a view name")
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def subjects_csv(subjects: DataFrame, path: str, table_path: str | None = None) -> DataFrame:
    """Write subjects as CSV with a header, integer ages and doubles at 10
    significant digits, then reload the CSV typed.

    When ``table_path`` is given the reloaded rows replace the subject table.
    """
    out = subjects.select(
        "subject_id",
        "cohort",
        F.col("age").cast("long").cast("string").alias("age"),
        *[
            F.when(F.col(c).isNotNull(), F.format_string("%.10g", F.col(c))).alias(c)
            for c in ("weight_kg", "height_cm", "bmi")
        ],
        "gender",
        F.date_format("enrollment_date", "yyyy-MM-dd").alias("enrollment_date"),
    )
    out.write.mode("overwrite").option("header", "true").csv(path)
    spark = subjects.sparkSession
    typed = spark.read.schema(schemas.SUBJECTS).option("header", "true").option("dateFormat", "yyyy-MM-dd").csv(path)
    if table_path is not None:
        typed.write.mode("overwrite").parquet(table_path)
        return spark.read.parquet(table_path)
    return typed


def inventory_json(inventory: DataFrame, path: str) -> None:
    """Write the folder inventory as JSON, one folder per session type."""
    inventory.write.mode("overwrite").partitionBy("session_type").json(path)


def scan_measurements(
    spark: SparkSession,
    path: str,
    since: str | dt.datetime | None,
    until: str | dt.datetime | None = None,
) -> DataFrame:
    """Time-bounded read of a fact table; a read without ``since`` is refused.

    On a day-partitioned table the bound also filters ``measurement_date`` so
    whole day folders are pruned; on a plain file it is pushed to the scan.
    """
    if since is None:
        raise ValueError("scan_measurements needs a lower time bound (since)")
    m = spark.read.parquet(path)
    ts = F.col("measurement_timestamp")
    cond = ts >= ts_lit(since)
    day_cond = F.col("measurement_date") >= F.to_date(ts_lit(since))
    if until is not None:
        cond = cond & (ts < ts_lit(until))
        day_cond = day_cond & (F.col("measurement_date") <= F.to_date(ts_lit(until)))
    if "measurement_date" in m.columns:
        return m.filter(day_cond & cond).select(*schemas.MEASUREMENTS.fieldNames(), "measurement_date")
    return m.filter(cond).withColumn("measurement_date", F.to_date(ts))


def store_daily_summaries(summaries: DataFrame, path: str) -> None:
    """Store daily summaries by day; a refresh replaces only the days it holds."""
    (
        summaries.repartition("measurement_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("measurement_date")
        .parquet(path)
    )
