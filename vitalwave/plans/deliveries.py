"""Jobs over newly delivered recordings: load and report them, or compare them with the facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalwave import schemas
from vitalwave.operators import hrv, performance, sessions, stress, zones
from vitalwave.operators.moments import minute_moments
from vitalwave.plans.ingest import run_ingest
from vitalwave.session import fresh_shared_dir
from vitalwave.sinks.storage import materialize
from vitalwave.sources import raw_files
from vitalwave.sources.tables import feature_rows


def process_new_recordings(
    spark: SparkSession,
    files: DataFrame,
    issues: DataFrame,
    measurements: DataFrame,
    subjects: DataFrame,
    target: str,
    include_problematic: bool = False,
) -> DataFrame:
    """Load the delivered folders and return a performance card for each new session.

    ``target`` gets the facts by day, a row per loaded session and the ingest report.
    ``measurements`` holds what was loaded elsewhere before. Only subjects with a new
    session are computed, over all of their facts, because a resting baseline pools a
    subject's sessions. A session is new until its session row is stored, so a second
    run returns and adds nothing, and one after a stop finishes what was begun.
    """
    report = run_ingest(spark, files, issues, f"{target}/facts", f"{target}/sessions", include_problematic, elsewhere=measurements)
    report.write.mode("append").parquet(f"{target}/reports")
    fresh = report.filter(F.col("rows_loaded") > 0).select("session_id").distinct()

    columns = schemas.MEASUREMENTS.fieldNames()
    loaded = spark.read.schema(schemas.MEASUREMENTS).parquet(f"{target}/facts").select(*columns)
    stored_sessions = spark.read.schema(schemas.SESSIONS).parquet(f"{target}/sessions").join(fresh, "session_id", "left_semi")
    affected = stored_sessions.select("subject_id").distinct()
    rows = measurements.select(*columns).unionByName(loaded)
    # Several features follow from these few facts, which are read and chosen once.
    mine = materialize(rows.join(affected, "subject_id", "left_semi").select(*columns), fresh_shared_dir(spark, "affected_facts"))
    facts = feature_rows(mine)
    all_sessions = sessions.build_sessions(mine, issues)
    minutes = stress.signal_minutes(facts)
    scored = stress.stress_indicators(minutes, stress.subject_baselines(minutes, all_sessions))

    def new(df: DataFrame) -> DataFrame:
        return df.join(fresh, "session_id", "left_semi")

    new_facts = new(facts)
    return performance.session_performance(
        new(all_sessions),
        subjects,
        minute_moments(new_facts),
        zones.session_zone_summary(zones.exercise_zones(new_facts, subjects)),
        new(scored),
        hrv.hrv_metrics(new_facts),
    )


def reconcile_deliveries(files: DataFrame, measurements: DataFrame, target: str, tolerance: float = 1e-9) -> DataFrame:
    """Compare recordings that were delivered again with their stored facts, sample by sample.

    Samples match by session, signal and instant. The result has a row per session
    and signal with the instants on each side, those on one side only, and those
    whose delivered value no stored value equals. Missing and altered samples are
    stored as delivered in ``target``'s ``corrections``, by day; the facts stay as
    they are.
    """
    spark = files.sparkSession
    folders = raw_files.with_path_keys(files).select("session_id").distinct()
    known = materialize(measurements.select("session_id").join(folders, "session_id", "left_semi").distinct(), fresh_shared_dir(spark, "known_sessions"))
    again = raw_files.with_path_keys(files).join(known, "session_id", "left_semi").select(*files.columns)
    columns = schemas.MEASUREMENTS.fieldNames()
    sent = raw_files.parse_signal_files(raw_files.spread_files(again)).select(*columns)
    kept = measurements.join(known, "session_id", "left_semi").select(*columns)

    value = F.nanvl("value", F.lit(None).cast("double"))
    sides = sent.withColumn("_sent", F.lit(True)).unionByName(kept.withColumn("_sent", F.lit(False)))
    row = F.struct(*columns)
    # An instant has a handful of rows: the copies of one sample.
    instants = sides.groupBy("session_id", "signal_type", "measurement_timestamp").agg(
        F.collect_set(F.when(F.col("_sent"), row)).alias("_rows"),
        F.collect_set(F.when(~F.col("_sent"), value)).alias("_values"),
        F.count_if(~F.col("_sent")).alias("_kept"),
    )

    def unmatched(sample: F.Column) -> F.Column:
        near = F.exists("_values", lambda v: F.abs(v - sample["value"]) <= F.lit(tolerance))
        return ~F.coalesce(near, F.lit(False))

    delivered, stored = F.size("_rows") > 0, F.col("_kept") > 0
    differing = F.when(delivered, F.filter("_rows", unmatched))
    compared = materialize(
        instants.select(
            "session_id",
            "signal_type",
            delivered.alias("delivered"),
            stored.alias("stored"),
            F.when(F.size(differing) > 0, differing).alias("corrections"),
        ),
        fresh_shared_dir(spark, "compared_samples"),
    )
    (
        compared.select(F.inline("corrections"))
        .withColumn("measurement_date", F.to_date("measurement_timestamp"))
        .write.mode("overwrite")
        .partitionBy("measurement_date")
        .parquet(f"{target}/corrections")
    )
    return compared.groupBy("session_id", "signal_type").agg(
        F.count_if("delivered").alias("delivered"),
        F.count_if("stored").alias("stored"),
        F.count_if(F.col("delivered") & ~F.col("stored")).alias("missing"),
        F.count_if(~F.col("delivered") & F.col("stored")).alias("extra"),
        F.count_if(F.col("delivered") & F.col("stored") & F.col("corrections").isNotNull()).alias("altered"),
    )
