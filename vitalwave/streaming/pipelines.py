"""Structured Streaming forms of the zone, minute, stress and HRV features.

Each pipeline reads measurement files as they arrive and writes to a sink
whose progress lives in a checkpoint folder, so a stopped query resumes
where it left off:

* Zones are a stateless filter plus a stream-static join, appended to a
  Parquet file sink (exactly-once through the sink's commit log).
* Minute aggregates keep their running state with no watermark, so a late
  row of any age still updates its minute. Each micro-batch writes the
  updated minutes into its own batch folder (overwritten if the batch is
  replayed); the current table is the newest version of each minute.
* HRV needs the previous beat in time order, and a late beat changes the
  pairing of its neighbours. Each batch appends its beats to a beat store
  bucketed by session and recomputes the sessions it touched from their
  buckets only, writing a new version of those sessions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitalwave import schemas
from vitalwave.operators import hrv as hrv_ops
from vitalwave.operators import stress as stress_ops
from vitalwave.operators import zones as zone_ops
from vitalwave.sources.tables import feature_rows


#: Files of a batch hold about so many bytes together, so that a batch's fixed cost is small beside its work.
BATCH_BYTES = 1 << 30


def measurement_stream(spark: SparkSession, path: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """A fact table as a stream of its Parquet files.

    ``path`` is one file or a folder of part files; new files in the folder
    arrive as new batches of at most ``batch_bytes``, or of one larger file.
    """
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = location.getFileSystem(spark._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schemas.MEASUREMENTS).option("maxBytesPerTrigger", str(batch_bytes))
    if store.getFileStatus(location).isDirectory():
        return reader.option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", "true").parquet(path)
    # A stream reads folders, so a single file is picked out of its own by name.
    return reader.option("pathGlobFilter", location.getName()).parquet(location.getParent().toString())


def start_zone_stream(stream: DataFrame, subjects: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append each exercise heart-rate sample's zone as it arrives."""
    zones = zone_ops.exercise_zones(feature_rows(stream), subjects)
    writer = zones.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.outputMode("append").start()


def _versioned_writer(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id)).write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    return write


def start_minute_stream(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep per-minute EDA, temperature and heart-rate aggregates current."""
    minutes = stress_ops.signal_minutes(feature_rows(stream))
    writer = (
        minutes.writeStream.outputMode("update")
        .foreachBatch(_versioned_writer(out))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def latest_versions(spark: SparkSession, out: str, keys: list[str]) -> DataFrame:
    """The newest version of each key among the batch folders of ``out``."""
    rows = spark.read.parquet(out)
    payload = [c for c in rows.columns if c not in (*keys, "_batch", "batch")]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*payload), F.col("_batch")).alias("_p"))
    return newest.select(*keys, *[F.col(f"_p.{c}").alias(c) for c in payload])


def start_stress_stream(
    stream: DataFrame, baselines: DataFrame, out: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Score updated minutes against stored baselines in every micro-batch."""
    minutes = stress_ops.signal_minutes(feature_rows(stream))

    def write(batch: DataFrame, batch_id: int) -> None:
        scored = stress_ops.stress_indicators(batch, baselines)
        scored.withColumn("_batch", F.lit(batch_id)).write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    writer = minutes.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


# Beats are stored in this many session buckets, so a micro-batch re-reads
# only the buckets of the sessions it touched.
BEAT_BUCKETS = 256


def _bucket(session_id: F.Column) -> F.Column:
    return F.pmod(F.xxhash64(session_id), F.lit(BEAT_BUCKETS)).cast("int")


def start_hrv_stream(stream: DataFrame, beats_store: str, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Minute HRV kept current as beats arrive, late beats placed by time."""
    beats = (
        feature_rows(stream)
        .filter(F.col("signal_type") == F.lit("IBI"))
        .select("subject_id", "session_id", "session_type", "measurement_timestamp", "signal_type", "value")
        .withColumn("_bucket", _bucket(F.col("session_id")))
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # The files of a batch are read once, into one file a bucket; the rest starts from those beats.
        arrived = f"{beats_store}/batch={batch_id}"
        rows = batch.withColumn("_batch", F.lit(batch_id))
        rows.repartition("_bucket").write.mode("overwrite").partitionBy("_bucket").parquet(arrived)
        touched = spark.read.schema(rows.schema).parquet(arrived).select("subject_id", "session_id", "_bucket").distinct()
        # At most BEAT_BUCKETS small integers reach the driver.
        buckets = [r["_bucket"] for r in touched.select("_bucket").distinct().collect()]
        if not buckets:
            return
        stored = spark.read.parquet(beats_store).filter(F.col("_bucket").isin(buckets)).drop("_batch", "batch")
        session_beats = stored.join(touched.drop("_bucket"), ["subject_id", "session_id"], "left_semi")
        metrics = hrv_ops.hrv_metrics(session_beats)
        metrics.withColumn("_batch", F.lit(batch_id)).write.mode("overwrite").parquet(f"{out}/batch={batch_id}")
        # A touched session with no qualifying minute still needs a version
        # marker, so older rows of that session are superseded.
        touched.drop("_bucket").withColumn("_batch", F.lit(batch_id)).write.mode("overwrite").parquet(
            f"{out}_sessions/batch={batch_id}"
        )

    writer = beats.writeStream.outputMode("append").foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_hrv(spark: SparkSession, out: str) -> DataFrame:
    """HRV rows of each session's newest recomputation."""
    marks = spark.read.parquet(f"{out}_sessions")
    newest = marks.groupBy("subject_id", "session_id").agg(F.max("_batch").alias("_batch"))
    rows = spark.read.parquet(out).drop("batch")
    return rows.join(newest, ["subject_id", "session_id", "_batch"], "left_semi").drop("_batch")

