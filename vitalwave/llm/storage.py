"""Running batch functions on the executors and keeping what they return."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from vitalwave.session import fresh_shared_dir, ship_package

BATCH_BYTES = 8 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_batches(df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str | StructType) -> DataFrame:
    """df.mapInArrow, with this package at hand on every executor.

    Unless the session was started with another size, batches are small: a few
    very long texts make a large one.
    """
    spark = df.sparkSession
    ship_package(spark)
    if not spark.sparkContext.getConf().contains(_BATCH_SETTING):
        spark.conf.set(_BATCH_SETTING, str(BATCH_BYTES))

    def tidy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        # Workers live on; what this task freed goes back to the system.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(tidy, schema)


def stored(df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
    """Write df as Parquet to a new shared folder and read it back.

    Later stages then start from files that outlive a lost executor. The
    folder lies under ``spark.checkpoint.dir`` and stays there, because the
    caller's result is still to be read from it.
    """
    spark = df.sparkSession
    path = fresh_shared_dir(spark, name)
    writer = df.write.partitionBy(partition_by) if partition_by else df.write
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
