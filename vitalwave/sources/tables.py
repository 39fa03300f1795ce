"""Reading the stored input tables with their explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalwave import schemas
from vitalwave.functions.numeric import nan_to_null
from vitalwave.functions.time import ts_lit

# Every feature read of the facts starts here; earlier instants come from
# devices whose clock was never set.
FEATURE_SINCE = "2010-01-01"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One stored table, read with its declared schema."""
    return spark.read.schema(schemas.INPUTS[name]).parquet(table_path(root, name))


def read_ordered(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table with its stored order as ``_file`` and ``_row`` columns.

    The order is the file path and the row position inside the Parquet file,
    which Spark exposes as file metadata without reading any data twice.
    """
    return read_table(spark, root, name).select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )


def feature_rows(m: DataFrame, since: str = FEATURE_SINCE) -> DataFrame:
    """Facts from ``since`` on, with NaN values turned into NULL.

    The time filter sits on the raw column so it reaches the Parquet scan.
    """
    return m.filter(F.col("measurement_timestamp") >= ts_lit(since)).withColumn(
        "value", nan_to_null(F.col("value"))
    )
