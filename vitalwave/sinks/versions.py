"""Replacing a stored table whole while others, or the job itself, read it.

A table is a folder with one subfolder for each version and a log that names the
finished ones. A new version is written next to the old and becomes the table with
its log entry, so a job that stops halfway changes nothing, and a version can be
made from the one it replaces. Older versions stay for readers that still use them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_LOG = "version long, folder string"


def _log(path: str) -> str:
    return f"{path.rstrip('/')}/_log"


def current_folder(spark: SparkSession, path: str) -> tuple[int, str | None]:
    """Number and folder of the newest finished version; 0 and None without one."""
    try:
        last = spark.read.schema(_LOG).parquet(_log(path)).orderBy(F.desc("version"), F.desc("folder")).first()
    except AnalysisException as problem:
        if problem.getCondition() != "PATH_NOT_FOUND":
            raise
        last = None
    return (last.version, last.folder) if last else (0, None)


def read_current(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The newest finished version of a table."""
    _, folder = current_folder(spark, path)
    if folder is None:
        raise FileNotFoundError(f"no finished version of a table in {path}")
    return spark.read.schema(schema).parquet(f"{path.rstrip('/')}/{folder}")


def new_version(spark: SparkSession, path: str) -> tuple[int, str]:
    """Number and name for the next version's folder."""
    number = current_folder(spark, path)[0] + 1
    return number, f"v{number:06d}-{uuid.uuid4().hex[:8]}"


def finish_version(spark: SparkSession, path: str, number: int, folder: str) -> None:
    """Make a version that was written to its folder the table."""
    spark.createDataFrame([(number, folder)], _LOG).coalesce(1).write.mode("append").parquet(_log(path))
