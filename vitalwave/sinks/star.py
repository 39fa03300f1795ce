"""The study's six base tables, with required columns that no write can leave out.

Spark's Parquet tables accept NULL in any column, whatever their definition says.
All writes to these tables therefore go through this module: :func:`fill` sets rows
without a required column aside, and :func:`append` refuses a batch that has one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from vitalwave import schemas
from vitalwave.sinks.storage import conform

_REJECTED = "rejected"
_DAY = "measurement_date"


@dataclass(frozen=True)
class BaseTable:
    columns: StructType
    required: tuple[str, ...]
    by_day: bool = False

    @property
    def schema(self) -> StructType:
        return StructType([StructField(f.name, f.dataType, f.name not in self.required) for f in self.columns.fields])


BASE_TABLES = {
    "dim_subjects": BaseTable(schemas.SUBJECTS, ("subject_id",)),
    "dim_sessions": BaseTable(schemas.SESSIONS, ("session_id", "subject_id", "session_type")),
    "dim_signal_types": BaseTable(schemas.SIGNAL_CATALOG, ("signal_type",)),
    "dim_protocol_stages": BaseTable(schemas.PROTOCOL_STAGES, ("stage_id", "session_type", "stage_name")),
    "fact_physiological_measurements": BaseTable(schemas.MEASUREMENTS, tuple(schemas.FACT_REQUIRED), by_day=True),
    "fact_session_metrics": BaseTable(schemas.SESSION_METRICS, ("metric_id", "subject_id", "session_id")),
}


def _laid_out(rows: DataFrame, table: BaseTable) -> tuple[DataFrame, list[str]]:
    """Facts get a day column, and a few files for each day however many rows it has."""
    if not table.by_day:
        return rows, []
    dated = rows.withColumn(_DAY, F.to_date("measurement_timestamp"))
    return dated.repartition(_DAY, F.pmod(F.hash("session_id", "signal_type", F.date_trunc("minute", "measurement_timestamp")), F.lit(16))), [_DAY]


def fill(source: DataFrame, warehouse: str, name: str) -> tuple[int, int]:
    """Replace a base table by the source's rows; returns how many were written and rejected.

    Rows with NULL in a required column are stored too, but apart, where
    :func:`rejected` finds them. One pass over the source writes both. The numbers
    come from the stored files, so a task that ran twice doesn't count twice.
    """
    table = BASE_TABLES[name]
    typed = source.select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in table.columns.fields))
    missing = F.lit(False)
    for column in table.required:
        missing = missing | F.col(column).isNull()
    rows, days = _laid_out(typed.withColumn(_REJECTED, missing), table)
    rows.write.mode("overwrite").partitionBy(_REJECTED, *days).parquet(_folder(warehouse, name))
    spark = source.sparkSession
    return read(spark, warehouse, name).count(), rejected(spark, warehouse, name).count()


def append(rows: DataFrame, warehouse: str, name: str) -> None:
    """Add rows to a base table; a NULL in a required column fails the write, and none are added."""
    table = BASE_TABLES[name]
    laid, days = _laid_out(conform(rows, table.schema).withColumn(_REJECTED, F.lit(False)), table)
    laid.write.mode("append").partitionBy(_REJECTED, *days).parquet(_folder(warehouse, name))


def read(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """A base table; the facts also have the day that they are stored by."""
    return _stored(spark, warehouse, name).filter(~F.col(_REJECTED)).drop(_REJECTED)


def rejected(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """The source rows that lacked a required column."""
    return _stored(spark, warehouse, name).filter(_REJECTED).drop(_REJECTED)


def _stored(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    table = BASE_TABLES[name]
    schema = StructType([*table.columns.fields]).add(_REJECTED, "boolean")
    return spark.read.schema(schema.add(_DAY, "date") if table.by_day else schema).parquet(_folder(warehouse, name))


def _folder(warehouse: str, name: str) -> str:
    return f"{warehouse.rstrip('/')}/{name}"


def build_star_schema(sources: dict[str, DataFrame], warehouse: str) -> DataFrame:
    """Fill every base table from its source; one row per table with its written and rejected rows."""
    counts = [(name, *fill(sources[name], warehouse, name)) for name in BASE_TABLES]
    spark = next(iter(sources.values())).sparkSession
    return spark.createDataFrame(counts, "table_name string, rows_written long, rows_rejected long")
