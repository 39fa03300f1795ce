"""Spark session helpers shared by jobs and tests."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

#: Rows that one task sorts; a measurement row takes some 200 to 300 bytes there.
ROWS_PER_TASK = 500_000

_LOCAL_FALLBACK: dict[str, str] = {}
_SHIPPED: set[str] = set()


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "vitalwave") -> SparkSession:
    """A session configured the way the library expects: UTC clock, AQE on.

    On a cluster, pass the cluster's master and a shuffle partition count sized
    so one partition holds roughly 128-256 MB of shuffled data.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def use_utc(spark: SparkSession) -> None:
    """All dates and minute buckets are UTC; pin the session clock to UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def partitions_for(rows: int) -> int:
    """So many partitions that a task's share, and its memory, stays the same however many rows there are."""
    return max(1, -(-rows // ROWS_PER_TASK))


@contextmanager
def reading_in_tasks(spark: SparkSession, tasks: int) -> Iterator[None]:
    """Inside it, files are read in at least so many tasks where their sizes allow.

    Well compressed facts are many rows to a megabyte; a task that reads a usual share
    of such files holds more rows than fit in its memory when it deals them out.
    """
    setting = "spark.sql.files.minPartitionNum"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, str(max(tasks, int(before or spark.sparkContext.defaultParallelism))))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)


def shared_dir(spark: SparkSession, name: str) -> str:
    """A folder under the cluster's shared checkpoint directory.

    The directory is ``spark.checkpoint.dir`` or else the one given to
    ``setCheckpointDir``. A local session without either gets a fresh temporary
    folder; any other session must name a folder that its executors share.
    """
    context = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir() or _LOCAL_FALLBACK.get("dir")
    if not base:
        if not context.master.split("[")[0] == "local":
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        base = tempfile.mkdtemp(prefix="run-")
        _LOCAL_FALLBACK["dir"] = base
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(base)
    return f"{base.rstrip('/')}/{name}"


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, once a session, for code that runs there."""
    context = spark.sparkContext
    if context.applicationId in _SHIPPED:
        return
    package = Path(__file__).resolve().parent
    archive = Path(tempfile.mkdtemp(prefix="run-")) / f"{package.name}.zip"
    with zipfile.ZipFile(archive, "w") as out:
        for source in sorted(package.rglob("*.py")):
            out.write(source, source.relative_to(package.parent))
    context.addPyFile(str(archive))
    _SHIPPED.add(context.applicationId)


def fresh_shared_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint directory for one run."""
    base = shared_dir(spark, "vitalwave")
    return f"{base}/{name}-{os.getpid()}-{uuid.uuid4().hex[:12]}"
