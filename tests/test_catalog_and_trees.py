"""Folders with empty files, and the layout of stored tables and views."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from helpers import facts
from vitalwave import schemas
from vitalwave.operators import usage
from vitalwave.plans import ingest
from vitalwave.sinks.storage import write_measurements
from vitalwave.sources import raw_files


def _issues(spark):
    return spark.createDataFrame([], schemas.SESSION_ISSUES)


def test_empty_files_of_a_tree_are_listed(spark, scratch):
    # Made-up recording: heart rate, an empty EDA file, and no button presses.
    bodies = {"HR": "1739000000.0\r\n1.0\r\n70\r\n71\r\n", "EDA": "", "tags": ""}
    folder = f"{scratch}/raw files/STRESS/S01"
    os.makedirs(folder)
    for name, body in bodies.items():
        with open(f"{folder}/{name}.csv", "w", newline="") as out:
            out.write(body)
    files = raw_files.read_sensor_tree(spark, f"{scratch}/raw files")
    assert {r.path.rsplit("/", 1)[1]: r.body for r in files.collect()} == {f"{name}.csv": body for name, body in bodies.items()}
    report = {r.signal_file: (r.status, r.rows_loaded) for r in ingest.ingest_report(files, _issues(spark)).collect()}
    assert report["HR"] == ("LOADED", 2) and report["EDA"] == ("EMPTY", 0) and report["BVP"] == ("MISSING", 0)
    found = raw_files.dataset_inventory(files, _issues(spark)).first()
    assert found.files_present == 3 and found.missing_files == ["ACC", "BVP", "IBI", "TEMP"]


def _days(spark):
    return facts(spark, [("S01", "S01_STRESS", f"2025-02-0{d} 10:00:0{i}", "HR", 70.0, "STRESS") for d in (1, 2) for i in range(3)])


def test_partition_folders_show_in_the_stats(spark, scratch):
    write_measurements(_days(spark), f"{scratch}/by_day")
    _days(spark).write.partitionBy("signal_type").parquet(f"{scratch}/by_signal")
    _days(spark).write.parquet(f"{scratch}/flat")
    stats = usage.table_stats(spark, {name: f"{scratch}/{name}" for name in ("flat", "by_signal", "by_day")})
    assert [(r.table_name, r.row_count, r.partitioning_type) for r in stats.collect()] == [
        ("by_day", 6, "DAY"),
        ("by_signal", 6, "VALUE"),
        ("flat", 6, None),
    ]
    advice = usage.layout_recommendations(stats, big=5, medium=5).filter(F.col("recommendation") == "PARTITIONING")
    assert [r.table_name for r in advice.collect()] == ["flat"]


def test_catalog_lists_types_buckets_and_views(spark, scratch):
    spark.sql(f"CREATE DATABASE layout_test LOCATION '{scratch}/layout_test'")
    try:
        assert usage.catalog_stats(spark, "layout_test").filter("table_type <> 'VIEW'").count() == 0
        _days(spark).write.bucketBy(2, "subject_id").saveAsTable("layout_test.bucketed")
        _days(spark).write.option("path", f"{scratch}/elsewhere").saveAsTable("layout_test.outside")
        spark.sql("CREATE TABLE layout_test.unused (day date, n int) USING parquet PARTITIONED BY (day)")
        spark.sql("CREATE VIEW layout_test.rates AS SELECT * FROM layout_test.outside")
        stats = usage.catalog_stats(spark, "layout_test").collect()
        got = {r.table_name: (r.table_type, r.row_count, r.num_clustering_fields, r.size_bytes > 0) for r in stats}
        assert {name: got[name] for name in ("bucketed", "outside", "unused", "rates")} == {
            "bucketed": ("TABLE", 6, 1, True),
            "outside": ("EXTERNAL", 6, 0, True),
            "unused": ("TABLE", 0, 0, False),
            "rates": ("VIEW", None, 0, False),
        }
    finally:
        spark.sql("DROP DATABASE layout_test CASCADE")
