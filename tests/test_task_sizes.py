"""Large inputs are dealt to more tasks, not to larger ones."""

from __future__ import annotations

import datetime as dt

from vitalwave import schemas, session
from vitalwave.operators import repair
from vitalwave.plans import ingest, jobs
from vitalwave.sources.tables import read_table


def test_stretches_take_more_tasks_for_more_rows(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 10)
    start = dt.datetime(2025, 1, 6, 10, 0, 30)
    seconds = [*range(60), *range(60), *range(70, 90)]  # every sample of the first minute came twice
    rows = [(f"m{k}", "S1", "S1_STRESS", start + dt.timedelta(seconds=s), "HR", 70.0, "STRESS", "VALID") for k, s in enumerate(seconds)]
    catalog = spark.createDataFrame([("HR", 1.0, 30.0, 220.0)], "signal_type string, sample_rate_hz double, normal_range_min double, normal_range_max double")
    found = repair.usable_stretches(spark.createDataFrame(rows, schemas.MEASUREMENTS), catalog)
    assert "14), REPARTITION_BY_NUM" in found._jdf.queryExecution().toString()
    assert [(r.stretch_number, r.samples, r.gap_before_seconds) for r in found.orderBy("stretch_number").collect()] == [(1, 60, None), (2, 20, 11.0)]


def test_loaded_samples_are_sorted_by_more_tasks_for_more_rows(spark, scratch, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 10)
    body = "1736157600\n1\n" + "\n".join(str(60 + k) for k in range(60))
    files = spark.createDataFrame([("raw/STRESS/S1/HR.csv", body, dt.datetime(2025, 1, 7))], schemas.INPUTS["sensor_files"])
    ingest.run_ingest(spark, files, spark.createDataFrame([], schemas.INPUTS["session_issues"]), f"{scratch}/facts", f"{scratch}/sessions")
    facts = spark.read.parquet(f"{scratch}/facts")
    assert facts.count() == 60
    assert len(facts.inputFiles()) == 6


def test_repaired_facts_are_dealt_out_before_they_are_sorted(spark, scratch, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 10)
    start = dt.datetime(2025, 1, 6, 10)
    rows = [(f"m{k % 60}", "S1", "S1_STRESS", start + dt.timedelta(seconds=k), "HR", 70.0, "STRESS", "VALID") for k in range(70)]
    spark.createDataFrame(rows, schemas.MEASUREMENTS).write.parquet(f"{scratch}/measurements.parquet")
    plan = repair.repair_measurements(read_table(spark, scratch, "measurements"))._jdf.queryExecution().executedPlan().toString()
    before_sorting = plan[plan.rindex("Sort [") :]
    assert "7), REPARTITION_BY_NUM" in before_sorting
    setting = spark.conf.get("spark.sql.files.minPartitionNum", None)
    repaired = jobs.repair_measurements(spark, scratch, f"{scratch}/target")
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) == setting
    assert len(repaired.inputFiles()) == 7
    assert {r.measurement_id: (r.measurement_timestamp - start).seconds for r in repaired.collect()} == {f"m{k % 60}": k for k in range(70)}
