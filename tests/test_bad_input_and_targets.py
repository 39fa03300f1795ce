"""Bad cells cost no more than their own file, and stored jobs can be run again."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from helpers import UTC, facts
from vitalwave import schemas
from vitalwave.operators import insights, profiling
from vitalwave.plans import ingest, jobs
from vitalwave.sinks.storage import write_measurements
from vitalwave.sources import raw_files, subjects
from vitalwave.streaming import jobs as stream_jobs

START = 1_739_000_000
NOW = dt.datetime(2025, 3, 1, tzinfo=UTC)


def _files(spark, bodies):
    return spark.createDataFrame([(path, body, NOW) for path, body in bodies.items()], schemas.INPUTS["sensor_files"])


def _issues(spark):
    return spark.createDataFrame([], schemas.INPUTS["session_issues"])


# Made-up recordings, each with one deliberate fault.
FAULTY = {
    "raw/STRESS/S01/HR.csv": f"{START}\n1.0\n60\n61\n",
    "raw/STRESS/S01/EDA.csv": "1739000000000000\n4.0\n0.5\n",
    "raw/STRESS/S01/TEMP.csv": f"{START}\nNaN\n33.1\n",
    "raw/STRESS/S01/BVP.csv": f"{START}\n64.0\n80d\n",
    "raw/STRESS/S01/IBI.csv": f"{START}, IBI\nNaN,0.8\n",
    "raw/STRESS/S01/tags.csv": f"1739000000000000\n{START}\n",
}


def test_faulty_cells_drop_only_their_file(spark):
    files = _files(spark, FAULTY)
    rows = ingest.ingest_sensor_files(files, _issues(spark)).collect()
    assert sorted((r.signal_type, r.value) for r in rows) == [("HR", 60.0), ("HR", 61.0)]
    status = {r.signal_file: r.status for r in ingest.ingest_report(files, _issues(spark)).collect()}
    assert status == {"HR": "LOADED", "EDA": "BAD", "TEMP": "BAD", "BVP": "BAD", "IBI": "BAD", "ACC": "MISSING"}
    heads = {r.path.split("/")[-1]: r.start_time for r in raw_files.signal_headers(files).collect()}
    assert heads["EDA.csv"] is None and heads["HR.csv"] is not None
    assert raw_files.event_tags(files).count() == 1


def test_subject_sheet_with_impossible_numbers(spark):
    line = lambda sid, height, weight: (sid, "f", "30", height, weight, None)
    sheet = spark.createDataFrame([line("S01", "0", "70"), line("S02", "170", "80d"), line("S03", "170", "1.8e2"), line("S04", "200", "80")], schemas.INPUTS["subject_info"])
    assert {r.subject_id: r.bmi for r in subjects.prepare_subjects(sheet).collect()} == {"S01": None, "S04": 20.0}


def test_interrupted_load_is_completed(spark, scratch):
    files, issues = _files(spark, FAULTY), _issues(spark)
    part = ingest.ingest_sensor_files(files, issues).filter(F.col("value") == 60.0)
    write_measurements(part, f"{scratch}/facts")  # a load that stopped half way
    for _ in range(2):
        ingest.run_ingest(spark, files, issues, f"{scratch}/facts", f"{scratch}/sessions")
        stored = spark.read.parquet(f"{scratch}/facts")
        assert sorted(r.value for r in stored.collect()) == [60.0, 61.0]
        assert spark.read.parquet(f"{scratch}/sessions").count() == 1


def test_histogram_counts_agree_with_their_bounds(spark):
    values = [k / 64 for k in range(-90, 91)] + [0.3 * k for k in range(7)]
    rows = facts(spark, [("S01", "S01_STRESS", "2025-02-01 10:00:00", "ACC_Z", v, "STRESS") for v in values])
    bins = profiling.signal_histogram(rows).collect()
    assert sum(b["count"] for b in bins) == len(values)
    for b in bins:
        inside = [v for v in values if b.bin_low <= v and (v < b.bin_high or b.bin == 50)]
        assert b["count"] == len(inside), b
    assert max(b.bin_high for b in bins) == max(values)


@pytest.mark.parametrize("subjects_seen", [1, 64, 80, 99])
def test_approximate_count_is_exact_for_few_subjects(spark, subjects_seen):
    rows = facts(spark, [(f"S{k:02}", "x", "2025-02-01 10:00:00", "HR", 1.0, "STRESS") for k in range(subjects_seen)])
    assert insights.distinct_subjects(rows, approx=True).first()[0] == subjects_seen


def test_refresh_at_noon_keeps_whole_days(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    stored = lambda: {(r.measurement_date, r.subject_id, r.session_type, r.signal_type): r.measurement_count for r in spark.read.parquet(f"{scratch}/daily_summaries").collect()}
    jobs.daily_summaries(spark, root, scratch)
    before = stored()
    jobs.daily_summaries(spark, root, scratch, as_of="2025-02-20T12:00:00", days=20)
    assert stored() == before


def test_stored_jobs_replace_their_tables(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    for job, table in ((jobs.conform_measurements, "facts"), (jobs.prepare_subjects, "subjects"), (jobs.ingest_sensor_files, "facts"), (jobs.recovery_report, "derived_exercise_zones")):
        sizes = []
        for _ in range(2):
            job(spark, root, f"{scratch}/{job.__name__}")
            sizes.append(spark.read.parquet(f"{scratch}/{job.__name__}/{table}").count())
        assert sizes[0] == sizes[1] > 0, job.__name__


def test_stream_over_a_folder_of_part_files_resumes(spark, data_dir, scratch):
    root = f"{scratch}/study"
    os.mkdir(root)
    shutil.copyfile(f"{data_dir}/sf0.001/subject_info.parquet", f"{root}/subject_info.parquet")
    whole = spark.read.parquet(f"{data_dir}/sf0.001/measurements.parquet")
    whole.repartition(3).write.parquet(f"{root}/measurements.parquet")
    expected = jobs.exercise_zones(spark, root).count()
    for _ in range(2):
        assert stream_jobs.stream_exercise_zones(spark, root, f"{scratch}/stream").count() == expected > 0
