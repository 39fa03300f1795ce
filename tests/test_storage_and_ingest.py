"""Raw-file parsing, the ingest job, stored tables and resumable streams."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from helpers import UTC, facts, ts
from vitalwave import schemas
from vitalwave.operators import hrv, insights, stages
from vitalwave.operators.stress import signal_minutes
from vitalwave.operators.zones import exercise_zones
from vitalwave.operators.sessions import build_sessions
from vitalwave.plans import cli, ingest
from vitalwave.sinks import storage
from vitalwave.sources import raw_files
from vitalwave.sources.subjects import prepare_subjects, read_subject_sheet
from vitalwave.sources.tables import feature_rows
from vitalwave.streaming import pipelines

START = 1_739_000_000  # epoch seconds of a made-up recording start


def _files(spark, bodies: dict[str, str]):
    rows = [(path, body, ts("2025-02-10 00:00:00")) for path, body in bodies.items()]
    return spark.createDataFrame(rows, schemas.SENSOR_FILES)


def _issues(spark, rows=()):
    return spark.createDataFrame(list(rows), schemas.SESSION_ISSUES)


# Made-up recordings: epoch and text starts, CRLF, blank lines, a bad header,
# a non-numeric cell, a zero-byte file and a missing file.
RAW = {
    "raw/AEROBIC/S01/HR.csv": f"{START}.0\r\n1.0\r\n100\r\n\r\n101\r\n102\r\n",
    "raw/AEROBIC/S01/ACC.csv": f"{START}, {START}, {START}\n32, 32, 32\n0,0,64\n64,-32,0\n",
    "raw/AEROBIC/S01/IBI.csv": f"{START}, IBI\n1.5,0.8\n2.25,0.75\n",
    "raw/AEROBIC/S01/EDA.csv": "2025-02-08 07:33:20\n4.0\n1.0\n1.5\n",
    "raw/AEROBIC/S01/TEMP.csv": "not a time\n4.0\n31.0\n",
    "raw/AEROBIC/S01/BVP.csv": f"{START}\n64\n1.0\nx\n",
    "raw/AEROBIC/S01/tags.csv": f"{START + 5}.25\n{START + 65}\n",
    "raw/STRESS/S01/HR.csv": "",
    "raw/STRESS/S12/HR.csv": f"{START}\n1\n80\n",
}


def test_parses_both_start_formats_and_layouts(spark):
    rows = {r.measurement_id: r for r in raw_files.parse_signal_files(_files(spark, RAW)).collect()}
    base = dt.datetime.fromtimestamp(START, UTC).replace(tzinfo=None)
    assert [rows[f"S01_AEROBIC_HR_{i}"].value for i in range(3)] == [100.0, 101.0, 102.0]
    assert rows["S01_AEROBIC_HR_2"].measurement_timestamp == base + dt.timedelta(seconds=2)
    acc = [rows[f"S01_AEROBIC_{a}_1"] for a in ("ACC_X", "ACC_Y", "ACC_Z")]
    assert [r.value for r in acc] == [1.0, -0.5, 0.0]
    assert {r.measurement_timestamp for r in acc} == {base + dt.timedelta(microseconds=31250)}
    assert rows["S01_AEROBIC_IBI_1"].measurement_timestamp == base + dt.timedelta(seconds=2.25)
    assert rows["S01_AEROBIC_IBI_1"].value == 0.75
    assert rows["S01_AEROBIC_EDA_1"].measurement_timestamp == dt.datetime(2025, 2, 8, 7, 33, 20, 250000)
    assert not any(k.startswith("S01_AEROBIC_TEMP") or k.startswith("S01_AEROBIC_BVP") for k in rows)


def test_ingest_report_statuses(spark):
    issues = _issues(spark, [("S12", "STRESS", "test_not_performed", None)])
    got = {r.path: (r.status, r.rows_loaded) for r in ingest.ingest_report(_files(spark, RAW), issues).collect()}
    assert got["raw/AEROBIC/S01/HR.csv"] == ("LOADED", 3)
    assert got["raw/AEROBIC/S01/ACC.csv"] == ("LOADED", 6)
    assert got["raw/AEROBIC/S01/TEMP.csv"] == ("BAD", 0)
    assert got["raw/AEROBIC/S01/BVP.csv"] == ("BAD", 0)
    assert got["raw/STRESS/S01/HR.csv"] == ("EMPTY", 0)
    assert got["raw/STRESS/S01/BVP.csv"] == ("MISSING", 0)
    assert got["raw/STRESS/S12/HR.csv"] == ("SKIPPED", 0)


def test_round_trip_of_rendered_samples(spark):
    # Made-up samples rendered into the raw layout and read back exactly.
    values = [61.0, 62.5, 63.25, 64.0]
    body = f"{START}\n1.0\n" + "\n".join(str(v) for v in values) + "\n"
    parsed = raw_files.parse_signal_files(_files(spark, {"raw/ANAEROBIC/f02/HR.csv": body}))
    expected = facts(
        spark,
        [
            ("f02", "f02_ANAEROBIC", (dt.datetime.fromtimestamp(START + i, UTC)).strftime("%Y-%m-%d %H:%M:%S"), "HR", v, "ANAEROBIC")
            for i, v in enumerate(values)
        ],
    )
    got = sorted((r.measurement_id, r.measurement_timestamp, r.value) for r in parsed.collect())
    want = sorted((r.measurement_id, r.measurement_timestamp, r.value) for r in expected.collect())
    assert got == want


def test_event_tags(spark):
    rows = raw_files.event_tags(_files(spark, RAW)).orderBy("event_number").collect()
    assert [r.event_number for r in rows] == [1, 2]
    assert rows[1].seconds_since_first == pytest.approx(59.75)


def test_ingest_twice_adds_no_session_twice(spark, scratch):
    fact_path, sessions_path = f"{scratch}/facts", f"{scratch}/sessions"
    files, issues = _files(spark, RAW), _issues(spark)
    ingest.run_ingest(spark, files, issues, fact_path, sessions_path)
    first = spark.read.parquet(fact_path).count()
    ingest.run_ingest(spark, files, issues, fact_path, sessions_path)
    assert spark.read.parquet(fact_path).count() == first > 0
    sessions = spark.read.parquet(sessions_path)
    assert sessions.count() == sessions.select("session_id").distinct().count()
    assert os.path.isdir(f"{fact_path}/measurement_date=2025-02-08")


def test_conform_refuses_null_required_column(spark, scratch):
    bad = facts(spark, [("S01", "S01_STRESS", "2025-02-01 10:00:00", "HR", 70.0, "STRESS")]).withColumn(
        "subject_id", F.lit(None).cast("string")
    )
    with pytest.raises(Exception):
        storage.write_measurements(bad, f"{scratch}/facts")


def test_scan_prunes_day_partitions(spark, scratch, data_dir):
    m = spark.read.schema(schemas.MEASUREMENTS).parquet(f"{data_dir}/sf0.001/measurements.parquet")
    storage.write_measurements(m.filter(F.col("measurement_timestamp") >= F.lit("2010-01-01").cast("timestamp")), f"{scratch}/facts")
    scan = storage.scan_measurements(spark, f"{scratch}/facts", since="2025-03-01T00:00:00", until="2025-03-08T00:00:00")
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(measurement_date" in plan
    with pytest.raises(ValueError):
        storage.scan_measurements(spark, f"{scratch}/facts", since=None)


def test_daily_summary_refresh_replaces_only_its_days(spark, scratch):
    rows = facts(
        spark,
        [
            ("S01", "S01_STRESS", "2025-02-01 10:00:00", "HR", 70.0, "STRESS"),
            ("S01", "S01_STRESS", "2025-02-05 10:00:00", "HR", 80.0, "STRESS"),
        ],
    )
    path = f"{scratch}/daily"
    storage.store_daily_summaries(insights.daily_summaries(rows, "2025-02-06T00:00:00", days=10), path)
    newer = facts(spark, [("S01", "S01_STRESS", "2025-02-05 11:00:00", "HR", 90.0, "STRESS")])
    storage.store_daily_summaries(insights.daily_summaries(newer, "2025-02-06T00:00:00", days=2), path)
    got = {str(r.measurement_date): r.avg_value for r in spark.read.parquet(path).collect()}
    assert got == {"2025-02-01": 70.0, "2025-02-05": 90.0}


def test_subject_csv_round_trip(spark, scratch):
    subs = spark.createDataFrame(
        [("S01", "V1", 21, 81.0, 180.0, 25.0, "M", dt.date(2024, 11, 2))], schemas.SUBJECTS
    )
    back = storage.subjects_csv(subs, f"{scratch}/csv", table_path=f"{scratch}/subjects")
    assert back.collect() == subs.collect()


def test_stages_cut_at_presses(spark):
    m = facts(
        spark,
        [("S01", "S01_STRESS", f"2025-02-01 10:0{k}:00", "HR", 70.0 + k, "STRESS") for k in range(6)],
    )
    sessions = build_sessions(m)
    tags = spark.createDataFrame(
        [("S01_STRESS", "S01", ts(t)) for t in ("2025-02-01 10:02:00", "2025-02-01 10:02:00.4", "2025-02-01 10:04:00")],
        schemas.BUTTON_TAGS,
    )
    protocol = spark.createDataFrame(
        [("STR-1", "STRESS", "V1", "baseline", 1, 120, None), ("STR-2", "STRESS", "V1", "task", 2, 120, None)],
        schemas.PROTOCOL_STAGES,
    )
    cut = stages.session_stages(tags, sessions, protocol).orderBy("stage_order").collect()
    assert [(r.stage_order, r.stage_name, r.duration_seconds) for r in cut] == [(1, "baseline", 120.0), (2, "task", 120.0), (3, None, 60.0)]
    staged = stages.assign_stages(m, stages.session_stages(tags, sessions, protocol))
    assert staged.count() == 6


def test_zone_stream_resumes_without_repeats(spark, scratch, data_dir):
    src = spark.read.schema(schemas.MEASUREMENTS).parquet(f"{data_dir}/sf0.001/measurements.parquet")
    inbox = f"{scratch}/inbox"
    src.filter(F.col("session_type") == "AEROBIC").write.parquet(f"{inbox}/part1")
    subjects = spark.createDataFrame([(s, 30) for s in ("S000", "S02", "f01", "f03", "S501")], "subject_id string, age bigint")
    stream = spark.readStream.schema(schemas.MEASUREMENTS).option("recursiveFileLookup", "true").parquet(inbox)
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    pipelines.start_zone_stream(stream, subjects, out, ck).awaitTermination()
    src.filter(F.col("session_type") == "ANAEROBIC").write.parquet(f"{inbox}/part2")
    pipelines.start_zone_stream(stream, subjects, out, ck).awaitTermination()
    pipelines.start_zone_stream(stream, subjects, out, ck).awaitTermination()
    batch = exercise_zones(feature_rows(src), subjects)
    got = spark.read.parquet(out)
    assert got.count() == batch.count() > 0
    assert got.exceptAll(batch.select(*got.columns)).count() == 0


def test_hrv_stream_places_late_beats_by_time(spark, scratch):
    # Made-up beats: the second delivery holds beats older than the first one's.
    def beats(seconds):
        return facts(
            spark,
            [
                ("S01", "S01_STRESS", (ts("2025-02-01 10:00:00") + dt.timedelta(seconds=x)).strftime("%Y-%m-%d %H:%M:%S"), "IBI", 0.8 + (x % 7) / 100, "STRESS")
                for x in seconds
            ],
        )

    early, late = beats(range(0, 120, 3)), beats(range(1, 120, 3))
    inbox = f"{scratch}/inbox"
    early.write.parquet(f"{inbox}/a")
    stream = spark.readStream.schema(schemas.MEASUREMENTS).option("recursiveFileLookup", "true").parquet(inbox)
    args = (f"{scratch}/beats", f"{scratch}/out", f"{scratch}/ck")
    pipelines.start_hrv_stream(stream, *args).awaitTermination()
    late.write.parquet(f"{inbox}/b")
    pipelines.start_hrv_stream(stream, *args).awaitTermination()
    got = pipelines.current_hrv(spark, f"{scratch}/out")
    want = hrv.hrv_metrics(feature_rows(early.unionByName(late)))
    assert got.count() == want.count() > 0
    a = got.select(*want.columns).toPandas().sort_values(["session_id", "window_start"]).reset_index(drop=True)
    b = want.toPandas().sort_values(["session_id", "window_start"]).reset_index(drop=True)
    pd.testing.assert_frame_equal(a, b, check_exact=False, rtol=1e-9)


def test_approximate_subject_count_is_close(spark, data_dir):
    m = spark.read.schema(schemas.MEASUREMENTS).parquet(f"{data_dir}/sf0.1/measurements.parquet")
    exact = insights.distinct_subjects(m).collect()[0].subjects
    approx = insights.distinct_subjects(m, approx=True).collect()[0].subjects_approx
    assert abs(approx - exact) <= 0.06 * exact
    if exact < 100:
        assert approx == exact


def test_subject_sheet_csv_and_tree_loader(spark, scratch):
    # Made-up sheet with padded headers and cells, written as a CSV file.
    sheet = f"{scratch}/subject-info.csv"
    with open(sheet, "w") as fh:
        fh.write(" Info , Gender ,Age, Height (cm) , Weight (kg) \nS01, m ,21,180***,81\nf02,F,21.0,170,60\n")
    got = prepare_subjects(read_subject_sheet(spark, sheet)).collect()
    assert [(r.subject_id, r.gender, r.bmi) for r in got] == [("S01", "M", pytest.approx(25.0))]

    tree = f"{scratch}/raw"
    for path, body in RAW.items():
        target = f"{scratch}/{path}"
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", newline="") as fh:
            fh.write(body)
    rows = ingest.load_measurements(spark, tree, _issues(spark), session_type="AEROBIC", subject="S01")
    assert rows.filter(F.col("signal_type") == "HR").count() == 3
    assert rows.select("session_id").distinct().collect()[0].session_id == "S01_AEROBIC"


def test_inventory_json_is_grouped_by_session_type(spark, scratch):
    inv = raw_files.dataset_inventory(_files(spark, RAW), _issues(spark))
    storage.inventory_json(inv, f"{scratch}/inventory")
    assert sorted(d for d in os.listdir(f"{scratch}/inventory") if d.startswith("session_type=")) == [
        "session_type=AEROBIC",
        "session_type=STRESS",
    ]
    assert spark.read.json(f"{scratch}/inventory").count() == inv.count()


def test_budget_check_exit_code(spark, data_dir):
    code = cli.main(["budget-check", "--root", f"{data_dir}/sf0.001", "--as-of", "2025-03-31T00:00:00", "--budget-tib", "0.000001", "--master", "local[2]"])
    assert code == 1
    assert cli.main(["budget-check", "--root", f"{data_dir}/sf0.001", "--as-of", "2025-03-31T00:00:00", "--budget-tib", "1000000", "--master", "local[2]"]) == 0


def test_minute_stream_counts_late_rows(spark, scratch):
    # Made-up samples; the second delivery revisits minutes already emitted.
    def rows(offsets, value):
        return facts(
            spark,
            [
                ("S01", "S01_STRESS", (ts("2025-02-01 10:00:00") + dt.timedelta(seconds=x)).strftime("%Y-%m-%d %H:%M:%S"), sig, value + x / 100, "STRESS")
                for x in offsets
                for sig in ("HR", "EDA")
            ],
        )

    first, late = rows(range(0, 180, 2), 70.0), rows(range(1, 180, 2), 80.0)
    inbox = f"{scratch}/inbox"
    first.write.parquet(f"{inbox}/a")
    stream = spark.readStream.schema(schemas.MEASUREMENTS).option("recursiveFileLookup", "true").parquet(inbox)
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    pipelines.start_minute_stream(stream, out, ck).awaitTermination()
    late.write.parquet(f"{inbox}/b")
    pipelines.start_minute_stream(stream, out, ck).awaitTermination()
    got = pipelines.latest_versions(spark, out, ["subject_id", "session_id", "session_type", "window_start"])
    want = signal_minutes(feature_rows(first.unionByName(late)))
    a = got.select(*want.columns).toPandas().sort_values("window_start").reset_index(drop=True)
    b = want.toPandas().sort_values("window_start").reset_index(drop=True)
    assert len(a) == 3
    pd.testing.assert_frame_equal(a, b, check_exact=False, rtol=1e-9)
