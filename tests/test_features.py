"""Hand-computed cases for the feature and analytics operators."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import math
import random

import pandas as pd
import pytest

from helpers import facts, subjects, ts
from vitalwave import schemas
from vitalwave.operators import hrv, insights, performance, recovery, segments, stress, usage, zones
from vitalwave.operators.cohort import cohort_comparison
from vitalwave.operators.moments import minute_moments
from vitalwave.operators.ordering import with_neighbours
from vitalwave.operators.sessions import build_sessions
from vitalwave.sources.subjects import prepare_subjects
from vitalwave.sources.tables import feature_rows

BEATS = [0.80, 0.81, 0.79, 2.5, 0.86, 0.80, 0.82]


def _beats(spark, values, start="2025-02-01 10:00:00", step=5):
    base = ts(start)
    rows = []
    for i, v in enumerate(values):
        when = (base + dt.timedelta(seconds=step * i)).strftime("%Y-%m-%d %H:%M:%S")
        rows.append(("S01", "S01_STRESS", when, "IBI", v, "STRESS"))
    return feature_rows(facts(spark, rows))


def test_hrv_worked_example(spark):
    out = hrv.hrv_metrics(_beats(spark, BEATS)).collect()
    assert len(out) == 1
    r = out[0]
    assert r.beat_count == 5
    assert r.mean_ibi_ms == pytest.approx(816.0)
    assert r.sdnn == pytest.approx(27.019, abs=1e-3)
    assert r.rmssd == pytest.approx(43.359, abs=1e-3)
    assert r.pnn50 == pytest.approx(40.0)
    assert (r.hrv_category, r.recovery_status) == ("LOW_HRV", "GOOD_RECOVERY")


def test_hrv_millisecond_unit_keeps_literal_values(spark):
    assert hrv.hrv_metrics(_beats(spark, BEATS), ibi_unit="ms").count() == 0


def test_previous_beat_crosses_minutes_and_gaps(spark):
    # Made-up beats: two in one minute, then one three minutes later.
    m = feature_rows(
        facts(
            spark,
            [
                ("S01", "S01_STRESS", "2025-02-01 10:00:50", "IBI", 0.8, "STRESS"),
                ("S01", "S01_STRESS", "2025-02-01 10:00:55", "IBI", 0.9, "STRESS"),
                ("S01", "S01_STRESS", "2025-02-01 10:03:05", "IBI", 1.0, "STRESS"),
                ("S01", "S01_STRESS", "2025-02-01 10:03:06", "IBI", 5.0, "STRESS"),
            ],
        )
    )
    got = {(r.ibi_ms, r.prev_ibi_ms) for r in hrv.successive_beats(m).collect()}
    assert got == {(800.0, None), (900.0, 800.0), (1000.0, 900.0)}


def _minute(spark, rows):
    schema = "subject_id string, session_id string, session_type string, window_start timestamp, avg_eda double, avg_temp double, avg_hr double, hr_std double, eda_std double, eda_range double"
    return spark.createDataFrame(rows, schema)


def test_stress_worked_example(spark):
    minutes = _minute(spark, [("S01", "S01_STRESS", "STRESS", ts("2025-02-01 10:05:00"), 3.0, 33.0, 72.0, 5.0, None, None)])
    base = spark.createDataFrame([("S01", 2.0, 32.0, 60.0, 1.0)], "subject_id string, baseline_eda double, baseline_temp double, baseline_hr double, baseline_hr_std double")
    r = stress.stress_indicators(minutes, base).collect()[0]
    assert r.stress_index == pytest.approx(0.455)
    assert r.stress_state == "STRESSED"
    no_temp = _minute(spark, [("S01", "S01_STRESS", "STRESS", ts("2025-02-01 10:05:00"), 3.0, None, 72.0, 5.0, None, None)])
    r = stress.stress_indicators(no_temp, base).collect()[0]
    assert r.stress_index is None and r.stress_state == "STRESSED"


@pytest.mark.parametrize("start,expected", [("2025-02-01 10:00:30", 2.0), ("2025-02-01 10:00:00", 1.5)])
def test_baseline_takes_first_whole_minutes(spark, start, expected):
    minutes = _minute(
        spark,
        [("S01", "S01_STRESS", "STRESS", ts(f"2025-02-01 10:0{k}:00"), float(k), 30.0, 60.0, 1.0, None, None) for k in range(7)],
    )
    sessions = spark.createDataFrame([("S01_STRESS", ts(start))], "session_id string, session_start_time timestamp")
    r = stress.subject_baselines(minutes, sessions).collect()[0]
    assert r.baseline_eda == pytest.approx(expected)


def test_zone_bands_for_age_20(spark):
    hr = [39, 99, 100, 120, 140, 160, 180, 221]
    m = feature_rows(facts(spark, [("S01", "S01_AEROBIC", f"2025-02-01 10:00:{i:02d}", "HR", float(v), "AEROBIC") for i, v in enumerate(hr)]))
    out = sorted((r.current_hr, r.training_zone, r.effort_points_per_minute) for r in zones.exercise_zones(m, subjects(spark, [("S01", 20)])).collect())
    assert out == [
        (99.0, "ZONE_0_RECOVERY", 1),
        (100.0, "ZONE_1_EASY", 2),
        (120.0, "ZONE_2_MODERATE", 3),
        (140.0, "ZONE_3_HARD", 4),
        (160.0, "ZONE_4_VERY_HARD", 5),
        (180.0, "ZONE_5_MAXIMUM", 6),
    ]


def test_recovery_worked_example(spark):
    pts = [(0, 190.0), (10, 165.0), (70, 140.0), (130, 115.0), (190, 95.0)]
    base = ts("2025-02-01 10:00:00")
    rows = [("S01", "S01_AEROBIC", (base + dt.timedelta(seconds=s)).strftime("%Y-%m-%d %H:%M:%S"), "HR", v, "AEROBIC") for s, v in pts]
    z = zones.exercise_zones(feature_rows(facts(spark, rows)), subjects(spark, [("S01", 20)]))
    r = recovery.recovery_time(recovery.recovery_timeline(z)).collect()[0]
    assert r.peak_hr == 190.0 and r.peak_time == base.replace(tzinfo=None) + dt.timedelta(seconds=10)
    assert r.time_to_25pct_recovery_min == pytest.approx(1.0)
    assert r.time_to_50pct_recovery_min == pytest.approx(3.0)
    assert r.time_to_75pct_recovery_min is None
    assert r.time_to_full_recovery_min == pytest.approx(2.0)
    assert r.avg_recovery_rate_pct_per_min == pytest.approx(16.667, abs=1e-3)


def test_subject_sheet_cleaning(spark):
    # Made-up sheet lines: padding, asterisks, a decimal age and a later correction.
    raw = spark.createDataFrame(
        [
            ("S01", " m ", "21", "180***", "81", None, "f", 0),
            ("f02", "F", "21.0", "170", "60", "2024-11-02", "f", 1),
            ("S03", "f", "30", "160", "50", None, "f", 2),
            ("S03", "f", "30", "160", "64", "2024-11-05", "f", 3),
            (None, None, None, None, None, None, "f", 4),
        ],
        "info string, gender string, age string, height_cm string, weight_kg string, enrollment_date string, _file string, _row long",
    )
    got = {r.subject_id: r for r in prepare_subjects(raw).collect()}
    assert set(got) == {"S01", "S03"}
    assert (got["S01"].cohort, got["S01"].gender, got["S01"].bmi) == ("V1", "M", pytest.approx(25.0))
    assert got["S03"].weight_kg == 64.0 and str(got["S03"].enrollment_date) == "2024-11-05"


def test_subject_without_data_is_casual(spark):
    subs = subjects(spark, [("S09", 40)])
    empty_profiles = spark.createDataFrame([], "subject_id string, " + ", ".join(f"{c} double" for c in segments.PROFILE_METRICS))
    r = segments.user_segments(subs, empty_profiles).collect()[0]
    assert r.user_segment == "CASUAL" and r.recommended_features == "" and r.total_meps == 0.0


def test_cohort_session_length_is_row_weighted(spark):
    rows = [("S01", "S01_STRESS", t, "HR", 70.0, "STRESS") for t in ("2025-02-01 10:00:00", "2025-02-01 10:05:00", "2025-02-01 10:10:00")]
    rows += [("S01", "S01_AEROBIC", t, "HR", 70.0, "AEROBIC") for t in ("2025-02-02 10:00:00", "2025-02-02 10:20:00")]
    m = feature_rows(facts(spark, rows))
    empty_stress = spark.createDataFrame([], "subject_id string, stress_index double, eda_change_pct double, hr_change_pct double")
    empty_hrv = spark.createDataFrame([], "subject_id string, rmssd double, sdnn double, recovery_status string")
    r = cohort_comparison(minute_moments(m), subjects(spark, [("S01", 30)]), empty_stress, empty_hrv).collect()[0]
    assert r.avg_session_duration_min == pytest.approx(14.0)


def test_scores_without_data(spark):
    m = feature_rows(
        facts(
            spark,
            [
                ("S01", "S01_AEROBIC", "2025-02-01 10:00:00", "EDA", 1.0, "AEROBIC"),
                ("S01", "S01_STRESS", "2025-02-02 10:00:00", "EDA", 1.0, "STRESS"),
            ],
        )
    )
    sess = build_sessions(m)
    empty_zone = spark.createDataFrame([], "session_id string, training_zone string, minutes_in_zone double, total_effort_points double")
    empty_stress = spark.createDataFrame([], "session_id string, stress_index double, stress_state string")
    empty_hrv = spark.createDataFrame([], "session_id string, rmssd double, sdnn double")
    got = {r.session_type: r.performance_score for r in performance.session_performance(sess, subjects(spark, [("S01", 30)]), minute_moments(m), empty_zone, empty_stress, empty_hrv).collect()}
    assert got == {"AEROBIC": None, "STRESS": 100.0}


@pytest.mark.parametrize("tib,status", [(0.79, "HEALTHY"), (0.8, "WARNING"), (1.0, "ALERT")])
def test_budget_states(spark, tib, status):
    job = ("j1", "a@example.org", "SELECT 1", ts("2025-03-10 00:00:00"), None, None, None, None, math.ceil(tib * 1024**4), False, "SELECT", "QUERY", "DONE", None)
    jobs = spark.createDataFrame([job], schemas.WAREHOUSE_JOBS)
    out = usage.monthly_budget_status(jobs, "2025-03-31T00:00:00", budget_tib=1.0)
    assert out.collect()[0].status == status
    assert usage.budget_exit_code(out) == (1 if status == "ALERT" else 0)


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    m = feature_rows(spark.read.schema(schemas.MEASUREMENTS).parquet(f"{data_dir}/sf0.001/measurements.parquet"))
    one = sorted(hrv.hrv_metrics(m.coalesce(1)).collect(), key=lambda r: (r.session_id, r.window_start))
    many = sorted(hrv.hrv_metrics(m.repartition(7)).collect(), key=lambda r: (r.session_id, r.window_start))
    assert len(one) == len(many) > 0
    for a, b in zip(one, many):
        for x, y in zip(a, b):
            assert x == pytest.approx(y, rel=1e-12) if isinstance(x, float) else x == y


def test_feature_plans_stay_on_the_jvm(spark, data_dir):
    m = feature_rows(spark.read.schema(schemas.MEASUREMENTS).parquet(f"{data_dir}/sf0.001/measurements.parquet"))
    for df in (hrv.hrv_metrics(m), stress.signal_minutes(m)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan


def test_pairing_in_a_dominant_session_matches_brute_force(spark):
    # Made-up beats: one session holds most rows, over many minutes with gaps,
    # ties on time and values outside the kept range.
    rng = random.Random(7)
    rows = []
    t = 0.0
    for i in range(3000):
        t += rng.choice([0.4, 0.8, 0.8, 1.1, 95.0]) if i % 500 else 400.0 + 3600.0 * (i % 1000 == 0)
        when = (ts("2025-02-01 10:00:00") + dt.timedelta(seconds=round(t, 1))).strftime("%Y-%m-%d %H:%M:%S.%f")
        rows.append(("S01", "S01_STRESS", when, "IBI", rng.choice([0.25, 0.7, 0.8, 0.9, 1.2, 2.5]), "STRESS"))
    for i in range(50):
        rows.append(("f02", "f02_AEROBIC", f"2025-02-02 10:{i // 60:02d}:{i % 60:02d}", "IBI", 0.75, "AEROBIC"))
    m = feature_rows(facts(spark, rows))
    got = sorted(
        (r.session_id, r.measurement_timestamp, r.ibi_ms, r.prev_ibi_ms) for r in hrv.successive_beats(m).collect()
    )
    p = m.filter("signal_type = 'IBI'").toPandas()
    p["ibi_ms"] = p.value * 1000
    p = p[(p.ibi_ms >= 300) & (p.ibi_ms <= 2000)].sort_values(["session_id", "measurement_timestamp", "ibi_ms"])
    p["prev"] = p.groupby("session_id").ibi_ms.shift()
    want = sorted(
        (r.session_id, r.measurement_timestamp.to_pydatetime(), r.ibi_ms, None if pd.isna(r.prev) else r.prev)
        for r in p.itertuples()
    )
    assert got == want


def test_no_window_spans_a_whole_session(spark, data_dir):
    m = feature_rows(spark.read.schema(schemas.MEASUREMENTS).parquet(f"{data_dir}/sf0.001/measurements.parquet"))
    plan = hrv.hrv_metrics(m)._jdf.queryExecution().executedPlan().toString()
    beat_windows = [line for line in plan.splitlines() if "Window [" in line and "ibi_ms" in line]
    assert beat_windows and all("_minute" in line for line in beat_windows)


def test_neighbours_across_minute_buckets_match_brute_force(spark):
    # Made-up series: two groups, gaps of minutes, ties on time broken by id.
    rng = random.Random(11)
    rows, t = [], 0.0
    for i in range(1500):
        t += rng.choice([0.25, 0.25, 1.0, 70.0, 4000.0])
        when = ts("2025-02-01 10:00:00") + dt.timedelta(seconds=t)
        rows.append(("g1" if i % 7 else "g2", f"id{i:05d}", when, float(rng.randint(0, 9))))
    df = spark.createDataFrame(rows, "grp string, rid string, measurement_timestamp timestamp, value double")
    got = {
        r.rid: (r._prev, r._next, r._next_ts)
        for r in with_neighbours(df, ["grp"], tie="rid").collect()
    }
    p = df.toPandas().sort_values(["grp", "measurement_timestamp", "rid"])
    p["prev"] = p.groupby("grp").value.shift(1)
    p["next"] = p.groupby("grp").value.shift(-1)
    p["next_ts"] = p.groupby("grp").measurement_timestamp.shift(-1)
    for r in p.itertuples():
        want = (
            None if pd.isna(r.prev) else r.prev,
            None if pd.isna(r.next) else r.next,
            None if pd.isna(r.next_ts) else r.next_ts.to_pydatetime(),
        )
        assert got[r.rid] == want


def test_lookup_filters_and_columns_reach_the_scan(spark, data_dir):
    m = spark.read.schema(schemas.MEASUREMENTS).parquet(f"{data_dir}/sf0.001/measurements.parquet")
    df = insights.measurement_slice(m, since="2025-01-06T00:00:00", until="2025-03-31T00:00:00", subject="S000", signal="HR")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    plan = out.getvalue()
    assert "EqualTo(signal_type,HR)" in plan and "EqualTo(subject_id,S000)" in plan
    assert "GreaterThanOrEqual(measurement_timestamp" in plan and "LessThan(measurement_timestamp" in plan
    read = plan.split("ReadSchema: ")[1].split(">")[0]
    assert sorted(f.split(":")[0] for f in read.replace("struct<", "").split(",")) == sorted(insights.SLICE_COLUMNS)
