"""New deliveries, base tables, repairs, and models of reported stress."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import facts, ts
from vitalwave import schemas
from vitalwave.operators import repair, responses, usage
from vitalwave.operators.recovery import recovery_forecast
from vitalwave.plans import deliveries, jobs
from vitalwave.sinks import star, storage, versions
from vitalwave.sources.tables import feature_rows, read_table


def _rows(df):
    return sorted(df.collect(), key=str)


# Base tables


def test_base_tables_account_for_every_source_row(spark, data_dir, scratch):
    root = f"{data_dir}/odd" if os.path.isdir(f"{data_dir}/odd") else f"{data_dir}/sf0.001"
    for _ in range(2):
        counts = {r.table_name: (r.rows_written, r.rows_rejected) for r in jobs.build_star_schema(spark, root, scratch).collect()}
        assert set(counts) == set(star.BASE_TABLES)
        assert sum(counts["fact_physiological_measurements"]) == read_table(spark, root, "measurements").count()
        assert sum(counts["dim_protocol_stages"]) == read_table(spark, root, "protocol_stages").count()
        assert star.read(spark, scratch, "dim_sessions").count() == counts["dim_sessions"][0]
    days = os.listdir(f"{scratch}/fact_physiological_measurements/rejected=false")
    assert any(d.startswith("measurement_date=") for d in days)


def test_rows_without_a_required_column_are_set_aside(spark, scratch):
    rows = facts(spark, [("S1", "S1_STRESS", "2025-02-01 10:00:00", "HR", 70.0, "STRESS"), ("S1", "S1_STRESS", "2025-02-01 10:00:01", "HR", None, None)])
    bad = rows.withColumn("subject_id", F.lit(None).cast("string")).union(rows.withColumn("measurement_id", F.lit("")))
    assert star.fill(rows.union(bad), scratch, "fact_physiological_measurements") == (4, 2)
    star.append(rows, scratch, "fact_physiological_measurements")
    with pytest.raises(Exception, match="NULL in required column subject_id"):
        star.append(bad, scratch, "fact_physiological_measurements")
    assert star.read(spark, scratch, "fact_physiological_measurements").count() == 6
    assert star.fill(rows.limit(0), scratch, "fact_physiological_measurements") == (0, 0)


# Repairs


def test_repair_keeps_the_best_row_of_each_tie(spark):
    early, late = ts("2025-02-01 10:00:00"), ts("2025-02-01 11:00:00")
    nan = float("nan")
    rows = [
        ("a", "S2", "x", late, "HR", nan, "STRESS", "VALID"),  # without a value, though latest
        ("a", "S2", "x", early, "HR", 1.0, "STRESS", "VALID"),
        ("b", "S2", "x", early, "HR", 9.0, "STRESS", "VALID"),
        ("b", "S2", "x", late, "HR", 1.0, "STRESS", "VALID"),  # latest
        ("c", "S2", "x", late, "HR", 1.0, "STRESS", "VALID"),
        ("c", "S3", "x", late, "HR", 2.0, None, None),  # highest
        ("d", "S2", "x", late, "HR", 1.0, None, "ARTIFACT"),
        ("d", "S2", "x", late, "HR", 1.0, "STRESS", "VALID"),  # NULL comes last
        ("e", "S2", "x", late, "HR", nan, None, None),
        ("E", "S2", "x", late, "HR", None, None, None),
    ]
    for order in (rows, rows[::-1]):
        fixed = repair.repair_measurements(spark.createDataFrame(order, schemas.MEASUREMENTS))
        kept = {r.measurement_id: (r.subject_id, r.value, r.session_type) for r in fixed.collect()}
        assert kept == {"a": ("S2", 1.0, "STRESS"), "b": ("S2", 1.0, "STRESS"), "c": ("S3", 2.0, None), "d": ("S2", 1.0, "STRESS"), "e": ("S2", None, None), "E": ("S2", None, None)}
        assert _rows(repair.repair_measurements(fixed)) == _rows(fixed)


def test_replacing_facts_that_are_being_read(spark, scratch):
    path = f"{scratch}/facts"
    rows = facts(spark, [("S1", "S1_STRESS", f"2025-02-0{d} 10:00:00", "HR", 70.0, "STRESS") for d in (1, 2, 3)])
    storage.replace_measurements(rows.union(rows), path)
    stored = versions.read_current(spark, path, schemas.MEASUREMENTS)
    repaired = storage.replace_measurements(repair.repair_measurements(stored), path)
    assert (stored.count(), repaired.count()) == (6, 3)
    # A run that stops before its log entry leaves the table as it was.
    _, unfinished = versions.new_version(spark, path)
    storage.write_measurements(rows.limit(1), f"{path}/{unfinished}")
    assert versions.read_current(spark, path, schemas.MEASUREMENTS).count() == 3


def test_stretches_run_across_minutes_and_break_at_gaps(spark):
    seconds = [0.0, 1.0, 3.0, 3.0, 58.5, 59.9, 61.9, 64.0]
    start = ts("2025-02-01 10:00:00")
    rows = [(f"m{i}", "S1", "S1_STRESS", start + dt.timedelta(seconds=s), "HR", 70.0, "STRESS", "MISSING") for i, s in enumerate(seconds)]
    rows += [("z", "S1", "S1_STRESS", start + dt.timedelta(seconds=30), "HR", 0.0, "STRESS", "VALID"), ("i", "S1", "S1_STRESS", start, "IBI", 0.8, "STRESS", "VALID")]
    catalog = spark.createDataFrame([("HR", "", "", 1.0, 30.0, 220.0, ""), ("IBI", "", "", None, 0.3, 2.0, "")], schemas.SIGNAL_CATALOG)
    found = repair.usable_stretches(feature_rows(spark.createDataFrame(rows, schemas.MEASUREMENTS)), catalog).orderBy("stretch_number").collect()
    assert [(r.stretch_number, r.samples, r.gap_before_seconds) for r in found] == [(1, 3, None), (2, 3, 55.5), (3, 1, pytest.approx(2.1))]


# Deliveries


def test_new_recordings_get_the_card_of_the_whole_study(spark, data_dir, scratch):
    root, whole = f"{data_dir}/sf0.01", f"{scratch}/whole"
    cards = jobs.process_new_recordings(spark, root, f"{scratch}/target")
    found = _rows(cards)
    assert found
    loaded = spark.read.parquet(f"{scratch}/target/facts").select(*schemas.MEASUREMENTS.fieldNames())
    os.mkdir(whole)
    for name in ("subject_info", "session_issues"):
        os.symlink(f"{root}/{name}.parquet", f"{whole}/{name}.parquet")
    read_table(spark, root, "measurements").union(loaded).write.parquet(f"{whole}/measurements.parquet")
    new = loaded.select("session_id").distinct()
    expected = _rows(jobs.session_performance(spark, whole).join(new, "session_id", "left_semi").select(*cards.columns))
    assert len(found) == len(expected)
    for row, other in zip(found, expected, strict=True):
        assert [x if isinstance(x, float) else str(x) for x in row] == [pytest.approx(x, rel=1e-9) if isinstance(x, float) else str(x) for x in other]
    before = loaded.count()
    assert jobs.process_new_recordings(spark, root, f"{scratch}/target").count() == 0
    assert spark.read.parquet(f"{scratch}/target/facts").count() == before


def test_reconciled_samples_are_told_apart_and_stored(spark, scratch):
    stored = facts(
        spark,
        [("S1", "S1_STRESS", f"2025-02-01 10:00:0{s}", "HR", v, "STRESS") for s, v in [(0, 70.0), (0, 70.0), (1, None), (2, 72.5), (9, 60.0)]]
        + [("S2", "S2_STRESS", "2025-02-01 10:00:00", "HR", 1.0, "STRESS")],
    )
    body = "2025-02-01 10:00:00\n1\n70\n71\n72\n73\n"
    files = spark.createDataFrame(
        [("raw/STRESS/S1/HR.csv", body, ts("2025-03-01 00:00:00")), ("raw/STRESS/S1/EDA.csv", "x\n", None), ("raw/STRESS/S9/HR.csv", body, None)], schemas.SENSOR_FILES
    )
    for _ in range(2):
        rows = deliveries.reconcile_deliveries(files, stored, scratch).collect()
        assert [tuple(r) for r in rows] == [("S1_STRESS", "HR", 4, 4, 1, 1, 2)]
        fixes = spark.read.parquet(f"{scratch}/corrections")
        assert sorted(r.value for r in fixes.collect()) == [71.0, 72.0, 73.0]


# Reported stress


def _stress(spark, rows):
    """Stress minutes from (subject, minute, e, h, t, hr_std, index); all in one STRESS session a subject."""
    data = [(s, f"{s}_STRESS", "STRESS", ts(f"2025-02-01 10:{m:02d}:00"), e, h, t, sd, i) for s, m, e, h, t, sd, i in rows]
    names = "subject_id string, session_id string, session_type string, window_start timestamp, eda_change_pct double, hr_change_pct double, temp_delta_celsius double, hr_std double, stress_index double"
    return spark.createDataFrame(data, names)


def _ratings(spark, rows):
    return spark.createDataFrame([(k, f"{s}_STRESS", ts(f"2025-02-01 10:{when}"), r) for k, (s, when, r) in enumerate(rows)], schemas.STRESS_RATINGS)


def test_validation_per_subject_and_overall(spark):
    stress = _stress(spark, [("A", m, 0.0, 0.0, 0.0, 1.0, i) for m, i in [(0, 0.1), (1, 0.2), (2, 0.4), (3, None)]] + [("B", 0, 0.0, 0.0, 0.0, 1.0, 0.5), ("C", 0, 0.0, 0.0, 0.0, 1.0, 0.3)])
    given = [("A", "00:00", 2), ("A", "01:59.999999", 4), ("A", "02:00", 8), ("A", "03:10", 9), ("A", "07:00", 1), ("B", "00:30", 5), ("B", "00:31", 5), ("C", "00:01", None)]
    found = {r.subject_id: tuple(r)[1:] for r in responses.stress_validation(stress, _ratings(spark, given)).collect()}
    assert set(found) == {"A", "B", None}
    assert found["A"] == pytest.approx((3, 14 / 3, 0.7 / 3, np.corrcoef([2, 4, 8], [0.1, 0.2, 0.4])[0, 1]))
    assert found["B"] == (2, 5.0, 0.5, None)
    assert found[None][0] == 5
    assert found[None][3] == pytest.approx(np.corrcoef([2, 4, 8, 5, 5], [0.1, 0.2, 0.4, 0.5, 0.5])[0, 1])
    assert responses.stress_validation(stress, _ratings(spark, given[-1:])).count() == 0


def _least_loss(x, y, penalty):
    """Intercept and weights at the minimum, by Newton steps on scaled features."""
    x = np.column_stack([np.ones(len(x)), x])
    cost = np.diag([0.0] + [2 * penalty] * (x.shape[1] - 1))
    w = np.zeros(x.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-x @ w))
        slope = x.T @ (p - y) / len(y) + cost @ w
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x / len(y) + cost, slope)
    return w


def test_model_reaches_the_least_loss(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(50, 4)) * [0.3, 0.1, 1.5, 1.0] + [0.2, 0.0, 30.0, 5.0]
    x[:, 3] = 4.0  # constant
    rating = np.clip(np.round(5 + 9 * x[:, 0] + rng.normal(size=50)), 1, 10).astype(int)
    stress = _stress(spark, [("A", k, *map(float, row), 0.1) for k, row in enumerate(x)])
    ratings = _ratings(spark, [("A", f"{k:02d}:05", int(r)) for k, r in enumerate(rating)])
    scaled = (x[:, :3] - x[:, :3].mean(0)) / x[:, :3].std(0, ddof=1)
    w = _least_loss(scaled, (rating >= 6).astype(float), 0.05)
    found = [r.stress_probability for r in responses.stress_model(stress, ratings).orderBy("window_start").collect()]
    assert found == pytest.approx(list(1 / (1 + np.exp(-(w[0] + scaled @ w[1:])))), rel=0.002)
    calm = responses.stress_model(stress, ratings.withColumn("rating", F.lit(2).cast("long")))
    assert {r.stress_probability for r in calm.collect()} == {0.0}
    assert responses.stress_model(stress, ratings.limit(0)).count() == 0


def test_unusual_minutes_by_matrix(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(60, 3)) @ [[1.0, 0.8, 0.0], [0.0, 0.3, 0.0], [0.1, 0.0, 2.0]]
    x[7] = [4.0, -4.0, 9.0]
    rows = _stress(spark, [("A", k, *map(float, row), None, None) for k, row in enumerate(x)])
    z = (x - x.mean(0)) / x.std(0, ddof=1)
    distance = np.sqrt(np.einsum("ij,jk,ik->i", z, np.linalg.inv(np.corrcoef(x.T) + 0.1 * np.eye(3)), z))
    found = responses.unusual_responses(rows).orderBy("window_start").collect()
    assert [r.response_distance for r in found] == pytest.approx(list(distance))
    assert [r.is_unusual for r in found] == list(distance > 3)
    assert responses.unusual_responses(rows.limit(1)).first().response_distance == 0.0


def test_forecast_lines_and_means(spark):
    sessions = [("A", "a1", 80.0, 2.0), ("A", "a2", 90.0, 4.0), ("A", "a3", 100.0, None), ("B", "b1", 85.0, 3.0), ("B", "b2", 85.0, 5.0), ("C", "c1", 90.0, None), ("B", "b3", None, 7.0)]
    keys = "session_type string, session_id string, {} double"
    peaks = spark.createDataFrame([(t, s, x) for t, s, x, _ in sessions], keys.format("peak_hr_pct")).withColumn("subject_id", F.lit("S"))
    times = spark.createDataFrame([(t, s, y) for t, s, _, y in sessions], keys.format("time_to_50pct_recovery_min")).withColumn("subject_id", F.lit("S"))
    found = {r.session_id: (r.predicted_min, r.sessions_fitted) for r in recovery_forecast(times, peaks).collect()}
    assert found["a3"] == (pytest.approx(6.0), 2)
    assert found["b1"] == (4.0, 2)
    assert found["b3"] == (None, 2)
    assert found["c1"] == (None, 0)


def test_reported_stress_reaches_its_stage(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    metrics = jobs.session_stage_metrics(spark, root)
    found = [r.self_reported_stress for r in metrics.collect() if r.self_reported_stress is not None]
    assert found and all(1 <= value <= 10 for value in found)


# Queries


@pytest.mark.parametrize(
    ("query", "pattern"),
    [
        ("SELECT  a\r\n FROM t -- note 'x\n WHERE b = 'It''s -- 5' AND c=10.50", "select a from t where b = ? and c=?"),
        ("select /* '1' \n 2 */ t1.x, x_2, 3a, 4 from É5", "select t1.x, x_2, 3a, ? from É5"),
        ("select '/* not a comment */' , '' ", "select ? , ?"),
        ("select 1-2, 1.5e3", "select ?-?, 1.5e3"),
        ("select '" + "long text " * 3000 + "'", "select ?"),
    ],
)
def test_query_patterns(spark, query, pattern):
    assert spark.createDataFrame([(query,)], "q string").select(usage.query_pattern(F.col("q"))).first()[0] == pattern
