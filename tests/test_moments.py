"""Minute moments give the same figures as the single samples they sum up."""

from __future__ import annotations

import math
import random
import statistics

import pytest

from helpers import facts
from vitalwave.operators.moments import merged_deviation, merged_mean, minute_moments, signals_by_minute
from vitalwave.operators.sessions import build_sessions
from vitalwave.operators.stress import signal_minutes
from vitalwave.plans import jobs
from vitalwave.sources.tables import feature_rows


def _random_rows(seed: int):
    """Made-up samples over five minutes, with NULL, NaN, repeated instants and lone values."""
    draw = random.Random(seed)
    rows = [("S01", "S01_STRESS", "2025-02-01 10:09:00", "HR", 70.0, "STRESS")]
    for _ in range(400):
        when = f"2025-02-01 10:0{draw.randrange(5)}:{draw.randrange(60):02d}"
        value = draw.choice([None, math.nan, *[draw.gauss(80, 5) for _ in range(8)]])
        rows.append(("S01", "S01_STRESS", when, draw.choice(["HR", "EDA", "TEMP", "BVP"]), value, "STRESS"))
    return rows


def _by_minute(df):
    return {r.window_start: r.asDict() for r in df.collect()}


def test_minutes_equal_those_of_the_samples(spark):
    m = feature_rows(facts(spark, _random_rows(1)))
    expected, got = _by_minute(signal_minutes(m)), _by_minute(signals_by_minute(minute_moments(m)))
    assert len(expected) == 6 and got.keys() == expected.keys()
    for minute, row in expected.items():
        assert got[minute] == {k: pytest.approx(v, rel=1e-9) if isinstance(v, float) else v for k, v in row.items()}


def test_merged_moments_equal_one_pass_over_all_values(spark):
    rows = _random_rows(2)
    values = [r[4] for r in rows if r[3] == "HR" and r[4] is not None and not math.isnan(r[4])]
    got = minute_moments(facts(spark, rows)).filter("signal_type = 'HR'").agg(merged_mean(), merged_deviation()).first()
    assert got[0] == pytest.approx(statistics.fmean(values), rel=1e-12)
    assert got[1] == pytest.approx(statistics.stdev(values), rel=1e-9)


def test_equal_values_do_not_deviate_and_one_value_has_no_deviation(spark):
    rows = [("S01", "S01_STRESS", f"2025-02-01 10:0{i}:00", "HR", 70.1, "STRESS") for i in range(9)]
    rows.append(("S01", "S01_STRESS", "2025-02-01 10:00:00", "EDA", 1.0, "STRESS"))
    rows.append(("S01", "S01_STRESS", "2025-02-01 10:00:00", "TEMP", None, "STRESS"))
    got = minute_moments(facts(spark, rows)).groupBy("signal_type").agg(merged_mean().alias("mean"), merged_deviation().alias("sd"))
    got = {r.signal_type: (r.mean, r.sd) for r in got.collect()}
    assert got["HR"] == (pytest.approx(70.1), pytest.approx(0.0, abs=1e-5))
    assert got["EDA"] == (1.0, None) and got["TEMP"] == (None, None)


def test_sessions_from_moments_keep_exact_bounds(spark):
    m = facts(spark, _random_rows(3))
    assert build_sessions(minute_moments(m), None, "first_time", "last_time").collect() == build_sessions(m).collect()


def test_no_facts_give_no_moments(spark):
    empty = minute_moments(facts(spark, _random_rows(4)).limit(0))
    assert empty.count() == 0 and signals_by_minute(empty).count() == 0


@pytest.mark.parametrize("job", [jobs.session_performance, jobs.user_segments, jobs.cohort_comparison])
def test_combined_jobs_read_only_the_stored_sums(spark, data_dir, job):
    plan = job(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "measurements.parquet" not in plan and "minute_moments" in plan
