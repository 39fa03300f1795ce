"""Queries with no reference SQL, checked against brute force or round trips."""

from __future__ import annotations

import json
import math

import numpy as np
import pandas as pd
import pytest

from vitalwave.plans import jobs
from vitalwave.plans.inputs import SummedInputs
from vitalwave.schemas import INPUTS
from vitalwave.streaming import jobs as stream_jobs


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


def test_stage_metrics_match_brute_force(spark, folder):
    s = SummedInputs(spark, folder)
    stages = jobs._stages(s).toPandas()
    facts = s.facts.select("session_id", "measurement_id", "measurement_timestamp", "signal_type", "value").toPandas()
    got = jobs.session_stage_metrics(spark, folder).toPandas().set_index(["session_id", "stage_order"])
    assert len(got) == len(stages) > 0
    for st in stages.itertuples():
        rows = facts[(facts.session_id == st.session_id) & (facts.measurement_timestamp >= st.stage_start_time)]
        if st.is_last_stage:
            rows = rows[rows.measurement_timestamp <= st.stage_end_time]
        else:
            rows = rows[rows.measurement_timestamp < st.stage_end_time]
        out = got.loc[(st.session_id, st.stage_order)]
        hr = rows[rows.signal_type == "HR"].value.dropna()
        assert out.avg_hr == pytest.approx(hr.mean()) if len(hr) else pd.isna(out.avg_hr)
        assert out.max_hr == pytest.approx(hr.max()) if len(hr) else pd.isna(out.max_hr)
        eda = rows[rows.signal_type == "EDA"].dropna(subset=["value"]).sort_values(["measurement_timestamp", "measurement_id"])
        v = eda.value.to_numpy()
        peaks = int(((v[1:-1] > v[:-2]) & (v[1:-1] > v[2:])).sum()) if len(v) > 2 else 0
        if len(v) == 0:
            assert pd.isna(out.eda_peaks_count) and pd.isna(out.eda_auc)
        else:
            assert out.eda_peaks_count == peaks
            us = eda.measurement_timestamp.astype("datetime64[us]").astype("int64").to_numpy()
            auc = float(((v[1:] + v[:-1]) / 2 * (np.diff(us) / 1e6)).sum()) if len(v) > 1 else 0.0
            assert out.eda_auc == pytest.approx(auc, rel=1e-9, abs=1e-9)
        acc = rows[rows.signal_type.str.startswith("ACC")].pivot_table(
            index="measurement_timestamp", columns="signal_type", values="value", aggfunc="max"
        )
        if len(acc) and {"ACC_X", "ACC_Y", "ACC_Z"} <= set(acc.columns):
            mag = np.sqrt(acc.ACC_X**2 + acc.ACC_Y**2 + acc.ACC_Z**2).dropna()
            assert out.total_movement_magnitude == pytest.approx(mag.sum())


def test_stream_stress_equals_batch(spark, folder):
    got = stream_jobs.stream_stress_indicators(spark, folder)
    want = jobs.stress_indicators(spark, folder)
    assert got.count() == want.count() > 0
    a = got.select(*want.columns).toPandas().sort_values(["session_id", "window_start"]).reset_index(drop=True)
    b = want.toPandas().sort_values(["session_id", "window_start"]).reset_index(drop=True)
    pd.testing.assert_frame_equal(a, b, check_exact=False, rtol=1e-9)


def test_refresh_stores_every_layer(spark, folder):
    counts = {r.table_name: r.row_count for r in jobs.refresh_derived_tables(spark, folder).collect()}
    assert counts["derived_hrv_metrics"] == jobs.hrv_metrics(spark, folder).count()
    assert counts["derived_stress_indicators"] == jobs.stress_indicators(spark, folder).count()
    assert counts["analytics_user_segments"] == jobs.user_segments(spark, folder).count()
    assert counts["session_zone_summary"] == jobs.session_zone_summary(spark, folder).count()


def test_table_stats_count_the_stored_rows(spark, folder):
    stats = {r.table_name: r for r in jobs.table_stats(spark, folder).collect()}
    assert set(stats) == set(INPUTS)
    for name in ("measurements", "warehouse_jobs", "subject_info"):
        assert stats[name].row_count == spark.read.parquet(f"{folder}/{name}.parquet").count()
        assert stats[name].size_bytes > 0
        assert math.isclose(stats[name].size_mib, stats[name].size_bytes / 1048576)


def test_usage_report_holds_every_entry(spark, folder):
    got = jobs.usage_report(spark, folder).collect()
    sections = {name: [json.loads(r.entry) for r in got if r.section == name] for name in {r.section for r in got}}
    assert set(sections) == {"storage_projection", "layout_recommendations", "daily_usage", "usage_totals"}
    for name, job in (("daily_usage", jobs.daily_usage), ("layout_recommendations", jobs.layout_recommendations), ("usage_totals", jobs.usage_totals)):
        assert len(sections[name]) == job(spark, folder).count()
