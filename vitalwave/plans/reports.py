"""Whole report jobs that store each layer before building the next.

Storing a layer and reading it back replaces it whole (the derived tables are
rebuilt, never appended) and cuts the lineage: if an executor is lost later,
Spark recomputes from the stored layer, not from the raw facts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalwave.operators import quality
from vitalwave.operators import recovery as recovery_ops
from vitalwave.operators import segments as segment_ops
from vitalwave.operators import stress as stress_ops
from vitalwave.operators import usage
from vitalwave.operators import zones as zone_ops
from vitalwave.operators.cohort import cohort_comparison
from vitalwave.operators.performance import session_performance
from vitalwave.plans.inputs import StudyInputs, SummedInputs
from vitalwave.sinks.storage import materialize


def _store(out_dir: str, name: str, df: DataFrame) -> DataFrame:
    return materialize(df, path=f"{out_dir.rstrip('/')}/{name}")


def stress_profile_report(s: SummedInputs, out_dir: str) -> DataFrame:
    """Facts to minute signals, baselines, indicators, timeline, patterns and
    the per-profile summary; stores the indicator and pattern tables."""
    minutes = _store(out_dir, "derived_signal_minutes", s.minutes)
    baselines = stress_ops.subject_baselines(minutes, s.sessions)
    stress = _store(out_dir, "derived_stress_indicators", stress_ops.stress_indicators(minutes, baselines))
    timeline = stress_ops.stress_timeline(stress)
    patterns = _store(out_dir, "analytics_stress_patterns", stress_ops.stress_patterns(timeline, s.subjects))
    return stress_ops.stress_profile_summary(patterns)


def recovery_report(s: StudyInputs, out_dir: str) -> DataFrame:
    """Zones to peaks, recovery times and the per-type summary; stores the
    zone, zone summary and recovery time tables."""
    zones = _store(out_dir, "derived_exercise_zones", s.zones)
    _store(out_dir, "session_zone_summary", zone_ops.session_zone_summary(zones))
    peaks = recovery_ops.exercise_peaks(zones)
    timeline = recovery_ops.recovery_timeline(zones, peaks)
    recovery = _store(out_dir, "analytics_recovery_time", recovery_ops.recovery_time(timeline))
    return recovery_ops.recovery_summary(recovery)


def segment_report(s: SummedInputs, out_dir: str) -> DataFrame:
    """Zone summary, HRV and stress rolled into profiles and segments; stores
    the HRV and user segment tables."""
    zone_summary = _store(out_dir, "session_zone_summary", s.zone_summary)
    hrv = _store(out_dir, "derived_hrv_metrics", s.hrv)
    stress = _store(out_dir, "derived_stress_indicators", s.stress)
    profiles = segment_ops.subject_profiles(zone_summary, hrv, stress)
    segments = _store(out_dir, "analytics_user_segments", segment_ops.user_segments(s.subjects, profiles))
    return segment_ops.segment_distribution(segments)


def usage_report(sizes: DataFrame, jobs: DataFrame, as_of: str, out_dir: str) -> DataFrame:
    """Storage projection, layout advice, daily usage and totals, each stored
    as its own table; returns the whole report, a row for each entry with its section."""
    sections = {
        "storage_projection": usage.storage_projection(sizes),
        "layout_recommendations": usage.layout_recommendations(sizes),
        "daily_usage": usage.daily_usage(jobs, as_of),
    }
    stored = {name: _store(out_dir, f"usage_{name}", df) for name, df in sections.items()}
    stored["usage_totals"] = _store(out_dir, "usage_usage_totals", usage.usage_totals(stored["daily_usage"]))
    parts = [df.select(F.lit(name).alias("section"), F.to_json(F.struct("*")).alias("entry")) for name, df in stored.items()]
    return reduce(DataFrame.union, parts)


# Derived tables in dependency order: each entry reads only earlier ones.
DERIVED_ORDER = [
    "dim_subjects",
    "dim_sessions",
    "vw_data_quality_report",
    "derived_hrv_metrics",
    "derived_signal_minutes",
    "derived_stress_indicators",
    "derived_exercise_zones",
    "session_zone_summary",
    "analytics_recovery_time",
    "analytics_stress_patterns",
    "analytics_user_segments",
    "analytics_cohort_comparison",
    "analytics_session_performance",
]


def refresh_derived_tables(s: SummedInputs, out_dir: str) -> DataFrame:
    """Rebuild every derived and analytics table in dependency order,
    replacing each whole; returns each table's name and stored rows."""
    t: dict[str, DataFrame] = {}
    # The dimensions are stored first, and every later layer reads the stored copies.
    subjects = t["dim_subjects"] = _store(out_dir, "dim_subjects", s.subjects)
    sessions = t["dim_sessions"] = _store(out_dir, "dim_sessions", s.sessions)
    t["vw_data_quality_report"] = _store(out_dir, "vw_data_quality_report", quality.data_quality_report(s.facts, s.catalog))
    t["derived_hrv_metrics"] = _store(out_dir, "derived_hrv_metrics", s.hrv)
    minutes = t["derived_signal_minutes"] = _store(out_dir, "derived_signal_minutes", s.minutes)
    baselines = stress_ops.subject_baselines(minutes, sessions)
    t["derived_stress_indicators"] = _store(
        out_dir, "derived_stress_indicators", stress_ops.stress_indicators(minutes, baselines)
    )
    t["derived_exercise_zones"] = _store(out_dir, "derived_exercise_zones", zone_ops.exercise_zones(s.pulse, subjects))
    t["session_zone_summary"] = _store(
        out_dir, "session_zone_summary", zone_ops.session_zone_summary(t["derived_exercise_zones"])
    )
    zones = t["derived_exercise_zones"]
    t["analytics_recovery_time"] = _store(
        out_dir,
        "analytics_recovery_time",
        recovery_ops.recovery_time(recovery_ops.recovery_timeline(zones, recovery_ops.exercise_peaks(zones))),
    )
    stress = t["derived_stress_indicators"]
    t["analytics_stress_patterns"] = _store(
        out_dir, "analytics_stress_patterns", stress_ops.stress_patterns(stress_ops.stress_timeline(stress), subjects)
    )
    profiles = segment_ops.subject_profiles(t["session_zone_summary"], t["derived_hrv_metrics"], stress)
    t["analytics_user_segments"] = _store(out_dir, "analytics_user_segments", segment_ops.user_segments(subjects, profiles))
    t["analytics_cohort_comparison"] = _store(
        out_dir, "analytics_cohort_comparison", cohort_comparison(s.moments, subjects, stress, t["derived_hrv_metrics"])
    )
    t["analytics_session_performance"] = _store(
        out_dir,
        "analytics_session_performance",
        session_performance(sessions, subjects, s.moments, t["session_zone_summary"], stress, t["derived_hrv_metrics"]),
    )
    parts = [
        t[name].agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(i + 1).alias("step"), F.lit(name).alias("table_name"), "row_count"
        )
        for i, name in enumerate(DERIVED_ORDER)
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
