"""Named jobs: each takes (spark, folder of tables) and returns a DataFrame.

These are the entry points a scheduler runs. They read the stored tables of
one study folder, apply the operators with the study's default parameters
and return the result lazily; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalwave.operators import cohort as cohort_ops
from vitalwave.operators import insights
from vitalwave.operators import performance as perf_ops
from vitalwave.operators import profiling
from vitalwave.operators import quality
from vitalwave.operators import recovery as recovery_ops
from vitalwave.operators import segments as segment_ops
from vitalwave.operators import stress as stress_ops
from vitalwave.operators import repair, responses, usage
from vitalwave.operators import sessions as session_ops
from vitalwave.operators import stages as stage_ops
from vitalwave.plans import deliveries, ingest, reports
from vitalwave.plans.inputs import StudyInputs, SummedInputs
from vitalwave.sinks import star, storage
from vitalwave.sources import raw_files
from vitalwave.functions.time import minus_days, ts_lit
from vitalwave.schemas import INPUTS, MEASUREMENTS
from vitalwave.session import fresh_shared_dir, partitions_for, reading_in_tasks
from vitalwave.sources.tables import table_path

# Reports are produced as of the end of the study window.
REPORT_AS_OF = "2025-03-31T00:00:00"
# First day of the study window.
STUDY_START = "2025-01-06T00:00:00"
# The pilot wearer, present in every delivery of the study.
PILOT_SUBJECT = "S000"

SEGMENT_COLUMNS = [
    "subject_id",
    "age",
    "gender",
    "bmi",
    "cohort",
    "avg_aerobic_hr",
    "max_aerobic_intensity",
    "total_meps",
    "avg_rmssd",
    "pct_low_hrv",
    "avg_stress_level",
    "pct_time_stressed",
    "user_segment",
    "recommended_features",
]


def _inputs(spark: SparkSession, root: str) -> StudyInputs:
    return StudyInputs(spark, root)


def _summed(spark: SparkSession, root: str) -> SummedInputs:
    """For jobs that combine several layers of the facts."""
    return SummedInputs(spark, root)


# Quality


def signal_outliers(spark: SparkSession, root: str) -> DataFrame:
    return quality.signal_outliers(_inputs(spark, root).facts)


def data_quality_report(spark: SparkSession, root: str) -> DataFrame:
    s = _inputs(spark, root)
    return quality.data_quality_report(s.facts, s.catalog)


def flag_quality(spark: SparkSession, root: str) -> DataFrame:
    s = _inputs(spark, root)
    return quality.flag_quality(s.measurements, s.catalog)


def conform_measurements(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Check every fact; store the valid ones and, apart from them, the others with the reason."""
    out = target or fresh_shared_dir(spark, "conform_measurements")
    checked = quality.conform_measurements(_inputs(spark, root).measurements)
    storage.write_conformed(checked, f"{out}/facts", f"{out}/quarantine", mode="overwrite")
    return checked


def repair_measurements(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """One row per measurement; they become the target's fact table, which is returned."""
    m = _inputs(spark, root).measurements
    tasks = partitions_for(m.count())
    path = f"{target or fresh_shared_dir(spark, 'repaired')}/facts"
    with reading_in_tasks(spark, tasks):
        stored = storage.replace_measurements(repair.repair_measurements(m), path, tasks)
    return stored.select(*MEASUREMENTS.fieldNames())


def usable_stretches(spark: SparkSession, root: str) -> DataFrame:
    s = _inputs(spark, root)
    return repair.usable_stretches(s.facts, s.catalog)


# Features


def successive_beats(spark: SparkSession, root: str) -> DataFrame:
    return _inputs(spark, root).beats


def hrv_metrics(spark: SparkSession, root: str) -> DataFrame:
    return _inputs(spark, root).hrv


def signal_minutes(spark: SparkSession, root: str) -> DataFrame:
    return _inputs(spark, root).minutes


def subject_baselines(spark: SparkSession, root: str) -> DataFrame:
    return _summed(spark, root).baselines


def stress_indicators(spark: SparkSession, root: str) -> DataFrame:
    return _summed(spark, root).stress


def exercise_zones(spark: SparkSession, root: str) -> DataFrame:
    return _inputs(spark, root).zones


def session_zone_summary(spark: SparkSession, root: str) -> DataFrame:
    return _inputs(spark, root).zone_summary


def flagship_zone_minutes(spark: SparkSession, root: str) -> DataFrame:
    """Time and effort points per exercise session and zone, facts to report."""
    return _inputs(spark, root).zone_summary.select(
        "session_id", "training_zone", "seconds_in_zone", "minutes_in_zone", "total_effort_points"
    )


def build_sessions(spark: SparkSession, root: str) -> DataFrame:
    return _inputs(spark, root).sessions


def prepare_subjects(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Clean the subject sheet, write it as CSV, and replace the subject table from that file."""
    out = target or fresh_shared_dir(spark, "prepare_subjects")
    subjects = _inputs(spark, root).subjects
    storage.subjects_csv(subjects, f"{out}/subjects_csv", f"{out}/subjects")
    return subjects


# Recovery


def exercise_peaks(spark: SparkSession, root: str) -> DataFrame:
    return _inputs(spark, root).peaks


def recovery_timeline(spark: SparkSession, root: str) -> DataFrame:
    return _inputs(spark, root).timeline_after_peak.drop("peak_time")


def recovery_time(spark: SparkSession, root: str) -> DataFrame:
    return _inputs(spark, root).recovery


def recovery_forecast(spark: SparkSession, root: str) -> DataFrame:
    s = _inputs(spark, root)
    return recovery_ops.recovery_forecast(s.recovery, s.peaks)


def recovery_summary(spark: SparkSession, root: str) -> DataFrame:
    return recovery_ops.recovery_summary(_inputs(spark, root).recovery)


def fastest_recoverers(spark: SparkSession, root: str) -> DataFrame:
    return recovery_ops.fastest_recoverers(_inputs(spark, root).recovery)


def slow_recoverers(spark: SparkSession, root: str) -> DataFrame:
    return recovery_ops.slow_recoverers(_inputs(spark, root).recovery)


def recovery_alerts(spark: SparkSession, root: str) -> DataFrame:
    return recovery_ops.recovery_alerts(_inputs(spark, root).recovery)


# Stress


def stress_timeline(spark: SparkSession, root: str) -> DataFrame:
    return _summed(spark, root).timeline


def stress_patterns(spark: SparkSession, root: str) -> DataFrame:
    return _summed(spark, root).patterns


def stress_profile_summary(spark: SparkSession, root: str) -> DataFrame:
    return stress_ops.stress_profile_summary(_summed(spark, root).patterns)


def high_reactors(spark: SparkSession, root: str) -> DataFrame:
    return insights.high_reactors(_summed(spark, root).patterns)


def stress_upsell(spark: SparkSession, root: str) -> DataFrame:
    s = _summed(spark, root)
    return insights.stress_upsell(s.patterns, s.table("program_members"))


def top_stress_moments(spark: SparkSession, root: str) -> DataFrame:
    return insights.top_stress_moments(_summed(spark, root).stress)


# Segments, cohorts, sessions


def _profiles(s: StudyInputs) -> DataFrame:
    return segment_ops.subject_profiles(s.zone_summary, s.hrv, s.stress)


def _segments(s: StudyInputs) -> DataFrame:
    return segment_ops.user_segments(s.subjects, _profiles(s))


def subject_profiles(spark: SparkSession, root: str) -> DataFrame:
    return _profiles(_summed(spark, root))


def user_segments(spark: SparkSession, root: str) -> DataFrame:
    return _segments(_summed(spark, root)).select(*SEGMENT_COLUMNS)


def segment_distribution(spark: SparkSession, root: str) -> DataFrame:
    return segment_ops.segment_distribution(_segments(_summed(spark, root)))


def segment_features(spark: SparkSession, root: str) -> DataFrame:
    return segment_ops.segment_features(_segments(_summed(spark, root)))


def cohort_comparison(spark: SparkSession, root: str) -> DataFrame:
    s = _summed(spark, root)
    return cohort_ops.cohort_comparison(s.moments, s.subjects, s.stress, s.hrv)


def _performance(s: SummedInputs) -> DataFrame:
    return perf_ops.session_performance(s.sessions, s.subjects, s.moments, s.zone_summary, s.stress, s.hrv)


def session_performance(spark: SparkSession, root: str) -> DataFrame:
    return _performance(_summed(spark, root))


def top_sessions(spark: SparkSession, root: str) -> DataFrame:
    return perf_ops.top_sessions(_performance(_summed(spark, root)))


def effort_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    return perf_ops.effort_leaderboard(_performance(_summed(spark, root)))


def session_effort_totals(spark: SparkSession, root: str) -> DataFrame:
    return perf_ops.session_effort_totals(_inputs(spark, root).zone_summary)


def exercise_hrv_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return insights.exercise_hrv_breakdown(_inputs(spark, root).hrv)


# Lookups over the facts


def subject_measurement_count(spark: SparkSession, root: str) -> DataFrame:
    return insights.subject_measurement_count(_inputs(spark, root).measurements, PILOT_SUBJECT, REPORT_AS_OF, days=7)


def measurement_slice(spark: SparkSession, root: str) -> DataFrame:
    return insights.measurement_slice(
        _inputs(spark, root).measurements, since="2025-01-06T00:00:00", until=REPORT_AS_OF, signal="HR"
    )


def latest_measurements(spark: SparkSession, root: str) -> DataFrame:
    return insights.latest_measurements(_inputs(spark, root).measurements, since="2010-01-01T00:00:00", k=100)


def distinct_subjects(spark: SparkSession, root: str) -> DataFrame:
    return insights.distinct_subjects(_inputs(spark, root).measurements)


def distinct_subjects_approx(spark: SparkSession, root: str) -> DataFrame:
    return insights.distinct_subjects(_inputs(spark, root).measurements, approx=True)


def daily_summaries(spark: SparkSession, root: str, target: str | None = None, as_of: str = REPORT_AS_OF, days: float = 90) -> DataFrame:
    """Summaries of a trailing window; stores the days that lie whole in it, and replaces only those."""
    out = target or fresh_shared_dir(spark, "daily_summaries")
    summaries = insights.daily_summaries(_inputs(spark, root).measurements, as_of, days)
    summaries = storage.materialize(summaries, fresh_shared_dir(spark, "summaries"))
    day, first, last = F.col("measurement_date"), minus_days(as_of, days), ts_lit(as_of)
    whole = (day.cast("timestamp") >= first) & (F.date_add(day, 1).cast("timestamp") <= last)
    storage.store_daily_summaries(summaries.filter(whole), f"{out}/daily_summaries")
    return summaries


def session_type_counts(spark: SparkSession, root: str) -> DataFrame:
    return insights.session_type_counts(_inputs(spark, root).measurements, REPORT_AS_OF, days=30)


def align_signals_join(spark: SparkSession, root: str) -> DataFrame:
    return insights.align_signals_join(_inputs(spark, root).measurements, "HR", "EDA")


def align_signals_pivot(spark: SparkSession, root: str) -> DataFrame:
    return insights.align_signals_pivot(_inputs(spark, root).measurements, ["HR", "EDA", "TEMP"])


# Profiling


def signal_summary(spark: SparkSession, root: str) -> DataFrame:
    s = _inputs(spark, root)
    return profiling.signal_summary(s.facts, s.catalog)


def signal_histogram(spark: SparkSession, root: str) -> DataFrame:
    return profiling.signal_histogram(_inputs(spark, root).facts, bins=50)


def signal_preview(spark: SparkSession, root: str) -> DataFrame:
    s = _inputs(spark, root)
    return profiling.signal_preview(s.facts, seconds=10.0)


def demographics_summary(spark: SparkSession, root: str) -> DataFrame:
    return profiling.demographics_summary(_inputs(spark, root).subjects)


def age_distribution(spark: SparkSession, root: str) -> DataFrame:
    return profiling.age_distribution(_inputs(spark, root).subjects)


# Usage and cost


def _jobs(spark: SparkSession, root: str) -> DataFrame:
    return _inputs(spark, root).table("warehouse_jobs")


def _sizes(spark: SparkSession, root: str) -> DataFrame:
    return _inputs(spark, root).table("table_sizes")


def storage_cost_report(spark: SparkSession, root: str) -> DataFrame:
    return usage.storage_cost_report(_sizes(spark, root))


def storage_projection(spark: SparkSession, root: str) -> DataFrame:
    return usage.storage_projection(_sizes(spark, root))


def layout_recommendations(spark: SparkSession, root: str) -> DataFrame:
    return usage.layout_recommendations(_sizes(spark, root))


def query_audit(spark: SparkSession, root: str) -> DataFrame:
    return usage.query_audit(_jobs(spark, root), REPORT_AS_OF, days=7, k=20)


def daily_usage(spark: SparkSession, root: str) -> DataFrame:
    return usage.daily_usage(_jobs(spark, root), REPORT_AS_OF, days=30)


def usage_totals(spark: SparkSession, root: str) -> DataFrame:
    return usage.usage_totals(usage.daily_usage(_jobs(spark, root), REPORT_AS_OF, days=30))


def monthly_budget_status(spark: SparkSession, root: str) -> DataFrame:
    return usage.monthly_budget_status(_jobs(spark, root), REPORT_AS_OF, budget_tib=1.0, warn=0.8)


def weekly_usage(spark: SparkSession, root: str) -> DataFrame:
    return usage.weekly_usage(_jobs(spark, root), REPORT_AS_OF, days=90)


def repeated_queries(spark: SparkSession, root: str) -> DataFrame:
    return usage.repeated_queries(_jobs(spark, root))


def expensive_queries(spark: SparkSession, root: str) -> DataFrame:
    return usage.expensive_queries(_jobs(spark, root), REPORT_AS_OF, days=7, k=10)


def table_stats(spark: SparkSession, root: str) -> DataFrame:
    """Rows and size of the study's stored tables, read from their files."""
    return usage.table_stats(spark, {name: table_path(root, name) for name in INPUTS})


# Raw files and ingest


def _files(spark: SparkSession, root: str) -> DataFrame:
    return _inputs(spark, root).table("sensor_files")


def signal_headers(spark: SparkSession, root: str) -> DataFrame:
    return raw_files.signal_headers(_files(spark, root))


def apply_known_issues(spark: SparkSession, root: str) -> DataFrame:
    s = _inputs(spark, root)
    return session_ops.apply_known_issues(ingest.session_folders(s.table("sensor_files")), s.issues)


def ingest_sensor_files(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Load the delivered files: facts by day, session rows and a report a file; returns the stored facts."""
    s = _inputs(spark, root)
    out = target or fresh_shared_dir(spark, "ingest")
    report = ingest.run_ingest(spark, s.table("sensor_files"), s.issues, f"{out}/facts", f"{out}/sessions", elsewhere=s.measurements)
    storage.materialize(report, f"{out}/report")
    return spark.read.schema(MEASUREMENTS).parquet(f"{out}/facts").select(*MEASUREMENTS.fieldNames())


def process_new_recordings(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Load the delivered files and return a performance card for each session they added."""
    s = _inputs(spark, root)
    out = target or fresh_shared_dir(spark, "new_recordings")
    return deliveries.process_new_recordings(spark, s.table("sensor_files"), s.issues, s.measurements, s.subjects, out)


def reconcile_deliveries(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """What files that were delivered again hold and the facts lack, and the other way round."""
    s = _inputs(spark, root)
    return deliveries.reconcile_deliveries(s.table("sensor_files"), s.measurements, target or fresh_shared_dir(spark, "reconciled"))


def ingest_report(spark: SparkSession, root: str) -> DataFrame:
    s = _inputs(spark, root)
    return ingest.ingest_report(s.table("sensor_files"), s.issues, s.measurements)


def event_tags(spark: SparkSession, root: str) -> DataFrame:
    return raw_files.event_tags(_files(spark, root))


def headerless_signal(spark: SparkSession, root: str) -> DataFrame:
    """Files with an unreadable header, timed from the start of the study."""
    return raw_files.headerless_signal(_files(spark, root), default_start=STUDY_START)


def dataset_inventory(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """What each recording folder holds; also written as JSON by session type."""
    s = _inputs(spark, root)
    inventory = raw_files.dataset_inventory(s.table("sensor_files"), s.issues)
    inventory = storage.materialize(inventory, fresh_shared_dir(spark, "folders"))
    storage.inventory_json(inventory, f"{target or fresh_shared_dir(spark, 'dataset_inventory')}/inventory")
    return inventory


def inventory_summary(spark: SparkSession, root: str) -> DataFrame:
    s = _inputs(spark, root)
    return raw_files.inventory_summary(raw_files.dataset_inventory(s.table("sensor_files"), s.issues))


def scan_measurements(spark: SparkSession, root: str) -> DataFrame:
    """The study window of the fact table."""
    _inputs(spark, root)
    return storage.scan_measurements(spark, table_path(root, "measurements"), since=STUDY_START)


# Whole jobs that store their layers. A run with the same target replaces its tables;
# without one they go to a new folder under the shared checkpoint folder.


def stress_profile_report(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    return reports.stress_profile_report(_summed(spark, root), target or fresh_shared_dir(spark, "stress_profile_report"))


def recovery_report(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    return reports.recovery_report(_inputs(spark, root), target or fresh_shared_dir(spark, "recovery_report"))


def segment_report(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    return reports.segment_report(_summed(spark, root), target or fresh_shared_dir(spark, "segment_report"))


def usage_report(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    out = target or fresh_shared_dir(spark, "usage_report")
    return reports.usage_report(_sizes(spark, root), _jobs(spark, root), REPORT_AS_OF, out)


def refresh_derived_tables(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    return reports.refresh_derived_tables(_summed(spark, root), target or fresh_shared_dir(spark, "derived"))


# Protocol stages


def _stages(s: SummedInputs) -> DataFrame:
    # Stage bounds come from in-window samples, so a device clock stuck in
    # 1970 cannot stretch a session over decades.
    spans = session_ops.build_sessions(s.moments, s.issues, "first_time", "last_time")
    return stage_ops.session_stages(s.table("button_tags"), spans, s.table("protocol_stages"))


def _stored_stages(s: SummedInputs) -> DataFrame:
    # The stage table is a few rows per session and feeds several branches;
    # writing it once to the shared folder computes it once and cuts lineage.
    return storage.materialize(_stages(s), path=fresh_shared_dir(s.spark, "session_stages"))


def session_stages(spark: SparkSession, root: str) -> DataFrame:
    return _stages(_summed(spark, root))


def session_stage_metrics(spark: SparkSession, root: str) -> DataFrame:
    s = _summed(spark, root)
    return _stage_metrics(s)


def _stage_metrics(s: SummedInputs) -> DataFrame:
    return stage_ops.session_stage_metrics(s.facts, _stored_stages(s), s.subjects, s.baselines, s.stress, s.table("stress_ratings"))


def build_star_schema(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Store the six base tables, and tell how many rows each got and refused."""
    s = _summed(spark, root)
    sources = {
        "dim_subjects": s.subjects,
        "dim_sessions": s.sessions,
        "dim_signal_types": s.catalog,
        "dim_protocol_stages": s.table("protocol_stages"),
        "fact_physiological_measurements": s.measurements,
        "fact_session_metrics": _stage_metrics(s),
    }
    return star.build_star_schema(sources, target or fresh_shared_dir(spark, "star_schema"))


# Reported stress and unusual minutes. Models read the scored minutes several times, so those are stored first.


def _stored_stress(s: StudyInputs) -> DataFrame:
    return storage.materialize(s.stress, path=fresh_shared_dir(s.spark, "stress_minutes"))


def stress_validation(spark: SparkSession, root: str) -> DataFrame:
    s = _summed(spark, root)
    return responses.stress_validation(s.stress, s.table("stress_ratings"))


def stress_model(spark: SparkSession, root: str) -> DataFrame:
    s = _summed(spark, root)
    return responses.stress_model(_stored_stress(s), s.table("stress_ratings"))


def unusual_responses(spark: SparkSession, root: str) -> DataFrame:
    return responses.unusual_responses(_stored_stress(_summed(spark, root)))
