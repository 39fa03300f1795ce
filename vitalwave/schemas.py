"""Explicit schemas of every input and stored table."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _s(*fields: tuple[str, object, bool]) -> StructType:
    return StructType([StructField(n, t, nullable) for n, t, nullable in fields])


# Sample facts: one row per sensor sample.
MEASUREMENTS = _s(
    ("measurement_id", StringType(), True),
    ("subject_id", StringType(), True),
    ("session_id", StringType(), True),
    ("measurement_timestamp", TimestampType(), True),
    ("signal_type", StringType(), True),
    ("value", DoubleType(), True),
    ("session_type", StringType(), True),
    ("data_quality_flag", StringType(), True),
)

# The same columns as stored in the fact table, where five are required.
FACT_REQUIRED = ["measurement_id", "subject_id", "session_id", "measurement_timestamp", "signal_type"]
FACT_TABLE = StructType(
    [StructField(f.name, f.dataType, f.name not in FACT_REQUIRED) for f in MEASUREMENTS.fields]
)

SENSOR_FILES = _s(
    ("path", StringType(), True),
    ("body", StringType(), True),
    ("modified_at", TimestampType(), True),
)

SUBJECT_INFO = _s(
    ("info", StringType(), True),
    ("gender", StringType(), True),
    ("age", StringType(), True),
    ("height_cm", StringType(), True),
    ("weight_kg", StringType(), True),
    ("enrollment_date", StringType(), True),
)

SUBJECTS = _s(
    ("subject_id", StringType(), False),
    ("cohort", StringType(), True),
    ("age", LongType(), True),
    ("weight_kg", DoubleType(), True),
    ("height_cm", DoubleType(), True),
    ("bmi", DoubleType(), True),
    ("gender", StringType(), True),
    ("enrollment_date", DateType(), True),
)

SESSION_ISSUES = _s(
    ("subject_id", StringType(), True),
    ("session_type", StringType(), True),
    ("issue", StringType(), True),
    ("note", StringType(), True),
)

BUTTON_TAGS = _s(
    ("session_id", StringType(), True),
    ("subject_id", StringType(), True),
    ("tag_time", TimestampType(), True),
)

PROTOCOL_STAGES = _s(
    ("stage_id", StringType(), True),
    ("session_type", StringType(), True),
    ("protocol_version", StringType(), True),
    ("stage_name", StringType(), True),
    ("stage_order", LongType(), True),
    ("expected_duration_seconds", LongType(), True),
    ("stage_description", StringType(), True),
)

SIGNAL_CATALOG = _s(
    ("signal_type", StringType(), True),
    ("signal_name", StringType(), True),
    ("unit", StringType(), True),
    ("sample_rate_hz", DoubleType(), True),
    ("normal_range_min", DoubleType(), True),
    ("normal_range_max", DoubleType(), True),
    ("description", StringType(), True),
)

WAREHOUSE_JOBS = _s(
    ("job_id", StringType(), True),
    ("user_email", StringType(), True),
    ("query", StringType(), True),
    ("creation_time", TimestampType(), True),
    ("start_time", TimestampType(), True),
    ("end_time", TimestampType(), True),
    ("total_slot_ms", LongType(), True),
    ("total_bytes_processed", LongType(), True),
    ("total_bytes_billed", LongType(), True),
    ("cache_hit", BooleanType(), True),
    ("statement_type", StringType(), True),
    ("job_type", StringType(), True),
    ("state", StringType(), True),
    ("error_result", StringType(), True),
)

TABLE_SIZES = _s(
    ("table_name", StringType(), True),
    ("table_type", StringType(), True),
    ("row_count", LongType(), True),
    ("size_bytes", LongType(), True),
    ("partitioning_type", StringType(), True),
    ("require_partition_filter", BooleanType(), True),
    ("num_clustering_fields", IntegerType(), True),
)

PROGRAM_MEMBERS = _s(
    ("member_id", LongType(), True),
    ("subject_id", StringType(), True),
    ("plan", StringType(), True),
    ("enrolled_at", TimestampType(), True),
)

STRESS_RATINGS = _s(
    ("rating_id", LongType(), True),
    ("session_id", StringType(), True),
    ("rated_at", TimestampType(), True),
    ("rating", LongType(), True),
)

SESSIONS = _s(
    ("session_id", StringType(), False),
    ("subject_id", StringType(), True),
    ("session_type", StringType(), True),
    ("protocol_version", StringType(), True),
    ("session_date", DateType(), True),
    ("session_start_time", TimestampType(), True),
    ("session_end_time", TimestampType(), True),
    ("duration_minutes", DoubleType(), True),
    ("data_quality_notes", StringType(), True),
)

# Metrics of one protocol stage of a session.
SESSION_METRICS = _s(
    ("metric_id", StringType(), True),
    ("subject_id", StringType(), True),
    ("session_id", StringType(), True),
    ("session_type", StringType(), True),
    ("stage_name", StringType(), True),
    ("stage_order", LongType(), True),
    ("stage_start_time", TimestampType(), True),
    ("stage_end_time", TimestampType(), True),
    ("duration_seconds", LongType(), True),
    ("avg_hr", DoubleType(), True),
    ("max_hr", DoubleType(), True),
    ("min_hr", DoubleType(), True),
    ("hr_std", DoubleType(), True),
    ("hrv_sdnn", DoubleType(), True),
    ("hrv_rmssd", DoubleType(), True),
    ("hrv_pnn50", DoubleType(), True),
    ("avg_eda", DoubleType(), True),
    ("max_eda", DoubleType(), True),
    ("eda_peaks_count", LongType(), True),
    ("eda_auc", DoubleType(), True),
    ("avg_temp", DoubleType(), True),
    ("temp_change_from_baseline", DoubleType(), True),
    ("total_movement_magnitude", DoubleType(), True),
    ("avg_acceleration", DoubleType(), True),
    ("stress_index", DoubleType(), True),
    ("exertion_level", StringType(), True),
    ("self_reported_stress", DoubleType(), True),
)

# Input tables by the name they are stored under.
INPUTS: dict[str, StructType] = {
    "measurements": MEASUREMENTS,
    "sensor_files": SENSOR_FILES,
    "subject_info": SUBJECT_INFO,
    "session_issues": SESSION_ISSUES,
    "button_tags": BUTTON_TAGS,
    "protocol_stages": PROTOCOL_STAGES,
    "signal_catalog": SIGNAL_CATALOG,
    "warehouse_jobs": WAREHOUSE_JOBS,
    "table_sizes": TABLE_SIZES,
    "program_members": PROGRAM_MEMBERS,
    "stress_ratings": STRESS_RATINGS,
}

SIGNAL_TYPES = ["BVP", "EDA", "TEMP", "ACC_X", "ACC_Y", "ACC_Z", "HR", "IBI"]
SESSION_TYPES = ["STRESS", "AEROBIC", "ANAEROBIC"]
EXERCISE_TYPES = ["AEROBIC", "ANAEROBIC"]
