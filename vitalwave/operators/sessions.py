"""Session dimension and known-issue decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalwave.functions.ids import cohort_of

# Issues that exclude a session from loading whatever the caller asks.
ALWAYS_EXCLUDED = ["test_not_performed", "invalid_signals_no_cover_removed"]
# Issues whose sessions load only on request, with the issue kept as a note.
ON_REQUEST = ["incomplete_procedure", "duplicated_data", "split_data"]


def distinct_issues(issues: DataFrame) -> DataFrame:
    """One issue per (subject, session type); repeated registry rows are copies."""
    return issues.select("subject_id", "session_type", "issue").dropDuplicates(["subject_id", "session_type"])


def build_sessions(
    m: DataFrame, issues: DataFrame | None = None, first: str = "measurement_timestamp", last: str = "measurement_timestamp"
) -> DataFrame:
    """One session row per session id over all of its rows, any date.

    ``m`` has single samples, or rows that span the time from ``first`` to ``last``.

    The aggregate is keyed by session and combines map-side; the issue lookup
    is one row per (subject, session type) and joins after the aggregate.
    """
    s = m.groupBy("session_id").agg(
        F.min("subject_id").alias("subject_id"),
        F.min("session_type").alias("session_type"),
        F.min(first).alias("session_start_time"),
        F.max(last).alias("session_end_time"),
    )
    if issues is not None:
        notes = distinct_issues(issues).filter(F.col("issue").isin(ON_REQUEST)).withColumnRenamed(
            "issue", "data_quality_notes"
        )
        s = s.join(notes, ["subject_id", "session_type"], "left")
    else:
        s = s.withColumn("data_quality_notes", F.lit(None).cast("string"))
    span_us = F.unix_micros("session_end_time") - F.unix_micros("session_start_time")
    return s.select(
        "session_id",
        "subject_id",
        "session_type",
        cohort_of(F.col("subject_id")).alias("protocol_version"),
        F.to_date("session_start_time").alias("session_date"),
        "session_start_time",
        "session_end_time",
        (span_us / F.lit(60_000_000.0)).alias("duration_minutes"),
        "data_quality_notes",
    )


def apply_known_issues(sessions: DataFrame, issues: DataFrame, include_problematic: bool = False) -> DataFrame:
    """Decide per session whether it loads, with which note or reason.

    ``sessions`` has subject_id, session_type and session_id.
    """
    joined = sessions.join(distinct_issues(issues), ["subject_id", "session_type"], "left")
    issue = F.col("issue")
    load = (
        F.when(issue.isin(ALWAYS_EXCLUDED), F.lit(False))
        .when(issue.isin(ON_REQUEST), F.lit(include_problematic))
        .otherwise(F.lit(True))
    )
    reason = (
        F.when(issue.isin(ALWAYS_EXCLUDED), F.concat(F.lit("Excluded: "), issue))
        .when(issue.isin(ON_REQUEST) & F.lit(not include_problematic), F.concat(F.lit("Skipped: "), issue))
    )
    return joined.select(
        "subject_id",
        "session_type",
        "session_id",
        "issue",
        load.alias("load"),
        F.when(load, issue).alias("note"),
        reason.alias("reason"),
    )
