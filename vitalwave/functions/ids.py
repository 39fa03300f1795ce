"""Identifier rules of the study."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Columns that identify one recording session in every derived table.
SESSION_KEYS = ["subject_id", "session_id", "session_type"]


def session_keys() -> list[str]:
    return list(SESSION_KEYS)


def cohort_of(subject_id: Column) -> Column:
    """Cohort V1 for ids starting with an upper-case S, else V2."""
    return F.when(subject_id.startswith("S"), F.lit("V1")).otherwise(F.lit("V2"))
