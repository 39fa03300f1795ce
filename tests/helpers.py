"""Builders for small hand-made inputs."""

from __future__ import annotations

import datetime as dt

from vitalwave import schemas

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    """A UTC instant from 'YYYY-MM-DD HH:MM:SS[.ffffff]'."""
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def facts(spark, rows):
    """Measurement rows from (subject, session, time text, signal, value, session type)."""
    data = [
        (f"{session}_{signal}_{i}", subject, session, ts(when), signal, value, stype, "VALID")
        for i, (subject, session, when, signal, value, stype) in enumerate(rows)
    ]
    return spark.createDataFrame(data, schemas.MEASUREMENTS)


def subjects(spark, rows):
    """Typed subject rows from (subject, age) pairs."""
    data = [
        (sid, "V1" if sid.startswith("S") else "V2", age, 70.0, 175.0, 70.0 / 1.75**2, "F", None)
        for sid, age in rows
    ]
    return spark.createDataFrame(data, schemas.SUBJECTS)
