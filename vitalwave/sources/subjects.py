"""The hand-typed subject sheet, cleaned into the subject dimension."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalwave.functions.ids import cohort_of
from vitalwave.functions.numeric import plain_decimal, safe_div

SUBJECT_COLUMNS = ["subject_id", "cohort", "age", "weight_kg", "height_cm", "bmi", "gender", "enrollment_date"]


def _clean_number(c: Column, integer: bool) -> Column:
    """Drop every '*', trim, then parse strictly; anything else is NULL.

    An integer must be written as one ('21.0' is not an integer).
    """
    text = F.trim(F.regexp_replace(c, r"\*", ""))
    return text.try_cast("bigint") if integer else plain_decimal(text)


# Headers of the hand-typed sheet and the column each one becomes.
SHEET_HEADERS = {
    "Info": "info",
    "Gender": "gender",
    "Age": "age",
    "Height (cm)": "height_cm",
    "Weight (kg)": "weight_kg",
}


def read_subject_sheet(spark, path: str) -> DataFrame:
    """The subject sheet CSV with every cell as text and headers trimmed.

    Headers are matched after trimming their padding; a sheet without an
    enrollment column gets a NULL one. The file order is kept as ``_file``
    and ``_row`` so the last line of a subject can win.
    """
    raw = spark.read.option("header", "true").option("inferSchema", "false").csv(path)
    renamed = raw.select(
        *[F.col(f"`{c}`").alias(SHEET_HEADERS.get(c.strip(), c.strip().lower())) for c in raw.columns],
        F.col("_metadata.file_path").alias("_file"),
        F.monotonically_increasing_id().alias("_row"),
    )
    if "enrollment_date" not in renamed.columns:
        renamed = renamed.withColumn("enrollment_date", F.lit(None).cast("string"))
    return renamed


def prepare_subjects(raw: DataFrame) -> DataFrame:
    """Typed subject rows, one per subject.

    ``raw`` has the sheet's text columns (info, gender, age, height_cm,
    weight_kg, enrollment_date). When it also carries the stored order as
    ``_file`` and ``_row``, the last surviving line of a subject wins;
    otherwise lines of one subject are expected to agree.

    The de-duplication is an aggregate with ``max_by``, so it combines
    map-side and never gathers one subject's lines into a window.
    """
    cleaned = raw.select(
        F.col("info").alias("subject_id"),
        _clean_number(F.col("age"), integer=True).alias("age"),
        _clean_number(F.col("weight_kg"), integer=False).alias("weight_kg"),
        _clean_number(F.col("height_cm"), integer=False).alias("height_cm"),
        F.upper(F.trim(F.col("gender"))).alias("gender"),
        F.try_to_date(F.trim(F.col("enrollment_date")), "yyyy-MM-dd").alias("enrollment_date"),
        *(
            [F.struct(F.col("_file"), F.col("_row")).alias("_order")]
            if "_row" in raw.columns
            else [F.lit(0).alias("_order")]
        ),
    ).dropna(subset=["subject_id", "age", "weight_kg", "height_cm"])

    typed = cleaned.withColumns(
        {
            "cohort": cohort_of(F.col("subject_id")),
            "bmi": safe_div(F.col("weight_kg"), F.pow(F.col("height_cm") / F.lit(100.0), F.lit(2.0))),
        }
    )
    payload = F.struct(*[F.col(c) for c in SUBJECT_COLUMNS if c != "subject_id"])
    latest = typed.groupBy("subject_id").agg(F.max_by(payload, F.col("_order")).alias("p"))
    return latest.select("subject_id", *[F.col(f"p.{c}").alias(c) for c in SUBJECT_COLUMNS if c != "subject_id"])
