"""The stress index against what subjects reported, and minutes that stand out."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalwave.functions.numeric import correlation
from vitalwave.operators.stress import MINUTE_KEYS

FEATURES = ["eda_change_pct", "hr_change_pct", "temp_delta_celsius", "hr_std"]
RESPONSES = {"eda_z": "eda_change_pct", "hr_z": "hr_change_pct", "temp_z": "temp_delta_celsius"}


def rated_minutes(stress: DataFrame, ratings: DataFrame) -> DataFrame:
    """Each given rating with the stress minute of its session that holds it.

    Ratings without such a minute, or whose minute has no stress index, drop out.
    """
    given = ratings.filter(F.col("rating").isNotNull()).select(
        "session_id", F.date_trunc("minute", "rated_at").alias("window_start"), "rating"
    )
    return stress.filter(F.col("stress_index").isNotNull()).join(given, ["session_id", "window_start"], "inner")


def stress_validation(stress: DataFrame, ratings: DataFrame) -> DataFrame:
    """Stress index against reported stress, per subject and, with a NULL subject, overall.

    One pass gives both levels. The correlation is NULL where either side is
    constant, which includes a single pair.
    """
    pairs = rated_minutes(stress, ratings).select("subject_id", "rating", "stress_index")
    return (
        pairs.groupingSets([["subject_id"], []], "subject_id")
        .agg(
            F.count(F.lit(1)).alias("rating_count"),
            F.avg("rating").alias("avg_rating"),
            F.avg("stress_index").alias("avg_stress_index"),
            correlation("rating", "stress_index").alias("correlation"),
        )
        .filter(F.col("rating_count") > 0)
    )


def stress_model(stress: DataFrame, ratings: DataFrame, stressed_from: int = 6, penalty: float = 0.05) -> DataFrame:
    """The chance that a subject would report stress, for every minute of STRESS sessions.

    A logistic regression on the four features, scaled to unit variance, learns
    from the rated minutes: ``stressed_from`` or more is stress. It minimises the
    mean log loss plus ``penalty`` times the sum of squared weights. With one kind
    of rating only, that is every minute's answer; without ratings there are no
    rows. ``stress`` is read several times, so pass a stored table.
    """
    complete = stress.dropna(subset=FEATURES)
    rated = rated_minutes(complete, ratings).select(*FEATURES, (F.col("rating") >= stressed_from).cast("double").alias("label"))
    n, positive = rated.agg(F.count(F.lit(1)), F.sum("label")).first()
    minutes = complete.filter(F.col("session_type") == F.lit("STRESS"))
    if not n:
        probability = F.lit(None).cast("double")
        minutes = minutes.filter(F.lit(False))
    elif positive in (0, n):
        probability = F.lit(1.0 if positive else 0.0)
    else:
        # Spark's penalty is halved, and applies to the scaled features.
        fit = LogisticRegression(regParam=2 * penalty, elasticNetParam=0.0, standardization=True, tol=1e-10, maxIter=200)
        model = fit.fit(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rated))
        score = F.lit(float(model.intercept))
        for name, weight in zip(FEATURES, model.coefficients.toArray(), strict=True):
            score = score + F.lit(float(weight)) * F.col(name)
        probability = F.lit(1.0) / (F.lit(1.0) + F.exp(-score))
    return minutes.select("subject_id", "session_id", "window_start", probability.alias("stress_probability"))


def unusual_responses(stress: DataFrame, k: float = 3.0, ridge: float = 0.1) -> DataFrame:
    """Minutes whose three responses together lie far from their session type's mean.

    The distance takes the type's correlations into account, with ``ridge`` added
    to each measure's own; more than ``k`` is unusual. A measure that is constant
    over a type says nothing there. ``stress`` is read twice.
    """
    rows = stress.dropna(subset=["session_type", *RESPONSES.values()]).select(*MINUTE_KEYS, *RESPONSES.values())
    names = list(RESPONSES.values())
    pairs = [(0, 1), (0, 2), (1, 2)]
    stats = rows.groupBy("session_type").agg(
        *(F.avg(c).alias(f"_mean{i}") for i, c in enumerate(names)),
        # A constant measure has no spread, whatever rounding makes of it.
        *(F.when(F.min(c) < F.max(c), F.stddev_samp(c)).alias(f"_sd{i}") for i, c in enumerate(names)),
        *(correlation(names[i], names[j]).alias(f"_r{i}{j}") for i, j in pairs),
    )
    z = [F.coalesce((F.col(c) - F.col(f"_mean{i}")) / F.col(f"_sd{i}"), F.lit(0.0)).alias(alias) for i, (alias, c) in enumerate(RESPONSES.items())]
    correlations = [F.coalesce(F.col(f"_r{i}{j}"), F.lit(0.0)).alias(f"_r{i}{j}") for i, j in pairs]
    scaled = rows.join(stats, "session_type").select(*MINUTE_KEYS, *z, *correlations)
    distance = F.sqrt(_inverse_form([F.col(c) for c in RESPONSES], *(F.col(f"_r{i}{j}") for i, j in pairs), F.lit(1.0 + ridge)))
    return scaled.withColumn("response_distance", distance).select(
        "subject_id", "session_id", "session_type", "window_start", *RESPONSES, "response_distance", (F.col("response_distance") > F.lit(k)).alias("is_unusual")
    )


def _inverse_form(z: list[Column], a: Column, b: Column, c: Column, d: Column) -> Column:
    """z' M^-1 z for the matrix M with d on its diagonal and a, b, c at (1,2), (1,3), (2,3)."""
    x, y, w = z
    two = F.lit(2.0)
    total = (
        (d * d - c * c) * x * x
        + (d * d - b * b) * y * y
        + (d * d - a * a) * w * w
        + two * ((b * c - a * d) * x * y + (a * c - b * d) * x * w + (a * b - c * d) * y * w)
    )
    return F.greatest(total, F.lit(0.0)) / (d * d * d + two * a * b * c - d * (a * a + b * b + c * c))
