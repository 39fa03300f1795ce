"""vitalwave: wrist-sensor analytics on Spark.

Raw recordings are parsed into a long fact table of samples, checked for
quality, turned into heart-rate-variability, stress and exercise-zone
features, and rolled up into recovery, stress-profile, segment, cohort and
session reports, plus storage and query-usage analytics. Every operator is a
function from DataFrames to a DataFrame built from Spark's own expressions,
so Catalyst plans the whole chain and the work runs on the executors.
"""

__version__ = "0.1.0"
