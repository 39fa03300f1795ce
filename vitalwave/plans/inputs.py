"""The derived layers of the study, built lazily from one folder of tables.

Each property is a lazy DataFrame; a job that needs several layers shares
the same plan objects, so Spark can reuse their exchanges within one query.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalwave.operators import hrv as hrv_ops
from vitalwave.operators import moments as moment_ops
from vitalwave.operators import recovery as recovery_ops
from vitalwave.operators import sessions as session_ops
from vitalwave.operators import stress as stress_ops
from vitalwave.operators import zones as zone_ops
from vitalwave.functions.time import ts_lit
from vitalwave.session import fresh_shared_dir, use_utc
from vitalwave.sinks.storage import materialize
from vitalwave.sources.subjects import prepare_subjects
from vitalwave.sources.tables import FEATURE_SINCE, feature_rows, read_ordered, read_table


class StudyInputs:
    """Tables of one study folder and the layers derived from them."""

    def __init__(self, spark: SparkSession, root: str):
        use_utc(spark)
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def measurements(self) -> DataFrame:
        return self.table("measurements")

    @cached_property
    def facts(self) -> DataFrame:
        """Feature rows: from 2010 on, NaN as NULL."""
        return feature_rows(self.measurements)

    @cached_property
    def subjects(self) -> DataFrame:
        return prepare_subjects(read_ordered(self.spark, self.root, "subject_info"))

    @cached_property
    def issues(self) -> DataFrame:
        return self.table("session_issues")

    @cached_property
    def catalog(self) -> DataFrame:
        return self.table("signal_catalog")

    @cached_property
    def sessions(self) -> DataFrame:
        return session_ops.build_sessions(self.measurements, self.issues)

    @cached_property
    def minutes(self) -> DataFrame:
        return stress_ops.signal_minutes(self.facts)

    @cached_property
    def baselines(self) -> DataFrame:
        return stress_ops.subject_baselines(self.minutes, self.sessions)

    @cached_property
    def stress(self) -> DataFrame:
        return stress_ops.stress_indicators(self.minutes, self.baselines)

    @cached_property
    def timeline(self) -> DataFrame:
        return stress_ops.stress_timeline(self.stress)

    @cached_property
    def patterns(self) -> DataFrame:
        return stress_ops.stress_patterns(self.timeline, self.subjects)

    @cached_property
    def paired_beats(self) -> DataFrame:
        return hrv_ops.paired_beats(self.facts)

    @cached_property
    def beats(self) -> DataFrame:
        return self.paired_beats.drop("_minute")

    @cached_property
    def hrv(self) -> DataFrame:
        return hrv_ops.hrv_from_pairs(self.paired_beats)

    @cached_property
    def zones(self) -> DataFrame:
        return zone_ops.exercise_zones(self.facts, self.subjects)

    @cached_property
    def zone_summary(self) -> DataFrame:
        return zone_ops.session_zone_summary(self.zones)

    @cached_property
    def peaks(self) -> DataFrame:
        return recovery_ops.exercise_peaks(self.zones)

    @cached_property
    def timeline_after_peak(self) -> DataFrame:
        return recovery_ops.recovery_timeline(self.zones, self.peaks)

    @cached_property
    def recovery(self) -> DataFrame:
        return recovery_ops.recovery_time(self.timeline_after_peak)


class SummedInputs(StudyInputs):
    """The same layers, for jobs that combine several of them.

    The facts are read twice, whatever the number of layers: once for the
    minute moments of all signals, and once for the single samples of heart
    rate and beats, one row in a hundred or fewer. Both are stored in the shared
    folder, and every layer starts from them.
    """

    @cached_property
    def all_moments(self) -> DataFrame:
        return materialize(moment_ops.minute_moments(self.measurements), fresh_shared_dir(self.spark, "minute_moments"))

    @cached_property
    def moments(self) -> DataFrame:
        """Minute moments of the feature rows."""
        return self.all_moments.filter(F.col("window_start") >= ts_lit(FEATURE_SINCE))

    @cached_property
    def pulse(self) -> DataFrame:
        """Feature rows of heart rate and beat intervals."""
        rows = self.facts.filter(F.col("signal_type").isin("HR", "IBI"))
        columns = ["subject_id", "session_id", "session_type", "measurement_timestamp", "signal_type", "value"]
        return materialize(rows.select(*columns), fresh_shared_dir(self.spark, "pulse"))

    @cached_property
    def sessions(self) -> DataFrame:
        return session_ops.build_sessions(self.all_moments, self.issues, "first_time", "last_time")

    @cached_property
    def minutes(self) -> DataFrame:
        return moment_ops.signals_by_minute(self.moments)

    @cached_property
    def paired_beats(self) -> DataFrame:
        return hrv_ops.paired_beats(self.pulse)

    @cached_property
    def zones(self) -> DataFrame:
        return zone_ops.exercise_zones(self.pulse, self.subjects)
