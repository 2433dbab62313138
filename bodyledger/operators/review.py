"""Nights of sleep and the weekly review of weight, load and recovery."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bodyledger.functions.measures import kcal_to_fat_lb
from bodyledger.functions.parsing import parse_offset_time
from bodyledger.operators.staging import ASLEEP_PREFIX
from bodyledger.sources.health import CATEGORY

# Smaller differences between two weeks are rounding noise.
SAME = 1e-9


def sleep_nights(records: DataFrame) -> DataFrame:
    """Time asleep per subject and night from the raw records of the newest exports.

    Segments of several devices that overlap count once. A segment belongs whole
    to the night in which it starts, a night lasting from noon to noon in the
    subject's own time. ``summed_minutes`` is what adding up all segments would give.
    """
    asleep = records.where((F.col("type") == CATEGORY + "SleepAnalysis") & F.col("value").startswith(ASLEEP_PREFIX)).select(
        "subject_id", "source_name", parse_offset_time("start_date").alias("start_ts"), parse_offset_time("end_date").alias("end_ts"),
        F.to_date(F.expr("try_cast(substring(start_date, 1, 19) as timestamp_ntz)") - F.expr("interval 12 hours")).alias("night"),
    ).where("end_ts > start_ts")
    start, end = F.unix_seconds("start_ts"), F.unix_seconds("end_ts")
    earlier = Window.partitionBy("subject_id", "night").orderBy("start_ts", "end_ts").rowsBetween(Window.unboundedPreceding, -1)
    added = F.greatest(end - F.greatest(start, F.max(end).over(earlier)), F.lit(0))
    return asleep.withColumn("added", added).groupBy("subject_id", "night").agg(
        (F.sum("added") / 60).alias("asleep_minutes"), (F.sum(end - start) / 60).alias("summed_minutes"),
        F.min("start_ts").alias("fell_asleep"), F.max("end_ts").alias("woke_up"), F.count_distinct("source_name").alias("n_sources"))


def weekly_checkin(daily_fact: DataFrame, weights: DataFrame) -> DataFrame:
    """Per subject and week (from Monday): does weight follow energy balance, and does recovery worsen as load rises?

    ``strain_signs`` counts what got worse against the week before (resting heart
    rate, HRV, sleep) if more was lifted; it is NULL in a subject's first week.
    Changes compare adjacent weeks only.
    """
    def week(day: str) -> F.Column:
        return F.to_date(F.date_trunc("week", day)).alias("week_start")

    weeks = daily_fact.groupBy("subject_id", week("day")).agg(
        F.count("intake_kcal").alias("intake_days"),
        F.round(kcal_to_fat_lb(F.sum("net_balance_kcal")), 2).alias("expected_change_lbs"),
        F.coalesce(F.sum("total_volume_lbs"), F.lit(0.0)).alias("volume_lbs"),
        F.mean("resting_hr_bpm").alias("mean_resting_hr"), F.mean("hrv_sdnn_ms").alias("mean_hrv"),
        F.mean("sleep_hours").alias("mean_sleep_hours"))
    weighed = weights.where("weight_lbs > 0").groupBy("subject_id", week("log_date")).agg(F.mean("weight_lbs").alias("mean_weight_lbs"))
    by_week = Window.partitionBy("subject_id").orderBy("week_start")
    adjacent = F.lag("week_start").over(by_week) == F.date_sub("week_start", 7)

    def rise(column: str) -> F.Column:
        return F.when(adjacent, F.col(column) - F.lag(column).over(by_week))

    worse = (rise("mean_resting_hr") > SAME, rise("mean_hrv") < -SAME, rise("mean_sleep_hours") < -SAME)
    signs = sum((F.coalesce(w, F.lit(False)).cast("int") for w in worse), F.lit(0))
    return weeks.join(weighed, ["subject_id", "week_start"], "left").select(
        "subject_id", "week_start", "intake_days", "expected_change_lbs", "mean_weight_lbs",
        F.round(rise("mean_weight_lbs"), 2).alias("weight_change_lbs"), "volume_lbs", "mean_resting_hr", "mean_hrv", "mean_sleep_hours",
        F.when(F.row_number().over(by_week) > 1, F.when(rise("volume_lbs") > SAME, signs).otherwise(0)).alias("strain_signs"))
