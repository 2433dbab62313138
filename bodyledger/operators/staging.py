"""Staging projections over typed sources: samples, sleep, sets, scans and windows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The five quantity metrics the daily tables read; only the energy ones keep their source.
QUANTITY_METRICS = ["active_energy", "basal_energy", "dietary_protein", "hrv_sdnn",
                    "resting_heart_rate"]
ENERGY_METRICS = ["active_energy", "basal_energy"]
ASLEEP_PREFIX = "HKCategoryValueSleepAnalysisAsleep"


def quantity_samples(records: DataFrame) -> DataFrame:
    """Numeric samples dated by the local date written in their start time."""
    return records.filter(
        F.col("metric").isin(QUANTITY_METRICS) & F.col("value_num").isNotNull()
        & F.col("local_date").isNotNull()
    ).select(
        "subject_id", "metric", F.col("local_date").alias("day"), F.col("value_num").alias("value"),
        F.when(F.col("metric").isin(ENERGY_METRICS), F.col("source_name")).alias("source_name"))


def sleep_segments(records: DataFrame) -> DataFrame:
    """Sleep segments with their start date, whole-minute length and an asleep flag.

    Minutes count minute boundaries crossed (both ends truncated to the minute),
    so 00:00:50 to 00:01:10 is one minute. Overlaps and repeats all stay.
    """
    minutes = segment_minutes()
    asleep = F.when(F.col("value_str").startswith(ASLEEP_PREFIX), F.lit(1)).otherwise(F.lit(0))
    return records.filter(
        (F.col("metric") == "sleep") & F.col("start_ts").isNotNull() & F.col("end_ts").isNotNull()
    ).select(
        "subject_id", F.col("local_date").alias("sleep_date"), "start_ts", "end_ts",
        F.col("value_str").alias("sleep_state"), minutes.cast("bigint").alias("minutes"),
        asleep.cast("int").alias("is_asleep"))


def segment_minutes() -> F.Column:
    """Whole minutes of a segment: minute boundaries crossed from start_ts to end_ts."""
    return (F.floor(F.unix_seconds("end_ts") / 60)
            - F.floor(F.unix_seconds("start_ts") / 60)).cast("bigint")


def set_volume(sets: DataFrame) -> DataFrame:
    """Every set with its workout date, volume (weight × reps) and a warm-up flag ('W' or 'w')."""
    return sets.withColumns({
        "workout_date": F.to_date("performed_at"),
        "volume_lbs": F.col("weight_lbs") * F.col("reps"),
        "is_warmup": F.coalesce(F.upper("set_order") == F.lit("W"), F.lit(False)),
    })


def scan_table(scan_rows: DataFrame) -> DataFrame:
    """Regional scan rows of both sources, regions lower-cased; nothing deduplicated."""
    return scan_rows.select(
        "subject_id", "scan_date", F.lower("region").alias("region"), "fat_pct", "total_mass_lbs",
        "fat_mass_lbs", "lean_mass_lbs", "bmc_lbs")


def analysis_windows(subjects: DataFrame, scans: DataFrame) -> DataFrame:
    """Each subject's inclusive analysis window.

    The subject's override when both ends are set, else its first to last scan
    date over all regions. window_days counts elapsed days (31 dates give 30).
    """
    span = scans.groupBy("subject_id").agg(
        F.min("scan_date").alias("first_scan"), F.max("scan_date").alias("last_scan"))
    override = subjects.filter(F.col("window_start").isNotNull() & F.col("window_end").isNotNull()) \
        .select("subject_id", "window_start", "window_end")
    both = override.join(span, "subject_id", "full")
    has_override = F.col("window_start").isNotNull()
    start = F.when(has_override, F.col("window_start")).otherwise(F.col("first_scan"))
    end = F.when(has_override, F.col("window_end")).otherwise(F.col("last_scan"))
    return both.select(
        "subject_id", start.alias("window_start"), end.alias("window_end"),
        F.datediff(end, start).cast("int").alias("window_days"))


def in_window(df: DataFrame, windows: DataFrame, date_col: str) -> DataFrame:
    """Rows whose date lies inside the subject's window, both ends included."""
    w = windows.select("subject_id", "window_start", "window_end")
    return df.join(w, "subject_id", "inner") \
        .filter(F.col(date_col).between(F.col("window_start"), F.col("window_end"))) \
        .drop("window_start", "window_end")
