"""Served views: ordered histories, trimmed reports and long (unpivoted) rows for charts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bodyledger.operators.staging import in_window


def scan_totals(scans: DataFrame) -> DataFrame:
    """Whole-body scan history per subject in date order."""
    return scans.filter(F.col("region") == "total").select(
        "subject_id", "scan_date", "fat_pct", "lean_mass_lbs", "fat_mass_lbs", "total_mass_lbs"
    ).orderBy("subject_id", "scan_date")


def scan_change_report(change: DataFrame, region: str | None = None) -> DataFrame:
    """Scan change without its percent columns; optionally one region only."""
    out = change.drop("lean_pct_change", "lean_pct_band95", "fat_pct_change")
    return out.filter(F.col("region") == region) if region else out


def recovery_series(fact: DataFrame) -> DataFrame:
    """Daily load beside recovery signals and protein over each window."""
    return fact.filter(F.col("is_analysis_window")).select(
        "subject_id", "day", "total_volume_lbs", "resting_hr_bpm", "hrv_sdnn_ms", "sleep_hours",
        "protein_g_per_kg").orderBy("subject_id", "day")


def protein_series(fact: DataFrame) -> DataFrame:
    """Daily protein and protein per kg over each window, days with protein only."""
    return fact.filter(F.col("is_analysis_window") & F.col("protein_g").isNotNull()).select(
        "subject_id", "day", "protein_g", "protein_g_per_kg").orderBy("subject_id", "day")


def regional_report(training: DataFrame, change: DataFrame, windows: DataFrame) -> DataFrame:
    """In-window training totals beside regional lean change, trained regions only.

    Aggregated before the join, then ordered by percent change, largest first.
    """
    trained = in_window(training.filter(F.col("region").isNotNull()), windows, "workout_date") \
        .groupBy("subject_id", "region").agg(
            F.sum("volume_lbs").alias("volume_lbs"), F.sum("working_sets").alias("working_sets"))
    return trained.join(change, ["subject_id", "region"], "inner").select(
        "subject_id", "region", "volume_lbs", "working_sets",
        F.col("lean_delta").alias("lean_delta_lbs"), "lean_delta_band95", "lean_pct_change",
        "lean_pct_band95").orderBy(F.col("subject_id"), F.col("lean_pct_change").desc())


def decomposition_long(summary: DataFrame) -> DataFrame:
    """The served lean split as a muscle row and a water row per subject."""
    long = summary.select("subject_id", "real_muscle_lbs", "water_lbs").unpivot(
        "subject_id", ["real_muscle_lbs", "water_lbs"], "component", "lbs")
    return long.select(
        "subject_id", F.lit("lean_change").alias("bar"),
        F.when(F.col("component") == "real_muscle_lbs", F.lit("muscle")).otherwise(F.lit("water"))
        .alias("component"), "lbs")


def fat_comparison_long(reconciliation: DataFrame) -> DataFrame:
    """Implied and observed fat change as two rows per subject; NULLs keep their row."""
    long = reconciliation.select(
        "subject_id", F.col("implied_fat_change_lbs").alias("implied"),
        F.col("observed_fat_delta_lbs").alias("observed")
    ).unpivot("subject_id", ["implied", "observed"], "basis", "lbs")
    return long.select("subject_id", "basis", "lbs")
