"""Sleep nights, the weekly review and the stored contract check, on made-up rows."""

from __future__ import annotations

import datetime as dt

from tables import record, write_tables

from bodyledger import jobs
from bodyledger.operators.review import weekly_checkin
from bodyledger.plans.storage import SnapshotWriter
from bodyledger.schemas import DAILY_FACT

CORE = "HKCategoryValueSleepAnalysisAsleepCore"


def test_overlapping_sleep_counts_once_and_midnight_splits_no_night(spark, scratch):
    def segment(start: str, end: str, source: str = "Watch", value: str = CORE) -> dict:
        return record(1, "Sleep", f"{start} -0700", value, f"{end} -0700", source=source)

    inner = segment("2026-01-06 00:00:00", "2026-01-06 00:30:00", "Ring")
    root = write_tables(spark, f"{scratch}/tables", health_records=[
        segment("2026-01-05 23:00:00", "2026-01-06 01:00:00"), inner, inner,
        segment("2026-01-06 00:50:00", "2026-01-06 01:10:30", "Ring"),
        segment("2026-01-06 02:00:00", "2026-01-06 03:00:00"),
        segment("2026-01-05 22:00:00", "2026-01-06 07:00:00", value="HKCategoryValueSleepAnalysisInBed"),
        segment("2026-01-06 12:00:00", "2026-01-06 12:20:00"),
        segment("2026-01-06 13:00:00", "2026-01-06 13:00:00")])
    nights = jobs.sleep_nights(spark, root).orderBy("night").collect()
    assert [(n["night"], n["asleep_minutes"], n["summed_minutes"], n["n_sources"]) for n in nights] == [
        (dt.date(2026, 1, 5), 190.5, 260.5, 2), (dt.date(2026, 1, 6), 20.0, 20.0, 1)]


def test_weekly_checkin_compares_adjacent_weeks_only(spark):
    def day(date: str, **values) -> tuple:
        values |= {"subject_id": 1, "day": dt.date.fromisoformat(date)}
        return tuple(values.get(f) for f in DAILY_FACT.fieldNames())

    fact = spark.createDataFrame([
        day("2026-01-05", net_balance_kcal=-1750.0, intake_kcal=2000.0, total_volume_lbs=100.0, resting_hr_bpm=50.0, hrv_sdnn_ms=60.0),
        day("2026-01-11", net_balance_kcal=-1750.0),
        day("2026-01-12", total_volume_lbs=200.0, resting_hr_bpm=55.0, hrv_sdnn_ms=50.0, sleep_hours=7.0),
        day("2026-01-26", total_volume_lbs=300.0, resting_hr_bpm=60.0)], DAILY_FACT)
    weights = spark.createDataFrame(
        [(1, dt.date(2026, 1, 6), 180.0), (1, dt.date(2026, 1, 7), 0.0), (1, dt.date(2026, 1, 18), 178.5)],
        "subject_id long, log_date date, weight_lbs double")
    rows = weekly_checkin(fact, weights).orderBy("week_start").collect()
    assert [(str(r["week_start"]), r["intake_days"], r["expected_change_lbs"], r["weight_change_lbs"], r["volume_lbs"], r["strain_signs"]) for r in rows] == [
        ("2026-01-05", 1, -1.0, None, 100.0, None), ("2026-01-12", 0, None, -1.5, 200.0, 2), ("2026-01-26", 0, None, None, 300.0, 0)]


def test_contract_check_reads_the_stored_columns(spark, scratch):
    writer = SnapshotWriter(spark, scratch)
    fact = spark.createDataFrame([], DAILY_FACT)
    writer.write("daily_fact", fact.drop("day").withColumn("protein_g", fact["protein_g"].cast("float")).withColumn("extra", fact["subject_id"]))
    writer.commit()
    assert {tuple(r) for r in jobs.check_contract(spark, "unused", scratch).collect()} == {
        ("day", "date", None), ("protein_g", "double", "float"), ("extra", None, "bigint")}
