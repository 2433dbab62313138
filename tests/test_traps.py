"""Small made-up inputs for each behaviour that is easy to get wrong."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bodyledger.functions.measures import guarded_pearson
from bodyledger.functions.parsing import parse_mdy_date, parse_number, parse_offset_time
from bodyledger.operators import analysis, daily, joins, staging
from bodyledger.schemas import RAW
from bodyledger.sources import health, logs


def raw(spark, name, rows):
    schema = RAW[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def test_food_only_day_counts_all_intake_as_surplus(spark):
    device = spark.createDataFrame([], "subject_id bigint, day date, active_kcal double, "
                                   "basal_kcal double, n_burn bigint")
    food = spark.createDataFrame([(1, dt.date(2026, 1, 1), 2000.0)],
                                 "subject_id bigint, log_date date, food_calories double")
    r = daily.daily_energy(device, food).first()
    assert r["tdee_kcal"] == 0.0 and r["net_balance_kcal"] == 2000.0


@pytest.mark.parametrize("deleted,kept", [
    (None, True), ("0", True), (" 0 ", True), ("false", True), ("FALSE", True),
    ("", False), ("1", False), ("true", False), ("maybe", False)])
def test_food_deleted_flag(spark, deleted, kept):
    rows = [{"subject_id": 1, "entry_date": "4/2/2026", "calories": "100", "protein_g": "10",
             "deleted": deleted}]
    assert (logs.food_entries(raw(spark, "food_log", rows)).count() == 1) is kept


@pytest.mark.parametrize("deleted,kept", [
    (None, True), ("", True), ("false", True), ("1", True), ("true", False), ("TRUE", False)])
def test_weight_deleted_flag(spark, deleted, kept):
    rows = [{"subject_id": 1, "entry_date": "4/2/2026", "weight": "180", "deleted": deleted}]
    assert (logs.weight_readings(raw(spark, "weigh_ins", rows)).count() == 1) is kept


def test_asof_weight_takes_latest_earlier_reading_and_the_days_highest(spark):
    food = spark.createDataFrame(
        [(1, dt.date(2026, 1, d)) for d in (1, 3, 5, 9)], "subject_id bigint, log_date date")
    weights = spark.createDataFrame(
        [(1, dt.date(2026, 1, 3), 180.0), (1, dt.date(2026, 1, 3), 182.0),
         (1, dt.date(2026, 1, 6), 179.0), (2, dt.date(2025, 12, 1), 150.0)],
        "subject_id bigint, log_date date, weight_lbs double")
    got = {r["log_date"].day: r["weight_lbs"] for r in joins.asof_weight(food, weights).collect()}
    assert got == {1: None, 3: 182.0, 5: 182.0, 9: 179.0}


def test_sleep_minutes_count_minute_boundaries(spark):
    rows = [{"subject_id": 1, "export_id": 1, "exported_at": dt.datetime(2026, 1, 9),
             "type": "HKCategoryTypeIdentifierSleepAnalysis", "source_name": "w",
             "start_date": "2026-01-03 00:00:50 -0700", "end_date": "2026-01-03 00:01:10 -0700",
             "value": "HKCategoryValueSleepAnalysisAsleepCore"},
            {"subject_id": 1, "export_id": 1, "exported_at": dt.datetime(2026, 1, 9),
             "type": "HKCategoryTypeIdentifierSleepAnalysis", "source_name": "w",
             "start_date": "2026-01-03 23:50:50 -0700", "end_date": "2026-01-04 01:20:10 -0700",
             "value": "HKCategoryValueSleepAnalysisInBed"}]
    seg = staging.sleep_segments(health.type_records(raw(spark, "health_records", rows)))
    got = sorted((r["minutes"], r["is_asleep"], r["sleep_date"]) for r in seg.collect())
    assert got == [(1, 1, dt.date(2026, 1, 3)), (90, 0, dt.date(2026, 1, 3))]
    recovery = daily.daily_recovery(daily.daily_device(
        health.type_records(raw(spark, "health_records", rows[1:])))).first()
    assert recovery["asleep_minutes"] is None and recovery["sleep_hours"] is None


def test_local_date_is_the_date_as_written(spark):
    df = spark.createDataFrame([("2024-01-03 23:30:00 -0700",)], "s string")
    ts = parse_offset_time("s")
    r = df.select(ts.alias("t"), F.when(ts.isNotNull(), F.to_date(F.substring("s", 1, 10)))
                  .alias("d")).first()
    assert r["d"] == dt.date(2024, 1, 3)


@pytest.mark.parametrize("text,expected", [
    ("12.5", 12.5), ("-3", -3.0), ("1e3", 1000.0), ("1,234", None), ("NaN", None), ("", None),
    ("12.5kcal", None), ("n/a", None)])
def test_plain_numbers(spark, text, expected):
    assert spark.createDataFrame([(text,)], "s string").select(parse_number("s")).first()[0] == expected


@pytest.mark.parametrize("text,expected", [
    ("4/2/2026", dt.date(2026, 4, 2)), ("04/02/2026", dt.date(2026, 4, 2)),
    (" 4/2/2026 ", dt.date(2026, 4, 2)), ("2/30/2026", None), ("2026-01-03", None), ("N/A", None)])
def test_month_day_year(spark, text, expected):
    assert spark.createDataFrame([(text,)], "s string").select(parse_mdy_date("s")).first()[0] == expected


def test_correlation_needs_three_pairs_and_varying_sides(spark):
    def corr(rows):
        df = spark.createDataFrame(rows, "x double, y double")
        return df.agg(guarded_pearson(F.col("x"), F.col("y"))).first()[0]
    assert corr([(1.0, 2.0), (2.0, 4.0)]) is None
    assert corr([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)]) is None
    assert corr([(1.0, 1.0), (2.0, None), (3.0, 3.0)]) is None
    assert corr([(1.0, 2.0), (2.0, 4.0), (3.0, 6.5)]) == pytest.approx(0.9986, abs=1e-3)


def test_blank_set_order_is_a_working_set(spark):
    rows = [{"subject_id": 1, "performed_at": "2026-01-03 18:05:00", "exercise_name": "X",
             "set_order": o, "weight": "10", "reps": "5"} for o in ("", None, "W", "w", "D")]
    vol = staging.set_volume(logs.workout_sets(raw(spark, "lift_sets", rows)))
    assert sorted(r["is_warmup"] for r in vol.collect()) == [False, False, False, True, True]


def _scans(spark, rows):
    return spark.createDataFrame(rows, "subject_id bigint, scan_date date, region string, "
                                 "fat_pct double, total_mass_lbs double, fat_mass_lbs double, "
                                 "lean_mass_lbs double, bmc_lbs double")


def test_single_scan_pairs_with_itself_and_middle_scans_are_ignored(spark):
    d1, d2, d3 = dt.date(2026, 1, 1), dt.date(2026, 2, 1), dt.date(2026, 3, 1)
    scans = _scans(spark, [
        (1, d1, "total", 20.0, 150.0, 30.0, 114.0, 6.0),
        (2, d1, "total", 20.0, 150.0, 30.0, 110.0, 6.0),
        (2, d2, "total", 20.0, 150.0, 30.0, 200.0, 6.0),
        (2, d3, "total", 20.0, 150.0, 30.0, 112.0, 6.0),
        (2, d1, "arms", 20.0, 15.0, 3.0, 11.0, 1.0)])
    change = {(r["subject_id"], r["region"]): r for r in
              analysis.scan_change(analysis.scan_change_full(analysis.scan_endpoints(scans))).collect()}
    assert change[(1, "total")]["lean_delta"] == 0.0
    assert change[(1, "total")]["lean_is_resolvable"] is False
    assert change[(2, "total")]["lean_delta"] == 2.0
    assert (2, "arms") not in change


def test_no_intake_days_still_gives_a_reconciliation_row(spark):
    fact = spark.createDataFrame(
        [(1, True, None, None, None, None)],
        "subject_id bigint, is_analysis_window boolean, intake_kcal double, "
        "net_balance_kcal double, protein_g double, protein_g_per_kg double")
    change = spark.createDataFrame([(1, "total", 1.0, -1.0)],
                                   "subject_id bigint, region string, lean_delta double, fat_delta double")
    r = analysis.energy_reconciliation(fact, change).first()
    assert r["days_with_intake"] == 0 and r["cumulative_net_kcal"] is None
    assert r["fat_reconciliation_gap_lbs"] is None


def test_zero_lean_change_gives_no_water_share(spark):
    change = spark.createDataFrame([(1, "total", 0.0, 2.5)],
                                   "subject_id bigint, region string, lean_delta double, "
                                   "lean_delta_band95 double")
    windows = spark.createDataFrame([(1, 30)], "subject_id bigint, window_days int")
    r = analysis.lean_decomposition(change, windows).first()
    assert r["share_explained_by_water_pct"] is None and r["attributed_water_lbs"] == 0.0


def test_zero_weight_gives_no_protein_per_kg(spark):
    food = spark.createDataFrame([(1, dt.date(2026, 1, 2), 120.0, 3)],
                                 "subject_id bigint, log_date date, protein_g double, n_entries bigint")
    weights = spark.createDataFrame([(1, dt.date(2026, 1, 1), 0.0)],
                                    "subject_id bigint, log_date date, weight_lbs double")
    device = spark.createDataFrame([], "subject_id bigint, day date, ah_protein_g double")
    r = daily.daily_protein(food, weights, device).first()
    assert r["weight_lbs"] == 0.0 and r["protein_g_per_kg"] is None


def test_unmapped_sets_count_in_totals_but_no_region(spark):
    sets = spark.createDataFrame(
        [(1, dt.date(2026, 1, 1), "Curl", 100.0, 10.0, False),
         (1, dt.date(2026, 1, 1), "Mystery", 50.0, 5.0, False),
         (1, dt.date(2026, 1, 1), "Curl", 10.0, 5.0, True)],
        "subject_id bigint, workout_date date, exercise_name string, volume_lbs double, "
        "reps double, is_warmup boolean")
    lookup = spark.createDataFrame([("Curl", "arms", "biceps")],
                                   "exercise_name string, region string, muscle_group string")
    pivot = daily.volume_pivot(joins.mapped_sets(sets, lookup)).first()
    assert pivot["arms_volume_lbs"] == 100.0 and pivot["legs_volume_lbs"] is None
    assert pivot["total_volume_lbs"] == 150.0 and pivot["total_working_sets"] == 2
