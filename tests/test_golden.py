"""One subject whose inputs reproduce the published figures of the analyses.

Scans on 2026-04-02 and 2026-05-02; total lean 119.5 to 127.9 lb and fat 35.0
to 25.2 lb; 30 logged days with a burn of 3,000 kcal, intake 1,700 on 29 of
them and 1,510 on one; in-window volume of 46,500 lb for arms, 30,000 for
trunk and 20,000 for legs. All inputs are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from bodyledger import jobs
from tables import record, report_page, write_tables

S = 7
LABEL = "Doe, Jan"


def _fixture_rows():
    days = [dt.date(2026, 4, 2) + dt.timedelta(days=i) for i in range(30)]
    records, food = [], []
    for i, d in enumerate(days):
        stamp = f"{d.isoformat()} 08:00:00 -0500"
        records.append(record(S, "ActiveEnergyBurned", stamp, "1000"))
        records.append(record(S, "BasalEnergyBurned", stamp, "2000"))
        food.append({"subject_id": S, "entry_date": f"{d.month}/{d.day}/{d.year}",
                     "calories": "1510" if i == 0 else "1700", "protein_g": "150", "deleted": "0"})
    weighins = [{"subject_id": S, "entry_date": "4/1/2026", "weight": "176.37", "deleted": "false"}]
    sets = []
    for exercise, weight, n in [("Curl (Dumbbell)", "50", 93), ("Bench Press (Barbell)", "100", 30),
                                ("Back Squat (Barbell)", "200", 10)]:
        for k in range(n):
            sets.append({"subject_id": S, "performed_at": "2026-04-10 18:00:00",
                         "exercise_name": exercise, "set_order": str(k + 1), "weight": weight,
                         "reps": "10"})
    regions0 = {"Arms": (20.0, 18.0, 4.0, 13.5, 0.5), "Legs": (20.0, 58.0, 12.0, 44.4, 1.6),
                "Trunk": (22.0, 74.0, 17.0, 54.0, 3.0), "Total": (21.0, 160.0, 35.0, 119.5, 5.5)}
    regions1 = {"Arms": (15.0, 19.0, 3.0, 15.4, 0.6), "Legs": (15.0, 57.5, 9.0, 46.8, 1.7),
                "Trunk": (16.0, 73.2, 12.0, 58.2, 3.0), "Total": (16.0, 158.6, 25.2, 127.9, 5.5)}
    pages = [report_page("r0", S, LABEL, "4/2/2026", regions0),
             report_page("r1", S, LABEL, "5/2/2026", regions1)]
    subjects = [{"subject_id": S, "sex": "Male", "age_years": 21, "height_in": 70.0,
                 "report_label": LABEL, "enrolled_at": dt.datetime(2026, 1, 1)}]
    exercises = [{"exercise_name": "Curl (Dumbbell)", "region": "arms", "muscle_group": "biceps"},
                 {"exercise_name": "Bench Press (Barbell)", "region": "trunk", "muscle_group": "chest"},
                 {"exercise_name": "Back Squat (Barbell)", "region": "legs", "muscle_group": "quads"}]
    chart = [{"sex": "male", "age_min": 20, "age_max": 29, "pct20_bf": 16, "pct40_bf": 20,
              "pct60_bf": 24, "pct80_bf": 27, "source": "test chart"}]
    return dict(health_records=records, food_log=food, weigh_ins=weighins, lift_sets=sets,
                scan_pages=pages, subjects=subjects, exercise_map=exercises, bodyfat_chart=chart)


@pytest.fixture(scope="module")
def golden_root(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("golden"))
    return write_tables(spark, root, **_fixture_rows())


def one(df):
    rows = df.collect()
    assert len(rows) == 1, rows
    return rows[0]


def test_scan_change_total(spark, golden_root):
    rows = {r["region"]: r for r in jobs.scan_change(spark, golden_root).collect()}
    total = rows["total"]
    assert total["lean_delta"] == 8.4
    assert total["lean_delta_band95"] == 3.43
    assert total["lean_is_resolvable"] is True
    assert total["fat_delta"] == -9.8
    assert total["lean_pct_change"] == 7.03
    assert rows["arms"]["lean_pct_change"] == 14.07
    assert rows["trunk"]["lean_pct_change"] == 7.78
    assert rows["legs"]["lean_pct_change"] == 5.41


def test_energy_reconciliation(spark, golden_root):
    r = one(jobs.energy_reconciliation(spark, golden_root))
    assert r["days_with_intake"] == 30
    assert r["cumulative_net_kcal"] == -39190.0
    assert r["implied_fat_change_lbs"] == -11.2
    assert r["fat_reconciliation_gap_lbs"] == 1.4
    assert r["lean_change_unexplained_by_energy_lbs"] == 8.4


def test_lean_decomposition(spark, golden_root):
    r = one(jobs.lean_decomposition(spark, golden_root))
    assert r["max_plausible_newbie_muscle_lbs"] == 4.29
    assert r["attributed_water_lbs"] == 4.11
    assert r["water_as_gallons"] == 0.56
    assert r["whole_delta_as_gallons"] == 1.14
    assert r["share_explained_by_water_pct"] == 49.0
    summary = one(jobs.lean_decomposition_summary(spark, golden_root))
    assert summary["real_muscle_lbs"] == 4.29
    assert summary["water_lbs"] == 4.11
    assert summary["water_pct"] == 49.0


def test_regional_figures(spark, golden_root):
    eff = {r["region"]: r for r in jobs.volume_efficiency(spark, golden_root).collect()}
    assert eff["arms"]["window_volume_lbs"] == 46500.0
    assert eff["arms"]["lean_lb_per_1000lb_volume"] == 0.041
    assert eff["trunk"]["lean_lb_per_1000lb_volume"] == 0.14
    assert eff["legs"]["lean_lb_per_1000lb_volume"] == 0.12
    rho = one(jobs.regional_spearman(spark, golden_root))
    assert rho["rho_pct"] == 1.0
    assert rho["rho_abs"] == -0.5


def test_percentile_cuts_for_a_21_year_old_man(spark, golden_root):
    r = one(jobs.percentile_cuts(spark, golden_root))
    assert (r["pct20_bf"], r["pct40_bf"], r["pct60_bf"], r["pct80_bf"]) == (16, 20, 24, 27)


def test_window_is_31_dates_and_30_days(spark, golden_root):
    w = one(jobs.analysis_windows(spark, golden_root))
    assert w["window_days"] == 30
    assert jobs.in_window_days(spark, golden_root).count() == 30


def test_weekly_run_on_clean_inputs_runs_every_step(spark, golden_root, tmp_path):
    steps = {r["step"]: r["status"] for r in
             jobs.weekly_run(spark, golden_root, str(tmp_path / "weekly")).collect()}
    assert steps == {"ingest": "done", "warehouse_build": "done", "quality_gate": "passed",
                     "analyses": "done", "publish": "done"}
