"""Figures across subjects on small made-up cohorts, worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from bodyledger.operators import cohort
from bodyledger.plans.storage import read_table
from bodyledger import jobs

DAY = dt.date(2026, 1, 1)


def endpoints(spark, spans: dict[int, int]):
    """Whole-body scans on the first day and so many days later."""
    return spark.createDataFrame([(i, "total", DAY, DAY + dt.timedelta(n)) for i, n in spans.items()],
                                 "subject_id bigint, region string, t0 date, t1 date")


def test_associations(spark):
    # Subject 5 has one scan date, 6 lacks its protein.
    ends = endpoints(spark, {1: 30, 2: 30, 3: 30, 4: 30, 5: 0, 6: 30})
    reconciled = spark.createDataFrame(
        [(1, 1.0, 3.0, 1.0, 5.0), (2, 2.0, 5.0, 1.0, 6.0), (3, 3.0, 7.0, 1.0, 7.0), (4, None, 9.0, 1.0, 8.0), (5, 9.0, 0.0, 9.0, 0.0),
         (6, 4.0, 9.0, None, 1.0)],
        "subject_id bigint, implied_fat_change_lbs double, observed_fat_delta_lbs double, mean_protein_g_per_kg double, "
        "lean_change_unexplained_by_energy_lbs double")
    growth = spark.createDataFrame([(i, "arms", float(i), 2.5) for i in (1, 2, 3)] + [(1, "legs", 1.0, 1.0), (2, "legs", 2.0, 4.0)],
                                   "subject_id bigint, region string, window_volume_lbs double, lean_pct_change double")
    change = spark.createDataFrame([(i, region, i == 1, i > 1) for i in range(1, 7) for region in ("total", "arms", "legs")],
                                   "subject_id bigint, region string, lean_is_resolvable boolean, fat_is_resolvable boolean")
    found = {r.association: tuple(r)[1:] for r in cohort.cohort_associations(reconciled, growth, change, ends).collect()}
    assert found == {
        "energy_fat": (4, 3, 1.0, pytest.approx(2.0), pytest.approx(1.0)),
        "protein_lean": (4, 1, None, None, None),  # all have the same protein
        "volume_lean_arms": (3, 1, None, 0.0, 2.5),  # all have grown alike
        "volume_lean_legs": (2, 1, None, None, None),
        "volume_lean_trunk": (0, 0, None, None, None)}


def test_report_hides_small_groups(spark, small_root, scratch):
    people = [(i, "male", 20, 39) for i in range(5)] + [(i, "female", 20, 39) for i in range(5, 9)] + [(9, "male", 20, 39)]
    cuts = spark.createDataFrame(people, "subject_id bigint, sex string, age_min int, age_max int")
    change = spark.createDataFrame(
        [(i, "total", float(i), 3.0, i > 1, -1.0, 1.0, False) for i in range(10)],
        "subject_id bigint, region string, lean_delta double, lean_delta_band95 double, lean_is_resolvable boolean, "
        "fat_delta double, fat_delta_band95 double, fat_is_resolvable boolean")
    ends = endpoints(spark, {i: 0 if i == 9 else 30 for i in range(10)})
    # Five errors of 3 lb: sqrt(5 * 9) / 5.
    assert [tuple(r) for r in cohort.cohort_report(change, ends, cuts).collect()] == [
        ("male", 20, 39, "total", 5, 3, 0, 2.0, 1.34, -1.0, 0.45)]
    with pytest.raises(ValueError):
        cohort.cohort_report(change, ends, cuts, 1)
    for fewest in (5, 2):
        report = jobs.cohort_public_report(spark, small_root, scratch, fewest)
        public = read_table(spark, scratch, "cohort_report")
        assert sorted(map(tuple, public.collect())) == sorted(map(tuple, report.collect()))
        assert public.where(f"n_subjects < {fewest}").count() == 0


def test_protein_windows_keep_their_length(spark):
    ends = endpoints(spark, {1: 8, 2: 8, 3: 8, 4: 5, 5: 8})
    change = spark.createDataFrame([(1, "total", 1.0), (2, "total", 2.0), (3, "total", 3.0), (4, "total", 9.0), (5, "total", None)],
                                   "subject_id bigint, region string, lean_pct_change double")
    eaten = {(1, 0): 1.0, (1, 7): 3.0, (2, 1): 2.0, (2, 2): None, (3, 2): 2.0, (3, 3): 4.0, (3, 20): 90.0, (4, 1): 50.0, (5, 1): 50.0, (1, -1): 70.0}
    protein = spark.createDataFrame([(i, DAY + dt.timedelta(d), x) for (i, d), x in eaten.items()],
                                    "subject_id bigint, day date, protein_g_per_kg double")
    found = {r.first_day: tuple(r)[1:] for r in cohort.protein_lean_windows(protein, change, ends).collect()}
    # Eight days apart, so windows begin on days 0, 1 and 2. Intakes by window: 1, 2, 3; 3, 2, 3; 3, 2 for subjects 1 and 3 only on day 2.
    assert found == {
        0: (3, 2.0, pytest.approx(1 / 3), 1.0, 1.0),
        1: (3, pytest.approx(8 / 3), pytest.approx(1 / 3), 0.0, 0.0),
        2: (2, 3.0, 0.0, None, None)}
