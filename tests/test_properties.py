"""Properties every cohort result must have, checked on the sample tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from bodyledger.plans.models import Warehouse
from bodyledger.sources.tables import RawTables

PER_SUBJECT = ["daily_fact", "energy_reconciliation", "scan_change", "lean_decomposition",
               "regional_growth", "protein_adherence", "load_recovery_corr", "window_coverage"]


class OneSubject(RawTables):
    """The raw tables restricted to one subject."""

    def __init__(self, spark, root, subject_id):
        super().__init__(spark, root)
        self.subject_id = subject_id

    def read(self, name):
        df = super().read(name)
        return df.filter(F.col("subject_id") == self.subject_id) if "subject_id" in df.columns else df


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture(scope="module")
def subjects(spark, small_root):
    return [r[0] for r in RawTables(spark, small_root).subjects.select("subject_id").collect()]


@pytest.mark.parametrize("model", PER_SUBJECT)
def test_a_subjects_results_do_not_depend_on_other_subjects(spark, small_root, subjects, model):
    from bodyledger.plans.models import Bronze

    cohort = getattr(Warehouse.from_raw(spark, small_root), model)
    for sid in subjects:
        alone = getattr(Warehouse(Bronze(OneSubject(spark, small_root, sid))), model)
        assert rows(alone) == rows(cohort.filter(F.col("subject_id") == sid)), (model, sid)


@pytest.mark.parametrize("model", ["daily_fact", "energy_reconciliation", "regional_spearman"])
def test_results_do_not_depend_on_partitioning(spark, small_root, model):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = rows(getattr(Warehouse.from_raw(spark, small_root), model))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = rows(getattr(Warehouse.from_raw(spark, small_root), model))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_muscle_plus_water_is_the_lean_change(spark, small_root):
    from bodyledger.operators import analysis

    wh = Warehouse.from_raw(spark, small_root)
    d = F.col("lean_delta")
    cap = F.col("window_days") / F.lit(7.0)
    base = wh.scan_change.filter("region = 'total'").join(wh.analysis_windows, "subject_id")
    muscle, water = F.least(d, cap), F.greatest(d - F.least(d, cap), F.lit(0.0))
    assert base.filter(F.abs(muscle + water - d) > 1e-9).count() == 0
    split = analysis.lean_decomposition(wh.scan_change, wh.analysis_windows).collect()
    for r in split:
        total = r["attributed_real_muscle_lbs"] + r["attributed_water_lbs"]
        assert abs(total - r["lean_delta_lbs"]) <= 0.011
