"""The scheduled end-to-end run: ingest, build, check, analyse, publish, in order.

Analyses and publication run only when every data check passes; a failing
check blocks them and the run reports which checks failed.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bodyledger.operators.quality import quality_gate
from bodyledger.plans.bronze import StoredBronze, ingest_sources
from bodyledger.plans.models import Warehouse
from bodyledger.plans.storage import SnapshotWriter, latest_snapshot
from bodyledger.plans.warehouse import publish_tables, warehouse_build
from bodyledger.settings import DEFAULT, Settings
from bodyledger.sources.tables import RawTables

ANALYSES = ["scan_change", "energy_reconciliation", "lean_decomposition",
            "lean_decomposition_summary", "regional_growth", "regional_spearman",
            "protein_adherence", "load_recovery_corr", "recovery_summary", "volume_efficiency",
            "protein_source_gap", "window_coverage", "subject_overview"]


def weekly_run(spark: SparkSession, raw_root: str, work_root: str, s: Settings = DEFAULT,
               include_survey: bool = True) -> DataFrame:
    """Run every step in order; one row per step with its status, rows and seconds."""
    raw = RawTables(spark, raw_root)
    bronze_root, wh_root = f"{work_root}/bronze", f"{work_root}/warehouse"
    analysis_root, public_root = f"{work_root}/analysis", f"{work_root}/public"
    log: list[tuple[str, str, int, float]] = []

    def step(name: str, fn):
        t0 = time.perf_counter()
        n = fn()
        log.append((name, "done", int(n), round(time.perf_counter() - t0, 3)))

    step("ingest", lambda: ingest_sources(spark, raw, bronze_root, include_survey, s)
         .agg(F.sum("n_rows")).first()[0] or 0)
    step("warehouse_build", lambda: warehouse_build(spark, StoredBronze(spark, bronze_root, raw),
                                                    wh_root, s).agg(F.sum("n_rows")).first()[0])
    snap = latest_snapshot(spark, wh_root)
    stored = StoredBronze(spark, bronze_root, raw)
    wh = Warehouse(stored, s)
    for name in ["scan_table", "daily_energy", "daily_protein", "daily_recovery",
                 "daily_training_volume", "calendar_days", "daily_fact", "scan_change",
                 "energy_reconciliation", "region_dim", "exercise_dim", "bodyfat_percentile_dim"]:
        wh.__dict__[name] = spark.read.parquet(f"{snap}/{name}")
    t0 = time.perf_counter()
    # The gate report is stored beside the warehouse for inspection; it has exactly
    # one row per check, so reading it back into the driver is small by construction.
    gate_writer = SnapshotWriter(spark, f"{work_root}/quality")
    gate = gate_writer.write("quality_gate", quality_gate(wh.checked_tables(), stored.sets)).collect()
    gate_writer.commit()
    failed = sum(1 for row in gate if not row["passed"])
    log.append(("quality_gate", "passed" if failed == 0 else f"failed {failed} checks",
                len(gate), round(time.perf_counter() - t0, 3)))
    if failed == 0:
        writer = SnapshotWriter(spark, analysis_root)

        def analyses():
            stored = writer.write_many({name: getattr(wh, name) for name in ANALYSES})
            writer.commit()
            return sum(df.count() for df in stored.values())

        step("analyses", analyses)
        step("publish", lambda: publish_tables(spark, wh_root, public_root)
             .agg(F.sum("n_rows")).first()[0])
    else:
        log.append(("analyses", "blocked by failed checks", 0, 0.0))
        log.append(("publish", "blocked by failed checks", 0, 0.0))
    return spark.createDataFrame(
        [(i, *row) for i, row in enumerate(log)],
        "step_no int, step string, status string, n_rows bigint, seconds double")
