"""Full warehouse refresh from bronze, and publication of the public copy.

The build writes each layer and reads it back before building the next, so a
gold table never recomputes its inputs from raw records and a lost executor
only repeats the layer being written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bodyledger.operators.quality import enforce_contract
from bodyledger.plans.models import Warehouse
from bodyledger.plans.storage import SnapshotWriter, latest_snapshot
from bodyledger.session import run_dir
from bodyledger.settings import DEFAULT, Settings

# Build layers: every table of a layer depends only on earlier layers, so a
# layer's tables are written concurrently and read back before the next layer.
LAYERS = [
    ["scan_table", "daily_device", "daily_training_volume", "volume_pivot", "region_dim",
     "exercise_dim", "bodyfat_percentile_dim"],
    ["daily_energy", "daily_protein", "daily_recovery", "analysis_windows"],
    ["calendar_days", "daily_fact", "scan_change_full", "window_volume"],
    ["scan_change"],
    ["energy_reconciliation"],
]
# The twelve tables a build reports, in layer order.
REPORTED = ["scan_table", "daily_energy", "daily_protein", "daily_recovery",
            "daily_training_volume", "calendar_days", "daily_fact", "scan_change",
            "energy_reconciliation", "region_dim", "exercise_dim", "bodyfat_percentile_dim"]
# Tables copied to the public copy; nothing else is published and no column is masked.
PUBLISHED = ["scan_change", "energy_reconciliation", "scan_table", "daily_training_volume",
             "daily_fact", "bodyfat_percentile_dim"]


def warehouse_build(spark: SparkSession, bronze, dest: str, s: Settings = DEFAULT,
                    register_views: bool = True) -> DataFrame:
    """Build silver, gold and mart tables into a new warehouse snapshot.

    ``bronze`` supplies the typed inputs (a ``Bronze`` or ``StoredBronze``).
    Layer by layer, tables are written and read back, and the read-back table
    replaces the lazy plan for every later model. The twelve reported tables go
    to the warehouse snapshot; intermediate models go to a separate work folder
    of this run under the shared checkpoint folder, so the warehouse holds only
    its tables. The daily fact table is written only if it meets its column
    contract. Returns one row per reported table with its row count, read from
    storage.
    """
    wh = Warehouse(bronze, s)
    writer = SnapshotWriter(spark, dest)
    work = SnapshotWriter(spark, run_dir(spark, "build-work"))
    for layer in LAYERS:
        plans = {name: getattr(wh, name) for name in layer}
        if "daily_fact" in plans:
            plans["daily_fact"] = enforce_contract(plans["daily_fact"])
        reported = {n: df for n, df in plans.items() if n in REPORTED}
        intermediate = {n: df for n, df in plans.items() if n not in REPORTED}
        wh.__dict__.update(writer.write_many(reported))
        wh.__dict__.update(work.write_many(intermediate))
    writer.commit()
    tables = {name: writer.read(name) for name in REPORTED}
    if register_views:
        for name, df in tables.items():
            df.createOrReplaceTempView(name)
    counts = None
    for name in REPORTED:
        c = tables[name].agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows")
        counts = c if counts is None else counts.unionByName(c)
    return counts


def warehouse_tables(spark: SparkSession, warehouse_root: str) -> dict[str, DataFrame]:
    """The reported tables of the newest warehouse snapshot."""
    snap = latest_snapshot(spark, warehouse_root)
    return {name: spark.read.parquet(f"{snap}/{name}") for name in REPORTED}


def publish_tables(spark: SparkSession, warehouse_root: str, dest: str) -> DataFrame:
    """Replace the public copy with the allow-listed tables of the newest warehouse.

    The public copy is a new snapshot holding exactly the allow-listed tables,
    so a table published before but no longer listed is not part of it.
    """
    src = latest_snapshot(spark, warehouse_root)
    writer = SnapshotWriter(spark, dest)
    published = writer.write_many({name: spark.read.parquet(f"{src}/{name}")
                                   for name in PUBLISHED})
    writer.commit()
    counts = None
    for name, df in published.items():
        c = df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"),
                                                              "n_rows")
        counts = c if counts is None else counts.unionByName(c)
    return counts
