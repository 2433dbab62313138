"""Bronze landing, scans, the warehouse build and publication, as file round trips."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from bodyledger import jobs
from bodyledger.operators.quality import ContractViolation, enforce_contract
from bodyledger.plans import bronze, warehouse
from bodyledger.plans.models import Warehouse
from bodyledger.plans.storage import latest_snapshot


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_bronze_write_replaces_and_round_trips(spark, small_root, scratch):
    dest = f"{scratch}/bronze"
    first = rows(jobs.bronze_write(spark, small_root, dest))
    snap1 = latest_snapshot(spark, dest)
    second = rows(jobs.bronze_write(spark, small_root, dest))
    assert first == second
    assert latest_snapshot(spark, dest) != snap1
    wh = Warehouse.from_raw(spark, small_root)
    stored = spark.read.parquet(f"{latest_snapshot(spark, dest)}/health_records")
    assert stored.count() == wh.bronze.health_records.count()
    counts = {(r[0], r[1]): r[2] for r in first}
    assert counts[("food_days", None)] == wh.bronze.food_days.count()


def test_bronze_scan_reads_one_metric_partition(spark, small_root, scratch):
    dest = f"{scratch}/bronze"
    jobs.bronze_write(spark, small_root, dest)
    scanned = bronze.bronze_scan(spark, dest, "resting_heart_rate")
    plan = scanned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(metric" in plan and "resting_heart_rate" in plan
    expected = Warehouse.from_raw(spark, small_root).bronze.health_records.filter(
        F.col("metric") == "resting_heart_rate")
    assert rows(scanned) == rows(expected)


def test_warehouse_build_from_bronze_equals_direct_models(spark, small_root, scratch):
    counts = {r["table_name"]: r["n_rows"] for r in
              jobs.warehouse_build(spark, small_root, dest=f"{scratch}/wh").collect()}
    wh = Warehouse.from_raw(spark, small_root)
    for name in warehouse.REPORTED:
        assert counts[name] == getattr(wh, name).count(), name
    built = warehouse.warehouse_tables(spark, f"{scratch}/wh")["daily_fact"]
    assert rows(built) == rows(wh.daily_fact)
    assert spark.table("daily_fact").count() == counts["daily_fact"]


def test_contract_violation_blocks_the_fact_table(spark, small_root):
    fact = Warehouse.from_raw(spark, small_root).daily_fact
    with pytest.raises(ContractViolation):
        enforce_contract(fact.withColumn("total_working_sets", F.col("total_working_sets").cast("int")))
    with pytest.raises(ContractViolation):
        enforce_contract(fact.drop("sleep_hours"))


def test_publish_keeps_only_the_allow_list(spark, small_root, scratch):
    wh_root, public = f"{scratch}/wh", f"{scratch}/public"
    jobs.warehouse_build(spark, small_root, dest=wh_root)
    spark.range(3).write.parquet(f"{public}/older-run/stale_table")
    counts = {r["table_name"]: r["n_rows"] for r in
              jobs.publish_tables(spark, small_root, warehouse_root=wh_root, dest=public).collect()}
    assert sorted(counts) == sorted(warehouse.PUBLISHED)
    snap = latest_snapshot(spark, public)
    assert "older-run" not in snap
    for name, n in counts.items():
        assert spark.read.parquet(f"{snap}/{name}").count() == n


def test_ingest_counts_every_source(spark, small_root, scratch):
    with_survey = {r["table_name"]: r["n_rows"] for r in
                   jobs.ingest_sources(spark, small_root, f"{scratch}/a").collect()}
    without = {r["table_name"] for r in
               jobs.ingest_sources(spark, small_root, f"{scratch}/b", include_survey=False).collect()}
    assert with_survey["guideline_targets"] == 5
    assert "population_bodycomp" in with_survey and "population_bodycomp" not in without
    wh = Warehouse.from_raw(spark, small_root)
    assert with_survey["scan_rows"] == wh.bronze.scan_rows.count()


def test_gate_over_a_built_warehouse_equals_the_gate_over_models(spark, small_root, scratch):
    wh_root = f"{scratch}/wh"
    jobs.warehouse_build(spark, small_root, dest=wh_root)
    stored = rows(jobs.quality_gate(spark, small_root, warehouse_root=wh_root))
    direct = rows(jobs.quality_gate(spark, small_root))
    assert stored == direct and len(stored) == 38


def test_warehouse_snapshot_holds_only_its_tables(spark, small_root, scratch):
    import os

    wh_root = f"{scratch}/wh"
    jobs.warehouse_build(spark, small_root, dest=wh_root)
    snap = latest_snapshot(spark, wh_root).replace("file:", "")
    stored = sorted(n for n in os.listdir(snap) if n != "committed")
    assert stored == sorted(warehouse.REPORTED)
