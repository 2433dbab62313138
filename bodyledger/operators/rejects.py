"""Raw rows that the readers drop or can't use, each with the first reason that applies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bodyledger.functions.parsing import (
    coerce_value, parse_mdy_date, parse_naive_time, parse_number, parse_offset_time)
from bodyledger.plans.storage import SnapshotWriter
from bodyledger.sources import health, logs, scans
from bodyledger.sources.tables import RawTables

_COLUMNS = ["source_table", "subject_id", "reason", "raw_text"]


def _rejected(table: DataFrame, *rules: tuple[Column, str, str]) -> DataFrame:
    """Rows that a rule rejects, whole, with the reason and the offending cell; each rule is (test, reason, cell)."""
    first = F.coalesce(*(F.when(test, F.struct(F.lit(reason).alias("reason"), F.col(cell).alias("raw_text")))
                         for test, reason, cell in rules))
    return table.withColumn("rejected", first).where("rejected is not null")


def rejected_rows(raw: RawTables) -> dict[str, DataFrame]:
    """For each raw table, the rows that its reader leaves out or can't use.

    All their columns stay as they are; ``rejected`` holds the reason and the
    text that caused it. Of the wearable records only those of the newest
    exports and of known types are judged, as nothing reads the others.
    """
    bad_date = parse_mdy_date("entry_date").isNull()
    records = health.latest_export_records(raw.health_records).where(F.col("type").isin(list(health.METRICS)))
    asleep = F.col("type") == health.CATEGORY + "SleepAnalysis"
    number, _ = coerce_value(F.col("value"))
    dated = scans.scan_report_dates(raw.scan_pages, raw.subjects).select("report_id")
    fetched = raw.scan_results.where("composition is not null").select("result_id")
    always = F.lit(True)
    return {
        "food_log": _rejected(
            raw.food_log, (~logs.food_line_kept(), "deleted", "deleted"), (bad_date, "bad_date", "entry_date")),
        "weigh_ins": _rejected(
            raw.weigh_ins, (~logs.weigh_in_kept(), "deleted", "deleted"), (bad_date, "bad_date", "entry_date"),
            (parse_number("weight").isNull(), "bad_weight", "weight")),
        "calorie_summary": _rejected(
            raw.calorie_summary, (parse_mdy_date("summary_date").isNull(), "bad_date", "summary_date")),
        "lift_sets": _rejected(raw.lift_sets, (parse_naive_time("performed_at").isNull(), "bad_time", "performed_at")),
        "health_records": _rejected(
            records, (parse_offset_time("start_date").isNull(), "bad_start", "start_date"),
            (asleep & parse_offset_time("end_date").isNull(), "bad_end", "end_date"),
            (~asleep & number.isNull(), "bad_value", "value")),
        "scan_pages": _rejected(
            raw.scan_pages.join(dated, "report_id", "left_anti"), (always, "undated_report", "report_id")),
        "scan_results": _rejected(
            raw.scan_results.join(fetched, "result_id", "left_anti"), (always, "no_composition", "result_id")),
    }


def ingest_rejects(spark: SparkSession, raw: RawTables, quarantine: str) -> DataFrame:
    """Write the rejected rows of every raw table to a new snapshot under ``quarantine`` and list them.

    The snapshot has a table for each raw table, with whole rows. The list has
    one row for each of them: source_table, subject_id, reason and raw_text.
    """
    writer = SnapshotWriter(spark, quarantine)
    written = writer.write_many(rejected_rows(raw))
    writer.commit()
    listed = None
    for name, rows in written.items():
        part = rows.select(F.lit(name).alias("source_table"), "subject_id", "rejected.reason", "rejected.raw_text")
        listed = part if listed is None else listed.unionByName(part)
    return listed.select(*_COLUMNS)
