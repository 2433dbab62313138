"""Rejected raw rows: the first reason that applies, whole rows in quarantine, and no row unaccounted for."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from bodyledger.operators.rejects import ingest_rejects, rejected_rows
from bodyledger.plans.storage import read_table
from bodyledger.schemas import RAW
from bodyledger.sources import logs
from bodyledger.sources.tables import RawTables

SLEEP, STEPS = "HKCategoryTypeIdentifierSleepAnalysis", "HKQuantityTypeIdentifierStepCount"
NIGHT, NEW, OLD = "2026-01-02 23:00:00 +0100", dt.datetime(2026, 2, 1), dt.datetime(2026, 1, 1)
# Made-up rows; those with a reason in the comment are rejected for it.
ROWS = {
    "subjects": [{"subject_id": 1, "report_label": "Sample Person"}],
    "food_log": [
        {"entry_date": "1/2/2026", "food_name": "rice"},
        {"entry_date": "1/2/2026", "deleted": "1"},  # deleted
        {"entry_date": "soon", "deleted": ""},  # deleted, although the date is bad too
        {"entry_date": "2/30/2026", "deleted": "0", "food_name": "soup"},  # bad_date
        {"entry_date": "2/30/2026", "deleted": "0", "food_name": "soup"},  # bad_date
    ],
    "weigh_ins": [{"entry_date": "1/2/2026", "weight": "180"}, {"entry_date": "1/2/2026", "weight": "heavy"},  # bad_weight
                  {"weight": "180"}, {"entry_date": "1/2/2026", "weight": "180", "deleted": "TRUE"}],  # bad_date, deleted
    "calorie_summary": [{"summary_date": "1/2/2026"}, {"summary_date": ""}],  # bad_date
    "lift_sets": [{"performed_at": "2026-01-02 10:00:00"}, {"performed_at": "noon"}],  # bad_time
    "health_records": [
        {"export_id": 2, "exported_at": NEW, "type": STEPS, "start_date": NIGHT, "value": "12"},
        {"export_id": 2, "exported_at": NEW, "type": STEPS, "start_date": NIGHT, "value": "many"},  # bad_value
        {"export_id": 2, "exported_at": NEW, "type": STEPS, "start_date": "", "value": "many"},  # bad_start
        {"export_id": 2, "exported_at": NEW, "type": SLEEP, "start_date": NIGHT, "end_date": "late", "value": "asleep"},  # bad_end
        {"export_id": 2, "exported_at": NEW, "type": SLEEP, "start_date": NIGHT, "end_date": NIGHT, "value": "asleep"},
        {"export_id": 2, "exported_at": NEW, "type": "unknown", "start_date": ""},
        {"export_id": 1, "exported_at": OLD, "type": STEPS, "start_date": ""},
    ],
    "scan_pages": [{"report_id": "a", "page_no": 1, "text": "Sample Person Male 1/2/2026"},
                   {"report_id": "b", "page_no": 1, "text": "no date"}, {"report_id": "b", "page_no": 2, "text": ""}],  # undated_report
    "scan_results": [{"result_id": "r"}, {"result_id": "r", "composition": "{}"}, {"result_id": "s"}],  # no_composition for s
}


class Tables(RawTables):
    def read(self, name):
        schema = RAW[name]
        rows = [tuple({"subject_id": 1, **row}.get(c) for c in schema.names) for row in ROWS.get(name, [])]
        return self.spark.createDataFrame(rows, schema)


def test_first_reason_and_quarantine(spark, scratch):
    found = Counter((r.source_table, r.reason, r.raw_text) for r in ingest_rejects(spark, Tables(spark, ""), scratch).collect())
    assert found == Counter([
        ("food_log", "deleted", "1"), ("food_log", "deleted", ""), *[("food_log", "bad_date", "2/30/2026")] * 2,
        ("weigh_ins", "bad_weight", "heavy"), ("weigh_ins", "bad_date", None), ("weigh_ins", "deleted", "TRUE"),
        ("calorie_summary", "bad_date", ""), ("lift_sets", "bad_time", "noon"),
        ("health_records", "bad_value", "many"), ("health_records", "bad_start", ""), ("health_records", "bad_end", "late"),
        *[("scan_pages", "undated_report", "b")] * 2, ("scan_results", "no_composition", "s")])
    kept = read_table(spark, scratch, "food_log")
    assert kept.columns == [*RAW["food_log"].names, "rejected"]
    assert kept.where("food_name = 'soup'").count() == 2


@pytest.mark.parametrize("folder", ["small_root", "odd_root"])
def test_rejected_and_read_rows_are_all_rows(spark, request, folder):
    raw = RawTables(spark, request.getfixturevalue(folder))
    rejected = rejected_rows(raw)
    for name, read in [("food_log", logs.food_entries), ("weigh_ins", logs.weight_readings),
                       ("calorie_summary", logs.calorie_days), ("lift_sets", logs.workout_sets)]:
        table = raw.read(name)
        assert rejected[name].count() + read(table).count() == table.count()
