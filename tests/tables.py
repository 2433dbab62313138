"""Build small raw tables for tests: rows given as dicts, every other column NULL."""

from __future__ import annotations

from pyspark.sql import SparkSession

from bodyledger.schemas import RAW

QUANTITY = "HKQuantityTypeIdentifier"
SLEEP = "HKCategoryTypeIdentifierSleepAnalysis"


def write_tables(spark: SparkSession, root: str, **tables: list[dict]) -> str:
    """Write every raw table under ``root`` (empty unless rows are given)."""
    for name, schema in RAW.items():
        rows = [tuple(r.get(f.name) for f in schema.fields) for r in tables.get(name, [])]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


def record(subject_id: int, type_suffix: str, start: str, value: str, end: str | None = None,
           export_id: int = 1, exported_at: str = "2026-06-01 00:00:00",
           source: str = "Test Watch") -> dict:
    import datetime as dt

    kind = SLEEP if type_suffix == "Sleep" else QUANTITY + type_suffix
    return {"subject_id": subject_id, "export_id": export_id,
            "exported_at": dt.datetime.fromisoformat(exported_at), "type": kind,
            "source_name": source, "start_date": start, "end_date": end or start, "value": value}


def report_page(report_id: str, subject_id: int, label: str, scan_date: str,
                regions: dict[str, tuple[float, float, float, float, float]]) -> dict:
    """Page 1 of a made-up scan report: client line and the region table."""
    lines = ["BODY COMPOSITION REPORT",
             "Client Sex Birth Date Height Weight Measured Date",
             f"{label} Male 1/1/2005 70.0 in. 170.0 lbs. {scan_date}", "",
             "Region Fat % Total Mass (lbs) Fat Mass (lbs) Lean Mass (lbs) BMC (lbs)"]
    for region, (pct, total, fat, lean, bone) in regions.items():
        lines.append(f"{region} {pct}% {total} {fat} {lean} {bone}")
    return {"report_id": report_id, "subject_id": subject_id, "page_no": 1, "text": "\n".join(lines)}
