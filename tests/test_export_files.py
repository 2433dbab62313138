"""From export files to tables; the files are small and made up for the tests."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from bodyledger.sources.health import health_xml_scan

XML = """<?xml version="1.0"?>
<HealthData>
 <Record type="HKQuantityTypeIdentifierActiveEnergyBurned" sourceName=" Watch " unit="kcal" startDate="2026-01-05 09:00:00 +0000" endDate="2026-01-05 09:10:00 +0000" value="{active}"/>
 <Record
  type="HKQuantityTypeIdentifierBasalEnergyBurned" sourceName="Watch" unit="kcal" startDate="2026-01-05 09:00:00 +0000" endDate="2026-01-05 09:10:00 +0000" value="1500"/>
 <!-- <Record type="HKQuantityTypeIdentifierActiveEnergyBurned" sourceName="Watch" startDate="2026-01-05 10:00:00 +0000" endDate="2026-01-05 10:10:00 +0000" value="9000"/> -->
 <Record type="HKQuantityTypeIdentifierActiveEnergyBurned" sourceName="A & B" startDate="2026-01-05 10:00:00 +0000" endDate="2026-01-05 10:10:00 +0000" value="9000"/>
</HealthData>
"""


def put(root: str, path: str, text: str) -> None:
    file = Path(root, path)
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_bytes(text.encode())


def test_each_record_is_parsed_once(spark, scratch):
    put(scratch, "export_id=7/export.xml", XML.format(active=111))
    rows = health_xml_scan(spark, scratch)
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("from_xml") == 1
    assert sorted(r["value"] for r in rows.collect()) == ["111", "1500"]
