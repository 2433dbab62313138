"""File readers on small handcrafted files (all content made up for the test)."""

from __future__ import annotations

import csv
import os

import pytest
from pyspark.sql.utils import AnalysisException

from bodyledger.sources.health import health_xml_rejects, health_xml_scan

EXPORT = """<?xml version="1.0" encoding="UTF-8"?>
<!DOCTYPE HealthData [
<!ELEMENT HealthData (Record*)>
<!ATTLIST Record type CDATA #REQUIRED>
]>
<HealthData locale="en_US">
 <Record type="HKQuantityTypeIdentifierActiveEnergyBurned" sourceName="Watch &amp; Co" unit="kcal" startDate="2024-01-03 23:30:00 -0700" endDate="2024-01-03 23:40:00 -0700" value="12.5"/>
 <Record type="HKCategoryTypeIdentifierSleepAnalysis" sourceName="Watch" startDate="2024-01-03 23:50:50 -0700" endDate="2024-01-04 01:20:10 -0700" value="HKCategoryValueSleepAnalysisAsleepCore">
  <MetadataEntry key="k" value="v"/>
  <Record type="HKQuantityTypeIdentifierHeartRate" sourceName="Tom&#8217;s Watch" unit="count/min" startDate="2024-01-03 23:55:00 -0700" endDate="2024-01-03 23:55:00 -0700" value="51"/>
 </Record>
 <Record type="HKQuantityTypeIdentifierStepCount" sourceName="Fish & Chips" unit="count" startDate="2024-01-04 08:00:00 -0700" endDate="2024-01-04 08:10:00 -0700" value="300"/>
 <!-- <Record type="HKQuantityTypeIdentifierStepCount" sourceName="Removed" unit="count" value="1"/> -->
 <!-- a note --><Record type="HKQuantityTypeIdentifierStepCount" sourceName="Phone" unit="count" startDate="2024-01-04 09:00:00 -0700" endDate="2024-01-04 09:10:00 -0700" value="1 &lt; 2"/>
 <Record type='HKQuantityTypeIdentifierStepCount' sourceName='Ring "R1"' unit='count' startDate='2024-01-04 10:00:00 -0700' endDate='2024-01-04 10:10:00 -0700' value='12'/>
</HealthData>
"""


@pytest.fixture()
def export_dir(scratch):
    folder = f"{scratch}/exports/export_id=42"
    os.makedirs(folder)
    with open(f"{folder}/export.xml", "w", encoding="utf-8") as fh:
        fh.write(EXPORT)
    return f"{scratch}/exports"


def test_xml_scan_reads_nested_records_and_survives_a_bare_ampersand(spark, export_dir):
    got = health_xml_scan(spark, export_dir).collect()
    assert [r["export_id"] for r in got] == [42] * 5
    by_source = {r["source_name"]: r for r in got}
    assert set(by_source) == {"Watch & Co", "Watch", "Tom’s Watch", "Phone", 'Ring "R1"'}
    assert by_source['Ring "R1"']["value"] == "12"
    assert by_source["Phone"]["value"] == "1 < 2"
    assert by_source["Watch"]["unit"] is None
    rejects = health_xml_rejects(spark, export_dir).first()
    assert (rejects["n_records"], rejects["n_rejected"]) == (6, 1)


def test_xml_scan_of_a_missing_path_fails(spark, scratch):
    with pytest.raises(AnalysisException):
        health_xml_scan(spark, f"{scratch}/nothing-here").collect()


@pytest.mark.parametrize("part_bytes", ["128m", "700"])
def test_comments_hide_any_number_of_records(spark, scratch, part_bytes):
    def record(n: int) -> str:
        return f'<Record type="T" sourceName="a --> b" unit="u" value="{n}"/>\n'

    pieces, kept = ['<?xml version="1.0"?><!-- made up --><HealthData>'], []
    for n in range(120):
        if n % 30 == 7:
            pieces.append("<!-- gone\n")
        if n % 30 == 20:
            pieces.append("--> ")
        hidden = 7 <= n % 30 < 20
        pieces.append(record(n).replace(" --> ", " ") if hidden else record(n))
        kept += [] if hidden else [str(n)]
    pieces.append(f"<!-- {record(900)} --> <!-- --> {record(901)} <!-- {record(902)}".replace("a --> b", "a") + "--></HealthData>")
    for export in (1, 2):
        os.makedirs(f"{scratch}/exports/export_id={export}")
        with open(f"{scratch}/exports/export_id={export}/export.xml", "w", encoding="utf-8") as file:
            file.write("".join(pieces))
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for key in before:
            spark.conf.set(key, part_bytes)
        found = health_xml_scan(spark, f"{scratch}/exports")
        assert (found.rdd.getNumPartitions() > 4) == (part_bytes == "700")
        rows = found.select("export_id", "value").collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert sorted((r["export_id"], r["value"]) for r in rows) == sorted((e, v) for e in (1, 2) for v in [*kept, "901"])


def test_only_doubtful_tags_reach_the_xml_parser(spark, tmp_path):
    # Tags made up for this test: sound ones first, then doubtful ones.
    sound = ['type="A" value="1"', 'type="A" device="&lt;x&gt; &amp; &#10;"', "value='1' type='A'", 'type="A" note="é🙂"', 'type="a\tb"']
    doubtful = ['type="fish & chips"', 'type="A" type="B"', 'type="A"value="1"', 'type="A" value="\x01"', 'type="A" value="\uFFFE"',
                'type="<"', 'type="&unknown;"', 'type=A', 'type="A" value="\uFFFF"']
    folder = tmp_path / "export_id=3"
    folder.mkdir()
    (folder / "export.xml").write_text("<HealthData>\n" + "".join(f" <Record {a}/>\n" for a in sound + doubtful) + "</HealthData>\n", "utf-8")
    rejects = health_xml_rejects(spark, str(tmp_path))
    read = health_xml_scan(spark, str(tmp_path)).count()
    assert len(sound) <= read < len(sound + doubtful)
    assert [(r.export_id, r.n_records, r.n_rejected) for r in rejects.collect()] == [(3, len(sound + doubtful), len(sound + doubtful) - read)]
    plan = rejects._jdf.queryExecution().optimizedPlan().toString()
    parsing = [line for line in plan.splitlines() if "from_xml" in line]
    assert parsing
    assert all("CASE WHEN" in line.split("from_xml")[0] for line in parsing)
