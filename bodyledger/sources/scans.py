"""Body-scan results: report page text and landed API JSON, both to regional rows in lb."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bodyledger.functions.measures import kg_to_lb
from bodyledger.functions.parsing import parse_iso_instant, utc_date
from bodyledger.settings import DEFAULT, Settings

# Region words of a report's composition table, as printed.
REPORT_REGIONS = ["Arms", "Legs", "Trunk", "Android", "Gynoid", "Total"]
_NUM = r"([0-9]+(?:\.[0-9]+)?)"
_REGION_LINE = (r"^(" + "|".join(REPORT_REGIONS) + r")\s+" + _NUM + r"%\s+" + _NUM + r"\s+"
                + _NUM + r"\s+" + _NUM + r"\s+" + _NUM + r"$")
_DATE_AT_END = r"([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})\s*$"


def report_lines(scan_pages: DataFrame) -> DataFrame:
    """One row per line of every report page, with its page number and position."""
    return scan_pages.select(
        "report_id", "subject_id", "page_no",
        F.posexplode(F.split(F.col("text"), "\n")).alias("pos", "line"))


def scan_report_dates(scan_pages: DataFrame, subjects: DataFrame) -> DataFrame:
    """Scan date of each report: the first line, in page then line order, that
    starts with the subject's report label or contains 'Measured Date' and ends
    in an M/D/YYYY date. Reports without one, or with an impossible date, drop out.
    """
    labels = subjects.select("subject_id", "report_label")
    lines = report_lines(scan_pages).join(labels, "subject_id", "left")
    date_text = F.regexp_extract("line", _DATE_AT_END, 1)
    qualifies = ((F.col("line").startswith(F.col("report_label"))
                  | F.col("line").contains("Measured Date"))
                 & F.col("line").rlike(_DATE_AT_END))
    first = (
        lines.filter(qualifies)
        .groupBy("report_id")
        .agg(F.max("subject_id").alias("subject_id"),
             F.min_by(date_text, F.struct("page_no", "pos")).alias("date_text"))
    )
    return (first.select("report_id", "subject_id",
                         F.try_to_date("date_text", "M/d/yyyy").alias("scan_date"))
            .filter(F.col("scan_date").isNotNull()))


def scan_report_rows(scan_pages: DataFrame, subjects: DataFrame) -> DataFrame:
    """Regional composition lines of dated reports; reprinted lines give repeated rows."""
    trimmed = F.regexp_replace("line", r"^\s+|\s+$", "")
    lines = report_lines(scan_pages).select("report_id", trimmed.alias("line"))
    rows = lines.filter(F.col("line").rlike(_REGION_LINE)).select(
        "report_id",
        F.regexp_extract("line", _REGION_LINE, 1).alias("region"),
        *[F.regexp_extract("line", _REGION_LINE, i).cast("double").alias(name)
          for i, name in enumerate(
              ["fat_pct", "total_mass_lbs", "fat_mass_lbs", "lean_mass_lbs", "bmc_lbs"], start=2)],
    )
    dates = scan_report_dates(scan_pages, subjects)
    return rows.join(dates, "report_id", "inner").select(
        "report_id", "subject_id", "scan_date", "region", "fat_pct", "total_mass_lbs",
        "fat_mass_lbs", "lean_mass_lbs", "bmc_lbs")


# --- API results -------------------------------------------------------------------

_COMPOSITION = "result_id string, regions map<string, map<string, double>>, total map<string, double>"
_MASSES = ["fat_mass_kg", "lean_mass_kg", "bone_mass_kg", "total_mass_kg"]
LIMBS = {"arms": ("left_arm", "right_arm"), "legs": ("left_leg", "right_leg")}
WHOLE_REGIONS = ["trunk", "android", "gynoid"]


def current_compositions(scan_results: DataFrame) -> DataFrame:
    """Per result_id, the parsed composition of its latest successful fetch.

    The latest is the greatest fetched_at among rows whose composition is not
    NULL, ties to the greater composition text.
    """
    fetched = scan_results.filter(F.col("composition").isNotNull())
    best = fetched.groupBy("result_id").agg(
        F.max_by(F.struct("subject_id", "start_time", "composition"),
                 F.struct("fetched_at", "composition")).alias("r"))
    parsed = F.from_json(F.col("r.composition"), _COMPOSITION)
    return best.select(
        "result_id", F.col("r.subject_id").alias("subject_id"),
        F.col("r.start_time").alias("start_time"),
        parsed.getField("regions").alias("regions"), parsed.getField("total").alias("total"))


def _mass(region_map, key: str):
    return F.try_element_at(region_map, F.lit(key))


def _limb_sums(limb: str) -> tuple[F.Column, dict[str, F.Column], F.Column]:
    """(both sides present, left+right kg per mass, fat %) of one limb pair."""
    left, right = LIMBS[limb]
    lmap = F.try_element_at(F.col("regions"), F.lit(left))
    rmap = F.try_element_at(F.col("regions"), F.lit(right))
    both = F.coalesce(F.map_contains_key(F.col("regions"), F.lit(left))
                      & F.map_contains_key(F.col("regions"), F.lit(right)), F.lit(False))
    sums = {m: F.coalesce(_mass(lmap, m), F.lit(0.0)) + F.coalesce(_mass(rmap, m), F.lit(0.0))
            for m in _MASSES}
    total = sums["total_mass_kg"]
    fat_pct = F.round(F.lit(100.0) * sums["fat_mass_kg"]
                      / F.when(total == 0, F.lit(1.0)).otherwise(total), 2)
    return both, sums, fat_pct


def _region_struct(name: str, fat_pct: F.Column, masses: dict[str, F.Column]) -> F.Column:
    return F.struct(F.lit(name).alias("region"), fat_pct.alias("fat_pct"),
                    *[masses[m].alias(m) for m in _MASSES])


def _result_regions(comps: DataFrame) -> DataFrame:
    """One row per (result, region) present: both limb pairs, whole regions and total.

    Built as an array of optional region structs per result and exploded once,
    so each result's composition is parsed and chosen a single time.
    """
    items = []
    for limb in LIMBS:
        both, sums, fat_pct = _limb_sums(limb)
        items.append(F.when(both, _region_struct(limb, fat_pct, sums)))
    for region in WHOLE_REGIONS:
        m = F.try_element_at(F.col("regions"), F.lit(region))
        present = F.coalesce(F.map_contains_key(F.col("regions"), F.lit(region)), F.lit(False))
        items.append(F.when(present, _region_struct(
            region, _mass(m, "region_fat_pct"), {k: _mass(m, k) for k in _MASSES})))
    t = F.col("total")
    items.append(F.when(F.coalesce(F.size(t), F.lit(0)) > 0, _region_struct(
        "total", _mass(t, "region_fat_pct"), {k: _mass(t, k) for k in _MASSES})))
    regions = F.filter(F.array(*items), lambda x: x.isNotNull())
    return comps.select("result_id", "subject_id", "start_time",
                        F.explode(regions).alias("r")).select(
        "result_id", "subject_id", "start_time", "r.*")


def combine_limbs(scan_results: DataFrame) -> DataFrame:
    """Left plus right masses (kg) for arms and legs, when both sides are present."""
    rows = _result_regions(current_compositions(scan_results))
    return rows.filter(F.col("region").isin(list(LIMBS))).select(
        "result_id", "subject_id", "start_time", "region", *_MASSES, "fat_pct")


def scan_json_rows(scan_results: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Regional scan rows in lb from landed API results: combined limbs, trunk,
    android, gynoid and a non-empty total."""
    rows = _result_regions(current_compositions(scan_results))
    return rows.select(
        F.col("result_id").alias("source_id"), "subject_id",
        utc_date(parse_iso_instant("start_time")).alias("scan_date"),
        F.lower("region").alias("region"), "fat_pct",
        kg_to_lb(F.col("total_mass_kg"), s).alias("total_mass_lbs"),
        kg_to_lb(F.col("fat_mass_kg"), s).alias("fat_mass_lbs"),
        kg_to_lb(F.col("lean_mass_kg"), s).alias("lean_mass_lbs"),
        kg_to_lb(F.col("bone_mass_kg"), s).alias("bmc_lbs"))


def scan_rows(scan_pages: DataFrame, scan_results: DataFrame, subjects: DataFrame,
              s: Settings = DEFAULT) -> DataFrame:
    """Regional rows of both scan sources in one schema, tagged with their source."""
    reports = scan_report_rows(scan_pages, subjects).select(
        F.col("report_id").alias("source_id"), "subject_id", "scan_date", "region", "fat_pct",
        "total_mass_lbs", "fat_mass_lbs", "lean_mass_lbs", "bmc_lbs",
        F.lit("report").alias("source"))
    api = scan_json_rows(scan_results, s).withColumn("source", F.lit("api"))
    return reports.unionByName(api)
