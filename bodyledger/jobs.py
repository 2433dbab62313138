"""One function per query, each taking (spark, root) where root holds the raw tables.

These are the entry points a scheduler or notebook calls. Each builds the
model graph over the raw tables under ``root`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bodyledger.functions import measures
from bodyledger.functions.parsing import (
    coerce_value, local_date_of, parse_iso_instant, parse_mdy_date, parse_naive_time,
    parse_offset_time, utc_date)
from bodyledger.operators import cohort, quality, rejects, review
from bodyledger.plans import bronze as bronze_plans
from bodyledger.plans import warehouse as warehouse_plans
from bodyledger.plans.models import Warehouse
from bodyledger.plans.storage import SnapshotWriter
from bodyledger.plans.weekly import weekly_run as run_weekly
from bodyledger.session import run_dir
from bodyledger.sources import scans
from bodyledger.sources.tables import RawTables


def _wh(spark: SparkSession, root: str) -> Warehouse:
    return Warehouse.from_raw(spark, root)


def _checked(spark: SparkSession, root: str, warehouse_root: str | None) -> Warehouse:
    """Model graph for the data checks: over a built warehouse when one is named,
    so each checked table is read from storage rather than recomputed."""
    wh = _wh(spark, root)
    if warehouse_root is not None:
        for name, df in warehouse_plans.warehouse_tables(spark, warehouse_root).items():
            wh.__dict__[name] = df
    return wh


# --- scalar functions over whole tables ---------------------------------------------

def parse_times(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct time text of the four source formats, parsed; failures give NULL."""
    raw = RawTables(spark, root)
    null_ts, null_ntz, null_date = (F.lit(None).cast(t) for t in ("timestamp", "timestamp_ntz", "date"))

    def texts(df, col):
        return df.select(F.col(col).alias("text")).filter(F.col("text").isNotNull()).distinct()

    offset = texts(raw.health_records, "start_date")
    off_ts = parse_offset_time("text")
    offset = offset.select(F.lit("offset").alias("kind"), "text", off_ts.alias("as_instant"),
                           null_ntz.alias("as_wall_clock"), null_date.alias("as_date"),
                           local_date_of("text", off_ts).alias("local_date"))
    mdy = texts(raw.food_log, "entry_date").select(
        F.lit("mdy").alias("kind"), "text", null_ts.alias("as_instant"),
        null_ntz.alias("as_wall_clock"), parse_mdy_date("text").alias("as_date"),
        null_date.alias("local_date"))
    naive = texts(raw.lift_sets, "performed_at").select(
        F.lit("naive").alias("kind"), "text", null_ts.alias("as_instant"),
        parse_naive_time("text").alias("as_wall_clock"), null_date.alias("as_date"),
        null_date.alias("local_date"))
    iso_ts = parse_iso_instant("text")
    iso = texts(raw.scan_results, "start_time").select(
        F.lit("iso").alias("kind"), "text", iso_ts.alias("as_instant"),
        null_ntz.alias("as_wall_clock"), null_date.alias("as_date"),
        utc_date(iso_ts).alias("local_date"))
    return offset.unionByName(mdy).unionByName(naive).unionByName(iso)


def coerce_values(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct record value (and NULL once) split into number or text."""
    values = RawTables(spark, root).health_records.select("value").distinct()
    num, txt = coerce_value(F.col("value"))
    return values.select("value", num.alias("value_num"), txt.alias("value_str"))


def convert_units(spark: SparkSession, root: str) -> DataFrame:
    """The warehouse's unit conversions applied to every weigh-in value."""
    w = _wh(spark, root).bronze.weights
    x = F.col("weight_lbs")
    return w.select(
        "subject_id", "log_date", x.alias("x"), measures.kg_to_lb(x).alias("kg_to_lb"),
        measures.lb_to_kg(x).alias("lb_to_kg"), measures.kcal_to_fat_lb(x).alias("kcal_to_fat_lb"),
        measures.lean_lb_to_gallons(x).alias("lean_lb_to_gallons"))


def precision_band(spark: SparkSession, root: str) -> DataFrame:
    """Unrounded 95% bands of the lean and fat change of every scan endpoint pair."""
    return _wh(spark, root).precision_band


# --- sources ------------------------------------------------------------------------

def latest_export_records(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each subject's newest wearable export; older snapshots drop out."""
    return _wh(spark, root).bronze.latest_export_records


def health_records_typed(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Typed current records, landed with one partition per metric and read back."""
    from bodyledger.plans.storage import SnapshotWriter
    from bodyledger.schemas import HEALTH_RECORDS_TYPED

    writer = SnapshotWriter(spark, dest or run_dir(spark, "health_records"))
    typed = _wh(spark, root).bronze.health_records
    stored = writer.write("health_records", typed.sortWithinPartitions("metric"),
                          partition_by=["metric"])
    writer.commit()
    return stored.select(*HEALTH_RECORDS_TYPED.fieldNames())


def export_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per subject: exports landed, the current one, superseded and kept rows."""
    from bodyledger.sources.health import export_coverage as coverage

    bronze = _wh(spark, root).bronze
    return coverage(bronze.raw.health_records, bronze.health_records)


def food_entries(spark: SparkSession, root: str) -> DataFrame:
    """Kept, dated food-log lines with typed calories and protein."""
    return _wh(spark, root).bronze.food_entries


def calorie_days(spark: SparkSession, root: str) -> DataFrame:
    """Daily calorie summaries; absent or unparseable numbers count as 0."""
    return _wh(spark, root).bronze.calorie_days


def weight_readings(spark: SparkSession, root: str) -> DataFrame:
    """Weigh-ins not marked deleted, with a usable date and weight."""
    return _wh(spark, root).bronze.weights


def workout_sets(spark: SparkSession, root: str) -> DataFrame:
    """One typed row per lifting set with a valid wall-clock start time."""
    return _wh(spark, root).bronze.sets


def scan_report_dates(spark: SparkSession, root: str) -> DataFrame:
    """Scan date of each body-scan report, from its first qualifying line."""
    raw = RawTables(spark, root)
    return scans.scan_report_dates(raw.scan_pages, raw.subjects)


def scan_report_rows(spark: SparkSession, root: str) -> DataFrame:
    """Regional composition lines of every dated scan report."""
    return _wh(spark, root).bronze.scan_report_rows


def combine_limbs(spark: SparkSession, root: str) -> DataFrame:
    """Left plus right limb masses (kg) of each scan result, when both sides exist."""
    return scans.combine_limbs(RawTables(spark, root).scan_results).select(
        "result_id", "region", "fat_mass_kg", "lean_mass_kg", "bone_mass_kg", "total_mass_kg",
        "fat_pct")


def scan_json_rows(spark: SparkSession, root: str) -> DataFrame:
    """Regional scan rows in lb from landed scan-result JSON."""
    return _wh(spark, root).bronze.scan_json_rows


def population_bodycomp(spark: SparkSession, root: str) -> DataFrame:
    """Survey respondents with demographics and a whole-body scan."""
    return _wh(spark, root).bronze.population_bodycomp


def exercise_dim(spark: SparkSession, root: str) -> DataFrame:
    """The exercise-to-region lookup, unchanged."""
    return _wh(spark, root).exercise_dim


def bodyfat_percentile_dim(spark: SparkSession, root: str) -> DataFrame:
    """The population body-fat percentile chart, unchanged."""
    return _wh(spark, root).bodyfat_percentile_dim


# --- staging and joins ----------------------------------------------------------------

def quantity_samples(spark: SparkSession, root: str) -> DataFrame:
    """Numeric samples of the five daily quantity metrics, dated as written."""
    return _wh(spark, root).quantity_samples


def sleep_segments(spark: SparkSession, root: str) -> DataFrame:
    """Sleep segments with start date, whole minutes and an asleep flag."""
    return _wh(spark, root).sleep_segments


def set_volume(spark: SparkSession, root: str) -> DataFrame:
    """Every lifting set with workout date, volume and warm-up flag."""
    return _wh(spark, root).set_volume


def scan_table(spark: SparkSession, root: str) -> DataFrame:
    """Regional rows of both scan sources with lower-case regions."""
    return _wh(spark, root).scan_table


def analysis_windows(spark: SparkSession, root: str) -> DataFrame:
    """Each subject's inclusive analysis window: override, else first to last scan."""
    return _wh(spark, root).analysis_windows


def in_window_days(spark: SparkSession, root: str) -> DataFrame:
    """Daily fact days inside each subject's analysis window."""
    return _wh(spark, root).in_window_days


def asof_weight(spark: SparkSession, root: str) -> DataFrame:
    """Each food-log day with the latest weigh-in on or before it."""
    return _wh(spark, root).asof_weight


def mapped_sets(spark: SparkSession, root: str) -> DataFrame:
    """Working sets with body region and muscle group; unmapped sets keep NULLs."""
    return _wh(spark, root).mapped_sets


def percentile_cuts(spark: SparkSession, root: str) -> DataFrame:
    """Each subject's body-fat percentile cut points for its sex and age band."""
    return _wh(spark, root).percentile_cuts


# --- daily models -------------------------------------------------------------------

def daily_device(spark: SparkSession, root: str) -> DataFrame:
    """Every device signal per subject and day, the input of the daily models."""
    return _wh(spark, root).daily_device


def food_days(spark: SparkSession, root: str) -> DataFrame:
    """Daily food-log calorie and protein totals."""
    return _wh(spark, root).bronze.food_days


def daily_energy(spark: SparkSession, root: str) -> DataFrame:
    """Daily device burn against food-log intake, with net balance."""
    return _wh(spark, root).daily_energy


def daily_protein(spark: SparkSession, root: str) -> DataFrame:
    """Daily protein per kg of the latest weight, with the device's protein total."""
    return _wh(spark, root).daily_protein


def daily_recovery(spark: SparkSession, root: str) -> DataFrame:
    """Daily mean resting heart rate and HRV, and asleep time."""
    return _wh(spark, root).daily_recovery


def daily_training_volume(spark: SparkSession, root: str) -> DataFrame:
    """Working-set volume, sets and reps per day and region."""
    return _wh(spark, root).daily_training_volume


def volume_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Daily training volume with one column per trainable region."""
    return _wh(spark, root).volume_pivot


def window_volume(spark: SparkSession, root: str) -> DataFrame:
    """In-window training volume per trainable region, 0 when untrained."""
    return _wh(spark, root).window_volume


def calendar_days(spark: SparkSession, root: str) -> DataFrame:
    """Gap-free calendar over each subject's energy days, window flagged."""
    return _wh(spark, root).calendar_days


def daily_fact(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """The daily fact table, checked against its contract, written, and read back."""
    from bodyledger.plans.storage import SnapshotWriter

    fact = quality.enforce_contract(_wh(spark, root).daily_fact)
    writer = SnapshotWriter(spark, dest or run_dir(spark, "daily_fact"))
    stored = writer.write("daily_fact", fact)
    writer.commit()
    return stored


def files_to_daily_fact(spark: SparkSession, root: str, files: str, dest: str | None = None) -> DataFrame:
    """The daily fact table from a folder of wearable XML and log CSV files.

    ``root`` holds the tables that no file brings. The snapshot also keeps the
    typed calorie summaries and, per XML file, the number of damaged records.
    """
    from bodyledger.plans.files import ExportFiles
    from bodyledger.plans.models import Bronze
    from bodyledger.plans.storage import SnapshotWriter

    raw = ExportFiles(spark, root, files)
    bronze = Bronze(raw)
    writer = SnapshotWriter(spark, dest or run_dir(spark, "files_to_daily_fact"))
    stored = writer.write("daily_fact", quality.enforce_contract(Warehouse(bronze).daily_fact))
    writer.write_many({"calorie_days": bronze.calorie_days, "record_counts": raw.record_counts})
    writer.commit()
    return stored


def observed_days(spark: SparkSession, root: str) -> DataFrame:
    """Distinct days any energy or recovery input covers."""
    return _wh(spark, root).observed_days


# --- scan change and analyses ---------------------------------------------------------

def scan_endpoints(spark: SparkSession, root: str) -> DataFrame:
    """First and last scan masses per region measured at both ends."""
    return _wh(spark, root).scan_endpoints


def scan_change(spark: SparkSession, root: str) -> DataFrame:
    """Per-region lean and fat change with 95% band and resolvability."""
    return _wh(spark, root).scan_change


def energy_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Does energy balance over the window explain the measured fat change?"""
    return _wh(spark, root).energy_reconciliation


def lean_decomposition(spark: SparkSession, root: str) -> DataFrame:
    """Whole-body lean change split into plausible muscle and water."""
    return _wh(spark, root).lean_decomposition


def lean_decomposition_summary(spark: SparkSession, root: str) -> DataFrame:
    """The served lean split, with the muscle cap rounded first."""
    return _wh(spark, root).lean_decomposition_summary


def regional_growth(spark: SparkSession, root: str) -> DataFrame:
    """Regional lean change beside in-window training volume."""
    return _wh(spark, root).regional_growth


def region_ranks(spark: SparkSession, root: str) -> DataFrame:
    """Mean-tie ranks of each subject's regions by change and volume."""
    return _wh(spark, root).region_ranks


def regional_spearman(spark: SparkSession, root: str) -> DataFrame:
    """Spearman correlation of regional volume with lean change."""
    return _wh(spark, root).regional_spearman


def weekly_set_volume(spark: SparkSession, root: str) -> DataFrame:
    """Weekly working sets per muscle group against the hypertrophy guideline."""
    return _wh(spark, root).weekly_set_volume


def protein_adherence(spark: SparkSession, root: str) -> DataFrame:
    """Mean protein per kg over the window against the hypertrophy range."""
    return _wh(spark, root).protein_adherence


def load_recovery_corr(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of daily training volume with each recovery signal."""
    return _wh(spark, root).load_recovery_corr


def recovery_summary(spark: SparkSession, root: str) -> DataFrame:
    """Window day count and mean recovery signals (0 without data)."""
    return _wh(spark, root).recovery_summary


def volume_efficiency(spark: SparkSession, root: str) -> DataFrame:
    """Lean gain per 1000 lb of in-window volume, per region."""
    return _wh(spark, root).volume_efficiency


def protein_source_gap(spark: SparkSession, root: str) -> DataFrame:
    """Device protein against the food log on window days with both."""
    return _wh(spark, root).protein_source_gap


def window_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Logging coverage and mean energy balance over the window."""
    return _wh(spark, root).window_coverage


def bodyfat_band(spark: SparkSession, root: str) -> DataFrame:
    """Population band of each whole-body scan's fat %."""
    return _wh(spark, root).bodyfat_band


def sleep_nights(spark: SparkSession, root: str) -> DataFrame:
    """Time asleep per night, overlapping devices counted once."""
    return review.sleep_nights(_wh(spark, root).bronze.latest_export_records)


def weekly_checkin(spark: SparkSession, root: str) -> DataFrame:
    """Weekly weight against energy balance, and recovery against load."""
    wh = _wh(spark, root)
    return review.weekly_checkin(wh.daily_fact, wh.bronze.weights)


def subject_overview(spark: SparkSession, root: str) -> DataFrame:
    """One overview row per reconciled subject."""
    return _wh(spark, root).subject_overview


def survey_bodyfat_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Body-fat percentiles per sex and age band from survey respondents."""
    return _wh(spark, root).survey_bodyfat_percentiles


def subject_population_rank(spark: SparkSession, root: str) -> DataFrame:
    """Share of same-band respondents at or below each subject's fat %."""
    return _wh(spark, root).subject_population_rank


def cohort_associations(spark: SparkSession, root: str) -> DataFrame:
    """Across all subjects, do energy balance, protein and volume go with fat and lean changes?"""
    wh = _wh(spark, root)
    return cohort.cohort_associations(wh.energy_reconciliation, wh.regional_growth, wh.scan_change, wh.scan_endpoints)


def cohort_public_report(spark: SparkSession, root: str, dest: str | None = None, min_subjects: int = 5) -> DataFrame:
    """Scan changes of groups of subjects, written as a public copy that replaces the one before."""
    wh = _wh(spark, root)
    writer = SnapshotWriter(spark, dest or run_dir(spark, "public-report"))
    report = writer.write("cohort_report", cohort.cohort_report(
        wh.scan_change, wh.scan_endpoints, wh.percentile_cuts_full, min_subjects))
    writer.commit()
    return report


def protein_lean_windows(spark: SparkSession, root: str) -> DataFrame:
    """For each week between two scans, does protein intake go with the lean change across subjects?"""
    wh = _wh(spark, root)
    return cohort.protein_lean_windows(wh.daily_protein, wh.scan_change, wh.scan_endpoints)


# --- served views ----------------------------------------------------------------------

def scan_totals(spark: SparkSession, root: str) -> DataFrame:
    """Whole-body scan history per subject in date order."""
    return _wh(spark, root).scan_totals


def scan_change_report(spark: SparkSession, root: str, region: str | None = None) -> DataFrame:
    """Scan change without its percent columns; optionally one region."""
    return _wh(spark, root).scan_change_report(region)


def recovery_series(spark: SparkSession, root: str) -> DataFrame:
    """Daily load beside recovery signals and protein over each window."""
    return _wh(spark, root).recovery_series


def protein_series(spark: SparkSession, root: str) -> DataFrame:
    """Daily protein and protein per kg over each window."""
    return _wh(spark, root).protein_series


def regional_report(spark: SparkSession, root: str) -> DataFrame:
    """In-window training totals beside regional lean change, trained regions only."""
    return _wh(spark, root).regional_report


def decomposition_long(spark: SparkSession, root: str) -> DataFrame:
    """The served lean split as a muscle row and a water row per subject."""
    return _wh(spark, root).decomposition_long


def fat_comparison_long(spark: SparkSession, root: str) -> DataFrame:
    """Implied and observed fat change as two rows per subject."""
    return _wh(spark, root).fat_comparison_long


# --- data checks -------------------------------------------------------------------------

def check_not_null(spark: SparkSession, root: str, warehouse_root: str | None = None) -> DataFrame:
    """Required warehouse columns holding NULLs, with counts."""
    return quality.check_not_null(_checked(spark, root, warehouse_root).checked_tables())


def check_unique(spark: SparkSession, root: str, warehouse_root: str | None = None) -> DataFrame:
    """Duplicated grain keys of the warehouse tables."""
    return quality.check_unique(_checked(spark, root, warehouse_root).checked_tables())


def check_accepted_values(spark: SparkSession, root: str,
                          warehouse_root: str | None = None) -> DataFrame:
    """Values outside their accepted sets, with row counts."""
    return quality.check_accepted_values(_checked(spark, root, warehouse_root).checked_tables())


def check_exercises_mapped(spark: SparkSession, root: str) -> DataFrame:
    """Logged exercise names with no region in the lookup."""
    wh = _wh(spark, root)
    return quality.check_exercises_mapped(wh.bronze.sets, wh.exercise_dim)


def check_contract(spark: SparkSession, root: str, warehouse_root: str | None = None) -> DataFrame:
    """Differences between the stored daily fact table's columns and their contract.

    Without a warehouse the table is first built and stored as it comes.
    """
    from bodyledger.plans.storage import SnapshotWriter, read_table

    if warehouse_root is None:
        warehouse_root = run_dir(spark, "contract")
        writer = SnapshotWriter(spark, warehouse_root)
        writer.write("daily_fact", _wh(spark, root).daily_fact)
        writer.commit()
    return quality.check_contract(spark, read_table(spark, warehouse_root, "daily_fact"))


def quality_gate(spark: SparkSession, root: str, warehouse_root: str | None = None) -> DataFrame:
    """All 38 data checks, one row each, with pass or fail."""
    wh = _checked(spark, root, warehouse_root)
    return quality.quality_gate(wh.checked_tables(), wh.bronze.sets)


# --- landing, build and publication -------------------------------------------------------
# Each job writes into a new folder under the session's shared checkpoint folder
# unless a destination is given.

def bronze_write(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Land typed health records, food days, weigh-ins and sets; rows written per table."""
    dest = dest or run_dir(spark, "bronze")
    return bronze_plans.bronze_write(spark, _wh(spark, root).bronze, dest)


def bronze_scan(spark: SparkSession, root: str, bronze_root: str | None = None,
                metric: str = "resting_heart_rate") -> DataFrame:
    """One metric of the bronze health records, from ``bronze_root`` (landed first if absent)."""
    if bronze_root is None:
        bronze_root = run_dir(spark, "bronze")
        bronze_plans.bronze_write(spark, _wh(spark, root).bronze, bronze_root)
    return bronze_plans.bronze_scan(spark, bronze_root, metric)


def ingest_sources(spark: SparkSession, root: str, dest: str | None = None,
                   include_survey: bool = True) -> DataFrame:
    """Land every raw source as bronze; one row per landed table with its row count."""
    dest = dest or run_dir(spark, "bronze")
    return bronze_plans.ingest_sources(spark, RawTables(spark, root), dest, include_survey)


def warehouse_build(spark: SparkSession, root: str, bronze_root: str | None = None,
                    dest: str | None = None) -> DataFrame:
    """Full refresh from bronze (landed first if absent); row counts of the twelve tables."""
    raw = RawTables(spark, root)
    if bronze_root is None:
        bronze_root = run_dir(spark, "bronze")
        bronze_plans.ingest_sources(spark, raw, bronze_root)
    dest = dest or run_dir(spark, "warehouse")
    stored = bronze_plans.StoredBronze(spark, bronze_root, raw)
    return warehouse_plans.warehouse_build(spark, stored, dest)


def publish_tables(spark: SparkSession, root: str, warehouse_root: str | None = None,
                   dest: str | None = None) -> DataFrame:
    """Replace the public copy with the six allow-listed tables; their row counts."""
    if warehouse_root is None:
        warehouse_root = run_dir(spark, "warehouse")
        warehouse_plans.warehouse_build(spark, Warehouse.from_raw(spark, root).bronze,
                                        warehouse_root)
    dest = dest or run_dir(spark, "public")
    return warehouse_plans.publish_tables(spark, warehouse_root, dest)


def ingest_rejects(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Every raw row that the readers drop or can't use, with the reason; whole rows go to quarantine."""
    return rejects.ingest_rejects(spark, RawTables(spark, root), quarantine or run_dir(spark, "quarantine"))


def weekly_run(spark: SparkSession, root: str, work_root: str | None = None) -> DataFrame:
    """Ingest, build, check, analyse and publish, in order; one row per step."""
    return run_weekly(spark, root, work_root or run_dir(spark, "weekly"))
