"""The model graph: bronze inputs to silver and gold tables, each a lazy DataFrame.

``Bronze`` holds the typed source tables; ``Warehouse`` derives every model
from them once, so a model used by several others is one DataFrame object and
Catalyst plans the shared part once (identical exchanges are reused).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from bodyledger.operators import analysis, daily, joins, population, serving, staging
from bodyledger.settings import DEFAULT, Settings
from bodyledger.sources import health, logs, reference, scans, survey
from bodyledger.sources.tables import RawTables


class Bronze:
    """Typed source tables, derived lazily from the raw landed tables."""

    def __init__(self, raw: RawTables, s: Settings = DEFAULT):
        self.raw = raw
        self.spark: SparkSession = raw.spark
        self.settings = s

    @cached_property
    def latest_export_records(self) -> DataFrame:
        return health.latest_export_records(self.raw.health_records)

    @cached_property
    def health_records(self) -> DataFrame:
        return health.type_records(self.latest_export_records)

    @cached_property
    def food_entries(self) -> DataFrame:
        return logs.food_entries(self.raw.food_log)

    @cached_property
    def food_days(self) -> DataFrame:
        return daily.food_days(self.food_entries)

    @cached_property
    def calorie_days(self) -> DataFrame:
        return logs.calorie_days(self.raw.calorie_summary)

    @cached_property
    def weights(self) -> DataFrame:
        return logs.weight_readings(self.raw.weigh_ins)

    @cached_property
    def sets(self) -> DataFrame:
        return logs.workout_sets(self.raw.lift_sets)

    @cached_property
    def scan_report_rows(self) -> DataFrame:
        return scans.scan_report_rows(self.raw.scan_pages, self.raw.subjects)

    @cached_property
    def scan_json_rows(self) -> DataFrame:
        return scans.scan_json_rows(self.raw.scan_results, self.settings)

    @cached_property
    def scan_rows(self) -> DataFrame:
        return scans.scan_rows(self.raw.scan_pages, self.raw.scan_results, self.raw.subjects,
                               self.settings)

    @cached_property
    def population_bodycomp(self) -> DataFrame:
        return survey.population_bodycomp(self.raw.survey_people, self.raw.survey_dxa)

    @cached_property
    def guideline_targets(self) -> DataFrame:
        return reference.guideline_targets(self.spark, self.settings)

    @property
    def subjects(self) -> DataFrame:
        return self.raw.subjects

    @property
    def exercise_map(self) -> DataFrame:
        return self.raw.exercise_map

    @property
    def bodyfat_chart(self) -> DataFrame:
        return self.raw.bodyfat_chart


class Warehouse:
    """Every silver, gold and analysis model over one set of bronze inputs.

    The inputs only need the attributes ``health_records``, ``food_days``,
    ``weights``, ``sets``, ``scan_rows``, ``population_bodycomp``, ``subjects``,
    ``exercise_map`` and ``bodyfat_chart``: raw-derived (``Bronze``) or read
    back from bronze storage.
    """

    def __init__(self, bronze, s: Settings = DEFAULT, stage_dir: str | None = None):
        self.bronze = bronze
        self.spark: SparkSession = bronze.spark
        self.settings = s
        self.stage_dir = stage_dir

    @classmethod
    def from_raw(cls, spark: SparkSession, root: str, s: Settings = DEFAULT,
                 stage_dir: str | None = None) -> Warehouse:
        return cls(Bronze(RawTables(spark, root), s), s, stage_dir)

    def _staged(self, name: str, df: DataFrame) -> DataFrame:
        """``df`` itself, or, with a stage folder, written there once and read back.

        Staging is for jobs that read one model from several places: without it
        each reader would recompute the model from the raw records, since the
        optimizer plans every reader's column subset separately.
        """
        if self.stage_dir is None:
            return df
        path = f"{self.stage_dir}/{name}"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    # --- staging -------------------------------------------------------------------
    @cached_property
    def quantity_samples(self) -> DataFrame:
        return staging.quantity_samples(self.bronze.health_records)

    @cached_property
    def sleep_segments(self) -> DataFrame:
        return staging.sleep_segments(self.bronze.health_records)

    @cached_property
    def set_volume(self) -> DataFrame:
        return staging.set_volume(self.bronze.sets)

    @cached_property
    def mapped_sets(self) -> DataFrame:
        return joins.mapped_sets(self.set_volume, self.exercise_dim)

    @cached_property
    def scan_table(self) -> DataFrame:
        return staging.scan_table(self.bronze.scan_rows)

    @cached_property
    def analysis_windows(self) -> DataFrame:
        return staging.analysis_windows(self.bronze.subjects, self.scan_table)

    # --- dimensions ----------------------------------------------------------------
    @cached_property
    def region_dim(self) -> DataFrame:
        return reference.region_dim(self.bronze.exercise_map)

    @cached_property
    def exercise_dim(self) -> DataFrame:
        return reference.exercise_dim(self.bronze.exercise_map)

    @cached_property
    def bodyfat_percentile_dim(self) -> DataFrame:
        return reference.bodyfat_percentile_dim(self.bronze.bodyfat_chart)

    # --- daily models --------------------------------------------------------------
    @cached_property
    def daily_device(self) -> DataFrame:
        return self._staged("daily_device", daily.daily_device(self.bronze.health_records))

    @cached_property
    def daily_energy(self) -> DataFrame:
        return daily.daily_energy(self.daily_device, self.bronze.food_days)

    @cached_property
    def asof_weight(self) -> DataFrame:
        return joins.asof_weight(self.bronze.food_days, self.bronze.weights)

    @cached_property
    def daily_protein(self) -> DataFrame:
        return daily.daily_protein(self.bronze.food_days, self.bronze.weights,
                                   self.daily_device, self.settings)

    @cached_property
    def daily_recovery(self) -> DataFrame:
        return daily.daily_recovery(self.daily_device)

    @cached_property
    def daily_training_volume(self) -> DataFrame:
        return daily.daily_training_volume(self.mapped_sets)

    @cached_property
    def volume_pivot(self) -> DataFrame:
        return daily.volume_pivot(self.mapped_sets)

    @cached_property
    def window_volume(self) -> DataFrame:
        return daily.window_volume(self.daily_training_volume, self.analysis_windows)

    @cached_property
    def calendar_days(self) -> DataFrame:
        return daily.calendar_days(self.daily_energy, self.analysis_windows)

    @cached_property
    def daily_fact(self) -> DataFrame:
        return self._staged("daily_fact", daily.daily_fact(
            self.daily_device, self.bronze.food_days, self.bronze.weights, self.volume_pivot,
            self.analysis_windows, self.settings))

    @cached_property
    def observed_days(self) -> DataFrame:
        return daily.observed_days(self.quantity_samples, self.sleep_segments,
                                   self.bronze.food_days)

    @cached_property
    def in_window_days(self) -> DataFrame:
        return staging.in_window(self.daily_fact.select("subject_id", "day"),
                                 self.analysis_windows, "day")

    # --- scan change and analyses --------------------------------------------------
    @cached_property
    def scan_endpoints(self) -> DataFrame:
        return analysis.scan_endpoints(self.scan_table)

    @cached_property
    def precision_band(self) -> DataFrame:
        return analysis.precision_bands(self.scan_endpoints, self.settings)

    @cached_property
    def scan_change_full(self) -> DataFrame:
        return analysis.scan_change_full(self.scan_endpoints, self.settings)

    @cached_property
    def scan_change(self) -> DataFrame:
        return analysis.scan_change(self.scan_change_full)

    @cached_property
    def energy_reconciliation(self) -> DataFrame:
        return analysis.energy_reconciliation(self.daily_fact, self.scan_change, self.settings)

    @cached_property
    def lean_decomposition(self) -> DataFrame:
        return analysis.lean_decomposition(self.scan_change, self.analysis_windows, self.settings)

    @cached_property
    def lean_decomposition_summary(self) -> DataFrame:
        return analysis.lean_decomposition_summary(self.scan_change, self.analysis_windows,
                                                   self.settings)

    @cached_property
    def regional_growth_full(self) -> DataFrame:
        return analysis.regional_growth_full(self.scan_change_full, self.window_volume)

    @cached_property
    def regional_growth(self) -> DataFrame:
        return analysis.regional_growth(self.regional_growth_full)

    @cached_property
    def region_ranks(self) -> DataFrame:
        return analysis.region_ranks(self.regional_growth_full)

    @cached_property
    def regional_spearman(self) -> DataFrame:
        return analysis.regional_spearman(self.region_ranks, self.settings)

    @cached_property
    def weekly_set_volume(self) -> DataFrame:
        return analysis.weekly_set_volume(self.mapped_sets, self.settings)

    @cached_property
    def protein_adherence(self) -> DataFrame:
        return analysis.protein_adherence(self.daily_fact, self.analysis_windows, self.settings)

    @cached_property
    def load_recovery_corr(self) -> DataFrame:
        return analysis.load_recovery_corr(self.daily_fact, self.settings)

    @cached_property
    def recovery_summary(self) -> DataFrame:
        return analysis.recovery_summary(self.daily_fact)

    @cached_property
    def volume_efficiency(self) -> DataFrame:
        return analysis.volume_efficiency(self.regional_growth_full)

    @cached_property
    def protein_source_gap(self) -> DataFrame:
        return analysis.protein_source_gap(self.daily_protein, self.analysis_windows)

    @cached_property
    def window_coverage(self) -> DataFrame:
        return analysis.window_coverage(self.daily_fact)

    @cached_property
    def percentile_cuts_full(self) -> DataFrame:
        return joins.percentile_cuts(self.bronze.subjects, self.bodyfat_percentile_dim)

    @cached_property
    def percentile_cuts(self) -> DataFrame:
        return self.percentile_cuts_full.select(
            "subject_id", "pct20_bf", "pct40_bf", "pct60_bf", "pct80_bf")

    @cached_property
    def scan_totals(self) -> DataFrame:
        return serving.scan_totals(self.scan_table)

    @cached_property
    def bodyfat_band(self) -> DataFrame:
        return analysis.bodyfat_band(self.scan_totals, self.percentile_cuts)

    @cached_property
    def subject_overview(self) -> DataFrame:
        return analysis.subject_overview(self.energy_reconciliation, self.scan_change,
                                         self.lean_decomposition_summary, self.protein_adherence,
                                         self.bodyfat_band)

    @cached_property
    def survey_bodyfat_percentiles(self) -> DataFrame:
        return population.survey_bodyfat_percentiles(self.bronze.population_bodycomp,
                                                     self.bodyfat_percentile_dim)

    @cached_property
    def subject_population_rank(self) -> DataFrame:
        return population.subject_population_rank(
            self.scan_table.filter("region = 'total'"), self.percentile_cuts_full,
            self.bronze.population_bodycomp, self.bodyfat_percentile_dim)

    # --- served views --------------------------------------------------------------
    def scan_change_report(self, region: str | None = None) -> DataFrame:
        return serving.scan_change_report(self.scan_change, region)

    @cached_property
    def recovery_series(self) -> DataFrame:
        return serving.recovery_series(self.daily_fact)

    @cached_property
    def protein_series(self) -> DataFrame:
        return serving.protein_series(self.daily_fact)

    @cached_property
    def regional_report(self) -> DataFrame:
        return serving.regional_report(self.daily_training_volume, self.scan_change,
                                       self.analysis_windows)

    @cached_property
    def decomposition_long(self) -> DataFrame:
        return serving.decomposition_long(self.lean_decomposition_summary)

    @cached_property
    def fat_comparison_long(self) -> DataFrame:
        return serving.fat_comparison_long(self.energy_reconciliation)

    # --- tables the quality checks read ---------------------------------------------
    def checked_tables(self) -> dict[str, DataFrame]:
        names = ["scan_table", "daily_energy", "daily_protein", "daily_recovery", "calendar_days",
                 "daily_fact", "scan_change", "energy_reconciliation", "region_dim", "exercise_dim",
                 "bodyfat_percentile_dim", "daily_training_volume"]
        return {n: getattr(self, n) for n in names}
