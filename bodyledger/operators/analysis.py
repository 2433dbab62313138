"""Scan change and the analyses: reconciliation, lean split, regional growth,
protein adherence, recovery against load, coverage and the overview.

Every result is per subject (or per subject and region) across the cohort.
Windows are partitioned by subject only over already-small per-subject tables
(scans, regions, days), never over raw records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bodyledger.functions.measures import guarded_pearson, precision_band
from bodyledger.settings import DEFAULT, Settings
from bodyledger.sources.reference import TRAINABLE_REGIONS


def scan_endpoints(scans: DataFrame) -> DataFrame:
    """First and last scan masses per region, for regions measured at both ends.

    The endpoints are the subject's earliest and latest scan dates over all
    regions; middle scans are ignored and a single scan pairs with itself.
    Several rows for one region and date resolve to the greatest lean, then fat.
    """
    per_subject = Window.partitionBy("subject_id")
    dated = scans.withColumns({
        "t0": F.min("scan_date").over(per_subject), "t1": F.max("scan_date").over(per_subject)})
    masses = F.struct("lean_mass_lbs", "fat_mass_lbs")
    ends = dated.filter((F.col("scan_date") == F.col("t0")) | (F.col("scan_date") == F.col("t1")))
    paired = ends.groupBy("subject_id", "region", "t0", "t1").agg(
        F.max(F.when(F.col("scan_date") == F.col("t0"), masses)).alias("m0"),
        F.max(F.when(F.col("scan_date") == F.col("t1"), masses)).alias("m1"))
    return paired.filter(F.col("m0").isNotNull() & F.col("m1").isNotNull()).select(
        "subject_id", "region", "t0", "t1",
        F.col("m0.lean_mass_lbs").alias("lean_t0"), F.col("m1.lean_mass_lbs").alias("lean_t1"),
        F.col("m0.fat_mass_lbs").alias("fat_t0"), F.col("m1.fat_mass_lbs").alias("fat_t1"))


def precision_bands(endpoints: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Unrounded 95% bands of the lean and fat change of every endpoint pair."""
    return endpoints.select(
        "subject_id", "region",
        precision_band(F.col("lean_t0"), F.col("lean_t1"), s.lean_cv, s).alias("lean_band"),
        precision_band(F.col("fat_t0"), F.col("fat_t1"), s.fat_cv, s).alias("fat_band"))


def _pct(num: Column, base: Column) -> Column:
    return F.try_divide(F.lit(100.0) * num, base)


def scan_change_full(endpoints: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Scan change with the unrounded intermediates kept (prefixed ``raw_``)."""
    lean_d = F.col("lean_t1") - F.col("lean_t0")
    fat_d = F.col("fat_t1") - F.col("fat_t0")
    base = endpoints.select(
        "subject_id", "region", "lean_t0", "lean_t1", "fat_t0", "fat_t1",
        lean_d.alias("raw_lean_delta"), fat_d.alias("raw_fat_delta"),
        precision_band(F.col("lean_t0"), F.col("lean_t1"), s.lean_cv, s).alias("raw_lean_band"),
        precision_band(F.col("fat_t0"), F.col("fat_t1"), s.fat_cv, s).alias("raw_fat_band"))
    return base.select(
        "*",
        F.round("raw_lean_delta", 2).alias("lean_delta"),
        F.round("raw_lean_band", 2).alias("lean_delta_band95"),
        (F.abs("raw_lean_delta") > F.col("raw_lean_band")).alias("lean_is_resolvable"),
        F.round("raw_fat_delta", 2).alias("fat_delta"),
        F.round("raw_fat_band", 2).alias("fat_delta_band95"),
        (F.abs("raw_fat_delta") > F.col("raw_fat_band")).alias("fat_is_resolvable"),
        _pct(F.col("raw_lean_delta"), F.col("lean_t0")).alias("raw_lean_pct_change"),
        F.round(_pct(F.col("raw_lean_delta"), F.col("lean_t0")), 2).alias("lean_pct_change"),
        F.round(_pct(F.col("raw_lean_band"), F.col("lean_t0")), 2).alias("lean_pct_band95"),
        F.round(_pct(F.col("raw_fat_delta"), F.col("fat_t0")), 2).alias("fat_pct_change"))


SCAN_CHANGE_COLUMNS = [
    "subject_id", "region", "lean_t0", "lean_t1", "lean_delta", "lean_delta_band95",
    "lean_is_resolvable", "fat_t0", "fat_t1", "fat_delta", "fat_delta_band95", "fat_is_resolvable",
    "lean_pct_change", "lean_pct_band95", "fat_pct_change"]


def scan_change(full: DataFrame) -> DataFrame:
    return full.select(*SCAN_CHANGE_COLUMNS)


def _window_rows(fact: DataFrame) -> DataFrame:
    return fact.filter(F.col("is_analysis_window"))


def energy_reconciliation(fact: DataFrame, change: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Does cumulative energy balance over the window explain the measured fat change?

    One conditional aggregate over the window days, left-joined from each
    subject's whole-body scan change: a subject with no intake days still gets
    a row (count 0, NULL sums).
    """
    intake_day = F.col("intake_kcal").isNotNull()
    protein_day = F.col("protein_g").isNotNull()
    agg = _window_rows(fact).groupBy("subject_id").agg(
        F.count_if(intake_day).alias("n_intake"),
        F.sum(F.when(intake_day, F.col("net_balance_kcal"))).alias("net_sum"),
        F.avg(F.when(protein_day, F.col("protein_g_per_kg"))).alias("mean_ppk"))
    total = change.filter(F.col("region") == "total").select("subject_id", "lean_delta", "fat_delta")
    joined = total.join(agg, "subject_id", "left")
    has_intake = F.coalesce(F.col("n_intake"), F.lit(0)) > 0
    net = F.when(has_intake, F.col("net_sum"))
    implied = net / F.lit(s.kcal_per_lb)
    return joined.select(
        "subject_id",
        F.coalesce(F.col("n_intake"), F.lit(0)).cast("bigint").alias("days_with_intake"),
        F.round(net, 0).alias("cumulative_net_kcal"),
        F.round(implied, 2).alias("implied_fat_change_lbs"),
        F.col("fat_delta").alias("observed_fat_delta_lbs"),
        F.round(F.col("fat_delta") - implied, 2).alias("fat_reconciliation_gap_lbs"),
        F.col("lean_delta").alias("lean_change_unexplained_by_energy_lbs"),
        F.round("mean_ppk", 2).alias("mean_protein_g_per_kg"))


def _total_with_days(change: DataFrame, windows: DataFrame) -> DataFrame:
    total = change.filter(F.col("region") == "total")
    return total.join(windows.select("subject_id", "window_days"), "subject_id", "left")


def lean_decomposition(change: DataFrame, windows: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Split the whole-body lean change into plausible muscle and water.

    The muscle cap is the beginner ceiling over the window's elapsed days; a
    loss is all muscle. Muscle plus water equals the change before rounding.
    """
    d, b = F.col("lean_delta"), F.col("lean_delta_band95")
    cap = F.lit(s.muscle_gain_lb_per_week) * F.col("window_days") / F.lit(7.0)
    muscle = F.least(d, cap)
    water = F.greatest(d - muscle, F.lit(0.0))
    base = _total_with_days(change, windows)
    return base.select(
        "subject_id",
        F.round(d, 2).alias("lean_delta_lbs"), F.round(b, 2).alias("precision_band95_lbs"),
        F.round(cap, 2).alias("max_plausible_newbie_muscle_lbs"),
        F.round(muscle, 2).alias("attributed_real_muscle_lbs"),
        F.round(water, 2).alias("attributed_water_lbs"),
        F.round(water / F.lit(s.lean_lb_per_gallon), 2).alias("water_as_gallons"),
        F.round(d / F.lit(s.lean_lb_per_gallon), 2).alias("whole_delta_as_gallons"),
        F.round(F.try_divide(F.lit(100.0) * water, d), 1).alias("share_explained_by_water_pct"),
        (F.abs(d) > b).alias("clears_noise_floor"))


def lean_decomposition_summary(change: DataFrame, windows: DataFrame,
                               s: Settings = DEFAULT) -> DataFrame:
    """The served lean split, with the muscle cap rounded to 2 decimals before use."""
    d = F.col("lean_delta")
    cap = F.round(F.lit(s.muscle_gain_lb_per_week) * F.col("window_days") / F.lit(7.0), 2)
    muscle = F.least(d, cap)
    water = d - muscle
    base = _total_with_days(change, windows)
    return base.select(
        "subject_id", "lean_delta", "lean_delta_band95",
        muscle.alias("real_muscle_lbs"), F.round(water, 2).alias("water_lbs"),
        F.round(water / F.lit(s.lean_lb_per_gallon), 2).alias("water_gallons"),
        F.round(F.try_divide(F.lit(100.0) * water, d), 0).alias("water_pct"))


def regional_growth_full(full_change: DataFrame, volume: DataFrame) -> DataFrame:
    """Trainable-region lean change beside window volume, unrounded values kept."""
    regional = full_change.filter(F.col("region").isin(TRAINABLE_REGIONS))
    joined = regional.join(volume, ["subject_id", "region"], "left")
    vol = F.coalesce(F.col("volume_lbs"), F.lit(0.0))
    return joined.select(
        "subject_id", "region", "lean_pct_change", "lean_pct_band95",
        F.col("lean_delta").alias("lean_delta_lbs"), F.round(vol, 0).alias("window_volume_lbs"),
        "raw_lean_pct_change", "raw_lean_delta", vol.alias("raw_volume"))


def regional_growth(full: DataFrame) -> DataFrame:
    return full.select("subject_id", "region", "lean_pct_change", "lean_pct_band95",
                       "lean_delta_lbs", "window_volume_lbs")


def mean_tie_rank(value: str) -> Column:
    """Rank within the subject, 1 for the smallest, ties sharing their mean rank.

    NULL values get no rank and are not counted.
    """
    ordered = Window.partitionBy("subject_id", F.col(value).isNull()).orderBy(value)
    ties = Window.partitionBy("subject_id", value)
    rank = F.rank().over(ordered) + (F.count(F.lit(1)).over(ties) - F.lit(1)) / F.lit(2.0)
    return F.when(F.col(value).isNotNull(), rank.cast("double"))


def region_ranks(growth_full: DataFrame) -> DataFrame:
    return growth_full.select(
        "subject_id", "region",
        mean_tie_rank("raw_lean_pct_change").alias("rank_pct"),
        mean_tie_rank("raw_lean_delta").alias("rank_abs"),
        mean_tie_rank("raw_volume").alias("rank_volume"))


def regional_spearman(ranks: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Spearman correlation of window volume with percent and with absolute lean change."""
    return ranks.groupBy("subject_id").agg(
        F.round(guarded_pearson(F.col("rank_volume"), F.col("rank_pct"), s.min_corr_pairs), 3)
        .alias("rho_pct"),
        F.round(guarded_pearson(F.col("rank_volume"), F.col("rank_abs"), s.min_corr_pairs), 3)
        .alias("rho_abs"))


def protein_adherence(fact: DataFrame, windows: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Mean protein per kg over the window days with protein, against the hypertrophy range."""
    low, high = F.lit(s.protein_low_g_per_kg), F.lit(s.protein_high_g_per_kg)
    days = _window_rows(fact).filter(F.col("protein_g").isNotNull())
    agg = days.groupBy("subject_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("protein_g_per_kg").alias("mean"),
        F.count_if(F.col("protein_g_per_kg").between(low, high)).alias("within"))
    joined = windows.select("subject_id").join(agg, "subject_id", "left")
    return joined.select(
        "subject_id", F.round("mean", 2).alias("mean_protein_g_per_kg"),
        low.alias("low"), high.alias("high"),
        F.when(F.col("mean").isNotNull(), F.col("mean").between(low, high)).alias("in_range"),
        F.coalesce(F.col("within"), F.lit(0)).cast("bigint").alias("days_within_range"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("days_logged"))


def load_recovery_corr(fact: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Pearson correlation of daily training volume with each recovery signal.

    Rest days have NULL volume, so only training days pair up.
    """
    v = F.col("total_volume_lbs")
    return _window_rows(fact).groupBy("subject_id").agg(
        *[F.round(guarded_pearson(v, F.col(y), s.min_corr_pairs), 3).alias(name) for y, name in [
            ("resting_hr_bpm", "corr_volume_resting_hr"), ("hrv_sdnn_ms", "corr_volume_hrv"),
            ("sleep_hours", "corr_volume_sleep")]])


def recovery_summary(fact: DataFrame) -> DataFrame:
    """Window day count and mean recovery signals; a mean with no data is 0."""
    return _window_rows(fact).groupBy("subject_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.round(F.coalesce(F.avg("resting_hr_bpm"), F.lit(0.0)), 1).alias("mean_resting_hr"),
        F.round(F.coalesce(F.avg("hrv_sdnn_ms"), F.lit(0.0)), 1).alias("mean_hrv_sdnn"),
        F.round(F.coalesce(F.avg("sleep_hours"), F.lit(0.0)), 2).alias("mean_sleep_hours"))


def volume_efficiency(growth_full: DataFrame) -> DataFrame:
    """Lean mass gained per 1000 lb of window volume, NULL at zero volume."""
    return growth_full.select(
        "subject_id", "region", "lean_delta_lbs", "window_volume_lbs",
        F.round(F.try_divide(F.lit(1000.0) * F.col("lean_delta_lbs"), F.col("raw_volume")), 3)
        .alias("lean_lb_per_1000lb_volume"))


def protein_source_gap(protein: DataFrame, windows: DataFrame) -> DataFrame:
    """How far the device's daily protein exceeds the food log's, on window days with both."""
    w = windows.select("subject_id", "window_start", "window_end")
    both = (protein.filter(F.col("protein_g").isNotNull() & F.col("ah_protein_g").isNotNull())
            .join(w, "subject_id", "inner")
            .filter(F.col("day").between(F.col("window_start"), F.col("window_end"))))
    agg = both.groupBy("subject_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("protein_g").alias("log"),
        F.avg("ah_protein_g").alias("device"))
    joined = w.select("subject_id").join(agg, "subject_id", "left")
    return joined.select(
        "subject_id", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_days"),
        F.round("log", 2).alias("mean_log_g"), F.round("device", 2).alias("mean_device_g"),
        F.round(F.try_divide(F.col("device"), F.col("log")), 2).alias("ratio"))


def window_coverage(fact: DataFrame) -> DataFrame:
    """Logging coverage and mean energy balance over the window."""
    return _window_rows(fact).groupBy("subject_id").agg(
        F.count(F.lit(1)).alias("window_days"),
        F.count_if(F.col("total_working_sets") > 0).alias("lift_days"),
        F.count("intake_kcal").alias("intake_days"),
        F.round(F.avg("tdee_kcal"), 1).alias("mean_tdee_kcal"),
        F.round(F.avg("intake_kcal"), 1).alias("mean_intake_kcal"),
        F.round(F.avg("net_balance_kcal"), 1).alias("mean_net_kcal"))


def bodyfat_band(totals: DataFrame, cuts: DataFrame) -> DataFrame:
    """Band of each whole-body scan's fat % among the five population bands.

    Each cut point is its band's inclusive upper bound.
    """
    j = totals.select("subject_id", "scan_date", "fat_pct").join(
        cuts.select("subject_id", "pct20_bf", "pct40_bf", "pct60_bf", "pct80_bf"),
        "subject_id", "left")
    f = F.col("fat_pct")
    band = (F.when(f.isNull() | F.col("pct20_bf").isNull(), F.lit(None).cast("string"))
            .when(f <= F.col("pct20_bf"), F.lit("below_p20"))
            .when(f <= F.col("pct40_bf"), F.lit("p20_p40"))
            .when(f <= F.col("pct60_bf"), F.lit("p40_p60"))
            .when(f <= F.col("pct80_bf"), F.lit("p60_p80"))
            .otherwise(F.lit("above_p80")))
    return j.select("subject_id", "scan_date", "fat_pct", band.alias("band"))


def subject_overview(reconciliation: DataFrame, change: DataFrame, summary: DataFrame,
                     adherence: DataFrame, bands: DataFrame) -> DataFrame:
    """One row per reconciled subject: scan change, energy, lean split, protein, fat band."""
    total = change.filter(F.col("region") == "total").select(
        "subject_id", F.col("lean_delta").alias("lean_delta_lbs"), "lean_is_resolvable",
        F.col("fat_delta").alias("fat_delta_lbs"))
    latest = bands.groupBy("subject_id").agg(
        F.max_by("band", F.struct("scan_date", "fat_pct")).alias("latest_band"))
    return (
        reconciliation.select("subject_id", "implied_fat_change_lbs", "fat_reconciliation_gap_lbs",
                              "mean_protein_g_per_kg")
        .join(total, "subject_id", "left")
        .join(summary.select("subject_id", "water_pct"), "subject_id", "left")
        .join(adherence.select("subject_id", F.col("in_range").alias("protein_in_range")),
              "subject_id", "left")
        .join(latest, "subject_id", "left")
        .select("subject_id", "lean_delta_lbs", "lean_is_resolvable", "fat_delta_lbs",
                "implied_fat_change_lbs", "fat_reconciliation_gap_lbs", "mean_protein_g_per_kg",
                "water_pct", "protein_in_range", "latest_band")
    )


def weekly_set_volume(mapped: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Working sets and volume per subject, week (starting Monday) and muscle group,
    against the 10–20 weekly sets per muscle of the hypertrophy guideline.

    Unmapped exercises have no muscle group and are left out.
    """
    low, high = F.lit(s.weekly_sets_low), F.lit(s.weekly_sets_high)
    week = F.to_date(F.date_trunc("week", F.col("workout_date")))
    weekly = mapped.filter(F.col("muscle_group").isNotNull()).groupBy(
        "subject_id", week.alias("week_start"), "region", "muscle_group"
    ).agg(F.count(F.lit(1)).alias("working_sets"), F.sum("volume_lbs").alias("volume_lbs"))
    return weekly.select(
        "subject_id", "week_start", "region", "muscle_group", "working_sets", "volume_lbs",
        low.alias("low"), high.alias("high"),
        F.col("working_sets").between(low, high).alias("in_range"))

