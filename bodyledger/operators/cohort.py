"""Questions about the whole cohort: one value for each subject, then figures across subjects.

Everything across subjects is a sum that Spark combines before it shuffles, so
the size of the cohort doesn't matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bodyledger.functions.measures import guarded_pearson
from bodyledger.settings import DEFAULT, Settings
from bodyledger.sources.reference import TRAINABLE_REGIONS

#: Values this close count as equal.
SAME = 1e-9


def rescanned(endpoints: DataFrame) -> DataFrame:
    """Subjects whose first and last scan lie on different days."""
    return endpoints.where("t0 < t1").select("subject_id").distinct()


def _line(x: Column, y: Column, fewest: int) -> tuple[Column, Column]:
    """Slope and intercept of the least-squares line of y on x, as aggregates; NULL for few pairs or constant x."""
    usable = (F.count(x) >= fewest) & (F.min(x) < F.max(x))
    # Equal y give exactly 0, not what rounding leaves of it.
    level = F.min(y) == F.max(y)
    slope = F.when(level, F.lit(0.0)).otherwise(F.try_divide(F.regr_sxy(y, x), F.regr_sxx(y, x)))
    return F.when(usable, slope), F.when(usable, F.when(level, F.min(y)).otherwise(F.avg(y) - slope * F.avg(x)))


def cohort_associations(reconciliation: DataFrame, growth: DataFrame, change: DataFrame, endpoints: DataFrame,
                        s: Settings = DEFAULT) -> DataFrame:
    """Do energy balance, protein and training volume go with the measured changes, across subjects?

    One row for each association, even without subjects: ``energy_fat`` (implied
    and observed fat change), ``protein_lean`` (mean protein per kg and lean
    change) and ``volume_lean_<region>`` (window volume and lean change in
    percent). Only subjects with two scan dates and both values count.
    ``n_resolvable`` are those whose change exceeds the scans' error. Correlation
    and line are NULL for fewer than three subjects or constant x; constant y has
    no correlation and slope 0.
    """
    twice = rescanned(endpoints)
    resolvable = change.select("subject_id", "region", "lean_is_resolvable", "fat_is_resolvable")

    def pair(name: Column, x: str, y: str, sure: str) -> Column:
        return F.struct(name.alias("association"), F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"),
                        F.col(sure).alias("sure"))

    whole = reconciliation.join(resolvable.where("region = 'total'"), "subject_id").join(twice, "subject_id", "left_semi").select(
        F.explode(F.array(
            pair(F.lit("energy_fat"), "implied_fat_change_lbs", "observed_fat_delta_lbs", "fat_is_resolvable"),
            pair(F.lit("protein_lean"), "mean_protein_g_per_kg", "lean_change_unexplained_by_energy_lbs", "lean_is_resolvable"))).alias("p"))
    by_region = growth.join(resolvable, ["subject_id", "region"]).join(twice, "subject_id", "left_semi").select(
        pair(F.concat(F.lit("volume_lean_"), F.col("region")), "window_volume_lbs", "lean_pct_change", "lean_is_resolvable").alias("p"))
    pairs = whole.union(by_region).select("p.*").where("x is not null and y is not null")
    slope, intercept = _line(F.col("x"), F.col("y"), s.min_corr_pairs)
    found = pairs.groupBy("association").agg(
        F.count("*").alias("n_subjects"), F.count_if("sure").alias("n_resolvable"),
        F.round(guarded_pearson(F.col("x"), F.col("y"), s.min_corr_pairs), 3).alias("r"),
        slope.alias("slope"), intercept.alias("intercept"))
    names = ["energy_fat", "protein_lean", *(f"volume_lean_{region}" for region in TRAINABLE_REGIONS)]
    every = reconciliation.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, names))).alias("association"))
    return every.join(found, "association", "left").select(
        "association", *(F.coalesce(n, F.lit(0)).alias(n) for n in ("n_subjects", "n_resolvable")), "r", "slope", "intercept")


def cohort_report(change: DataFrame, endpoints: DataFrame, cuts: DataFrame, min_subjects: int = 5) -> DataFrame:
    """Mean scan change of each sex, age band and region, with the error of the mean, fit to be published.

    Groups of fewer than ``min_subjects`` subjects are left out, so no figure
    tells of one person. The bands are 95 % bands: the subjects' errors are
    independent, so their squares add up.
    """
    if min_subjects < 2:
        raise ValueError("a group of one would publish a person's data")
    people = cuts.select("subject_id", "sex", "age_min", "age_max")
    rows = change.join(rescanned(endpoints), "subject_id", "left_semi").join(people, "subject_id")
    n = F.count("*")

    def band(column: str) -> Column:
        return F.round(F.sqrt(F.sum(F.col(column) * F.col(column))) / n, 2)

    return rows.groupBy("sex", "age_min", "age_max", "region").agg(
        n.alias("n_subjects"), F.count_if("lean_is_resolvable").alias("n_lean_resolvable"),
        F.count_if("fat_is_resolvable").alias("n_fat_resolvable"),
        F.round(F.avg("lean_delta"), 2).alias("mean_lean_delta_lbs"), band("lean_delta_band95").alias("mean_lean_band95_lbs"),
        F.round(F.avg("fat_delta"), 2).alias("mean_fat_delta_lbs"), band("fat_delta_band95").alias("mean_fat_band95_lbs"),
    ).where(F.col("n_subjects") >= min_subjects)


def protein_lean_windows(protein: DataFrame, change: DataFrame, endpoints: DataFrame, s: Settings = DEFAULT,
                         days: int = 7) -> DataFrame:
    """Does protein intake in some week between two scans go with the lean change, across subjects?

    Window d holds the ``days`` dates from the first scan's date plus d on, if
    they end by the last scan. A subject's intake in it is the mean over the
    dates with a known protein per kg; dates without one don't stretch the
    window. Correlation and slope are NULL for fewer than three subjects or if
    all intakes or all changes are equal.
    """
    subjects = endpoints.where("region = 'total' and t0 < t1").select("subject_id", "t0", "t1").join(
        change.where("region = 'total' and lean_pct_change is not null").select("subject_id", F.col("lean_pct_change").alias("y")), "subject_id")
    day = F.date_diff("day", "t0")
    last = F.least(day, F.date_diff("t1", "t0") - (days - 1))
    first = F.greatest(day - (days - 1), F.lit(0))
    # Each date counts in the windows that hold it, so no window needs a row for a date without food.
    held = protein.where("protein_g_per_kg is not null").select("subject_id", "day", "protein_g_per_kg").join(subjects, "subject_id").where(
        F.col("day").between(F.col("t0"), F.col("t1")) & (first <= last))
    weeks = held.select("subject_id", "y", "protein_g_per_kg", F.explode(F.sequence(first, last)).alias("first_day"))
    each = weeks.groupBy("first_day", "subject_id").agg(F.avg("protein_g_per_kg").alias("x"), F.first("y").alias("y"))
    x, y = F.col("x"), F.col("y")
    varied = (F.max(x) - F.min(x) > SAME) & (F.max(y) - F.min(y) > SAME)
    slope, _ = _line(x, y, s.min_corr_pairs)
    in_range = x.between(s.protein_low_g_per_kg - SAME, s.protein_high_g_per_kg + SAME)
    return each.groupBy("first_day").agg(
        F.count("*").alias("n_subjects"), F.avg(x).alias("mean_g_per_kg"), F.avg(in_range.cast("int")).alias("share_in_range"),
        F.when(varied, F.round(guarded_pearson(x, y, s.min_corr_pairs), 3)).alias("r"),
        F.when(varied, F.round(slope, 3)).alias("slope"))
