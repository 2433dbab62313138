"""The joins that are not plain equi-joins: as-of weight, exercise mapping, chart lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bodyledger.sources.reference import normalised_sex


def asof_weight(food_days: DataFrame, weights: DataFrame) -> DataFrame:
    """Each food-log day with the latest weigh-in on or before it, however old.

    A backward as-of join written as a union and a running ``last``: days are
    already one row per subject and date, so each subject's window holds at most
    two rows per calendar day. On a day with several readings the highest one
    wins, so the result is repeatable.
    """
    daily_weight = weights.groupBy("subject_id", "log_date").agg(
        F.max("weight_lbs").alias("w"))
    sides = (
        daily_weight.select("subject_id", "log_date", "w", F.lit(0).alias("side"))
        .unionByName(food_days.select("subject_id", "log_date", F.lit(None).cast("double").alias("w"),
                                      F.lit(1).alias("side")))
    )
    running = (Window.partitionBy("subject_id").orderBy("log_date", "side")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (
        sides.withColumn("weight_lbs", F.last("w", ignorenulls=True).over(running))
        .filter(F.col("side") == 1)
        .select("subject_id", "log_date", "weight_lbs")
    )


def mapped_sets(sets_with_volume: DataFrame, exercise_dim: DataFrame) -> DataFrame:
    """Working sets with their body region and muscle group; unmapped sets keep NULLs.

    Names match exactly (case, spaces and Unicode all matter).
    """
    lookup = exercise_dim.select("exercise_name", "region", "muscle_group")
    return (
        sets_with_volume.filter(~F.col("is_warmup"))
        .join(lookup, "exercise_name", "left")
        .select("subject_id", "workout_date", "exercise_name", "volume_lbs", "reps", "region",
                "muscle_group")
    )


def percentile_cuts(subjects: DataFrame, chart: DataFrame) -> DataFrame:
    """Each subject's body-fat percentile cut points for its sex and age band.

    A range lookup: equi-join on sex with an age-between condition against the
    small chart. Subjects with no sex, age or band give no row.
    """
    people = subjects.select("subject_id", normalised_sex(F.col("sex")).alias("sex"), "age_years") \
        .filter(F.col("sex").isNotNull() & F.col("age_years").isNotNull())
    c = chart.select("sex", "age_min", "age_max", "pct20_bf", "pct40_bf", "pct60_bf", "pct80_bf")
    matched = people.join(
        c, (people["sex"] == c["sex"])
        & people["age_years"].between(c["age_min"], c["age_max"]), "inner")
    # A chart with overlapping bands would match twice; keep the youngest band.
    best = matched.groupBy(people["subject_id"]).agg(
        F.min_by(F.struct(c["sex"].alias("sex"), "age_min", "age_max", "pct20_bf", "pct40_bf",
                          "pct60_bf", "pct80_bf"), c["age_min"]).alias("b"))
    return best.select("subject_id", "b.*")
