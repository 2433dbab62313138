"""Fixed reference tables: guideline ranges, trainable regions and the two seed lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bodyledger.settings import DEFAULT, Settings

TRAINABLE_REGIONS = ["arms", "legs", "trunk"]


def guideline_targets(spark: SparkSession, s: Settings = DEFAULT) -> DataFrame:
    """The five exercise-science guideline ranges that results are held against."""
    rows = [
        ("protein_intake", "muscle_hypertrophy", s.protein_low_g_per_kg, s.protein_high_g_per_kg, "g/kg/day"),
        ("protein_intake", "general_active_adult", 1.2, 1.6, "g/kg/day"),
        ("resistance_sets_per_muscle", "hypertrophy_weekly", s.weekly_sets_low, s.weekly_sets_high, "sets/week"),
        ("rep_range", "hypertrophy", 6.0, 12.0, "reps"),
        ("weight_change_rate", "lean_gain_recommended_max", 0.25, 0.5, "lb/week"),
    ]
    return spark.createDataFrame(rows, "metric string, context string, low double, high double, unit string")


def region_dim(exercise_map: DataFrame) -> DataFrame:
    """The three trainable regions, described by the muscle groups that the exercise lookup trains in them."""
    groups = exercise_map.groupBy("region").agg(
        F.array_join(F.array_sort(F.collect_set("muscle_group")), ", ").alias("description"))
    regions = exercise_map.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, TRAINABLE_REGIONS))).alias("region"))
    return regions.join(groups, "region", "left")


def exercise_dim(exercise_map: DataFrame) -> DataFrame:
    """Exercise-to-region lookup, values unchanged; lookups match names exactly."""
    return exercise_map.select("exercise_name", "region", "muscle_group")


def bodyfat_percentile_dim(bodyfat_chart: DataFrame) -> DataFrame:
    """Population body-fat percentile chart, values unchanged."""
    return bodyfat_chart.select(
        "sex", "age_min", "age_max", "pct20_bf", "pct40_bf", "pct60_bf", "pct80_bf", "source")


def normalised_sex(c) -> F.Column:
    """'male'/'female' from free-text sex: trimmed, lower-cased, 'm'/'f' expanded."""
    t = F.lower(F.trim(c))
    return (F.when(t.isin("male", "m"), F.lit("male"))
            .when(t.isin("female", "f"), F.lit("female")))
