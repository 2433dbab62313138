"""Food, calorie-summary, weight and lifting logs, typed from their CSV cells.

Every cell arrives as text exactly as the export wrote it; a column absent from
a subject's file is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bodyledger.functions.parsing import parse_mdy_date, parse_naive_time, parse_number


def food_line_kept() -> Column:
    """Whether a food-log line isn't marked as deleted."""
    deleted = F.trim(F.col("deleted"))
    return (F.col("deleted").isNull() | deleted.rlike(r"^[+-]?0+$")
            | (F.lower(deleted) == F.lit("false")))


def weigh_in_kept() -> Column:
    """Whether a weigh-in isn't marked as deleted."""
    return ~F.lower(F.col("deleted")).eqNullSafe(F.lit("true"))


def food_entries(food_log: DataFrame) -> DataFrame:
    """Kept food-log lines with a date, calories and protein.

    A line is kept when its Deleted column was absent (NULL) or, trimmed, is an
    integer zero or 'false' in any case; '', '1' and 'true' drop it. Undated
    lines are dropped; unparseable numbers are NULL. Repeated lines stay.
    """
    log_date = parse_mdy_date("entry_date")
    return (
        food_log.filter(food_line_kept())
        .select("subject_id", log_date.alias("log_date"),
                parse_number("calories").alias("cal"), parse_number("protein_g").alias("protein"))
        .filter(F.col("log_date").isNotNull())
    )


def calorie_days(calorie_summary: DataFrame) -> DataFrame:
    """Daily calorie summaries; an absent, empty or unparseable number counts as 0."""
    def zero_default(c: str):
        return F.coalesce(parse_number(c), F.lit(0.0)).alias(c)

    return (
        calorie_summary.select(
            "subject_id", parse_mdy_date("summary_date").alias("log_date"),
            zero_default("food_cals"), zero_default("exercise_cals"), zero_default("budget_cals"))
        .filter(F.col("log_date").isNotNull())
    )


def weight_readings(weigh_ins: DataFrame) -> DataFrame:
    """Weigh-ins not marked deleted ('true' in any case), with a date and a weight."""
    return (
        weigh_ins.filter(weigh_in_kept())
        .select("subject_id", parse_mdy_date("entry_date").alias("log_date"),
                parse_number("weight").alias("weight_lbs"))
        .filter(F.col("log_date").isNotNull() & F.col("weight_lbs").isNotNull())
    )


def workout_sets(lift_sets: DataFrame) -> DataFrame:
    """One typed row per lifting set with a valid start time.

    Names lose outer double quotes only; weight and reps default to 0; rpe stays
    NULL when empty; set order stays text.
    """
    return (
        lift_sets.select(
            "subject_id",
            parse_naive_time("performed_at").alias("performed_at"),
            F.btrim("workout_name", F.lit('"')).alias("workout_name"),
            F.btrim("exercise_name", F.lit('"')).alias("exercise_name"),
            "set_order",
            F.coalesce(parse_number("weight"), F.lit(0.0)).alias("weight_lbs"),
            F.coalesce(parse_number("reps"), F.lit(0.0)).alias("reps"),
            parse_number("rpe").alias("rpe"),
        )
        .filter(F.col("performed_at").isNotNull())
    )
