"""Daily models per (subject_id, day) and the contract-checked daily fact table.

Each daily model is one aggregation keyed by (subject_id, day): partial
aggregation happens map-side, so a subject with a huge share of the raw
records still shuffles only one row per day and metric. Inputs that would be
joined with a full outer join are instead unioned and aggregated once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bodyledger.operators.joins import asof_weight
from bodyledger.settings import DEFAULT, Settings
from bodyledger.sources.reference import TRAINABLE_REGIONS



def food_days(entries: DataFrame) -> DataFrame:
    """Daily food-log totals; an all-NULL sum is 0, the count includes every kept entry."""
    return entries.groupBy("subject_id", "log_date").agg(
        F.round(F.coalesce(F.sum("cal"), F.lit(0.0)), 1).alias("food_calories"),
        F.round(F.coalesce(F.sum("protein"), F.lit(0.0)), 1).alias("protein_g"),
        F.count(F.lit(1)).alias("n_entries"))


def daily_device(records: DataFrame) -> DataFrame:
    """Every device signal per (subject_id, day) in one pass over the typed records.

    Quantity samples are dated by the local date written in their start time,
    sleep segments by their start date; both come from the same records, so one
    filter and one aggregation (combined map-side) serve energy, protein and
    recovery alike, and the records are read and shuffled once.
    """
    from bodyledger.operators.staging import (
        ASLEEP_PREFIX, QUANTITY_METRICS, segment_minutes)

    metric = F.col("metric")
    is_sample = (metric.isin(QUANTITY_METRICS) & F.col("value_num").isNotNull()
                 & F.col("local_date").isNotNull())
    is_sleep = ((metric == "sleep") & F.col("start_ts").isNotNull() & F.col("end_ts").isNotNull())
    value = F.col("value_num")

    def sample(m: str) -> F.Column:
        return F.when(is_sample & (metric == m), value)

    asleep = F.when(is_sleep & F.col("value_str").startswith(ASLEEP_PREFIX), segment_minutes())
    needed = metric.isin(*QUANTITY_METRICS, "sleep")
    signals = F.struct(
        F.sum(sample("active_energy")).alias("active_kcal"),
        F.sum(sample("basal_energy")).alias("basal_kcal"),
        F.sum(sample("dietary_protein")).alias("ah_protein_g"),
        F.avg(sample("resting_heart_rate")).alias("resting_hr_bpm"),
        F.avg(sample("hrv_sdnn")).alias("hrv_sdnn_ms"),
        F.sum(asleep).alias("asleep_minutes"),
        F.count_if(is_sample & metric.isin("active_energy", "basal_energy")).alias("n_burn"),
        F.count_if((is_sample & metric.isin("resting_heart_rate", "hrv_sdnn")) | is_sleep)
        .alias("n_recovery"),
    )
    # All signals travel as one struct column: a model that reads only some of
    # them still plans the identical aggregate, so energy, protein and recovery
    # share one exchange instead of each re-reading the records.
    return (records.filter(needed).filter(is_sample | is_sleep)
            .groupBy("subject_id", F.col("local_date").alias("day"))
            .agg(signals.alias("d"))
            .select("subject_id", "day", "d.*"))


def daily_energy(device: DataFrame, food: DataFrame) -> DataFrame:
    """Device burn against food-log intake, one row per day with any of them.

    tdee counts missing burn as 0 (a food-only day is all surplus); net balance
    is NULL without intake. Both sides are already one row per (subject_id,
    day), so the full join needs no further shuffle of either.
    """
    burn = device.filter(F.col("n_burn") > 0).select("subject_id", "day", "active_kcal",
                                                     "basal_kcal")
    intake = food.select("subject_id", F.col("log_date").alias("day"),
                         F.col("food_calories").alias("intake_kcal"))
    days = burn.join(intake, ["subject_id", "day"], "full")
    tdee = F.coalesce(F.col("active_kcal"), F.lit(0.0)) + F.coalesce(F.col("basal_kcal"), F.lit(0.0))
    return days.select(
        "subject_id", "day", "active_kcal", "basal_kcal", tdee.alias("tdee_kcal"), "intake_kcal",
        (F.col("intake_kcal") - tdee).alias("net_balance_kcal"))


def daily_protein(food: DataFrame, weights: DataFrame, device: DataFrame,
                  s: Settings = DEFAULT) -> DataFrame:
    """Food-log protein per kg of the latest body weight, with the device's daily
    protein total beside it as a cross-check."""
    weight = asof_weight(food, weights)
    per_kg = F.round(F.try_divide(F.col("protein_g"), F.col("weight_lbs") / F.lit(s.lb_per_kg)), 2)
    return (
        food.join(weight, ["subject_id", "log_date"], "left")
        .withColumnRenamed("log_date", "day")
        .join(device.select("subject_id", "day", "ah_protein_g"), ["subject_id", "day"], "left")
        .select("subject_id", "day", "protein_g", "n_entries", "weight_lbs",
                per_kg.alias("protein_g_per_kg"), "ah_protein_g")
    )


def daily_recovery(device: DataFrame) -> DataFrame:
    """Mean resting heart rate and HRV, and asleep time, per day.

    Only asleep segments add minutes, so a night of in-bed or awake segments
    alone has a row with NULL sleep.
    """
    return device.filter(F.col("n_recovery") > 0).select(
        "subject_id", "day", "resting_hr_bpm", "hrv_sdnn_ms", "asleep_minutes",
        F.round(F.col("asleep_minutes") / F.lit(60.0), 2).alias("sleep_hours"))


def daily_training_volume(mapped: DataFrame) -> DataFrame:
    """Working-set volume, set count and reps per day and region (NULL region included)."""
    return mapped.groupBy("subject_id", "workout_date", "region").agg(
        F.sum("volume_lbs").alias("volume_lbs"), F.count(F.lit(1)).alias("working_sets"),
        F.sum("reps").alias("total_reps"))


def volume_pivot(mapped: DataFrame) -> DataFrame:
    """Training volume per day with one column per trainable region.

    Computed straight from the mapped sets in one aggregation: a region column
    is NULL when that region was not trained that day; totals include the NULL
    (unmapped) region.
    """
    regions = {
        f"{r}_volume_lbs": F.sum(F.when(F.col("region") == r, F.col("volume_lbs"))).alias(
            f"{r}_volume_lbs") for r in TRAINABLE_REGIONS}
    return mapped.groupBy("subject_id", F.col("workout_date").alias("day")).agg(
        *regions.values(), F.sum("volume_lbs").alias("total_volume_lbs"),
        F.count(F.lit(1)).alias("total_working_sets"))


def window_volume(training: DataFrame, windows: DataFrame) -> DataFrame:
    """In-window volume for each trainable region of each subject with a window; 0 if untrained."""
    w = windows.select("subject_id", "window_start", "window_end")
    trained = (
        training.filter(F.col("region").isin(TRAINABLE_REGIONS))
        .join(w, "subject_id", "inner")
        .filter(F.col("workout_date").between(F.col("window_start"), F.col("window_end")))
        .groupBy("subject_id", "region").agg(F.sum("volume_lbs").alias("volume_lbs"))
    )
    grid = w.select("subject_id", F.explode(F.array(*[F.lit(r) for r in TRAINABLE_REGIONS]))
                    .alias("region"))
    return grid.join(trained, ["subject_id", "region"], "left").select(
        "subject_id", "region", F.coalesce(F.col("volume_lbs"), F.lit(0.0)).alias("volume_lbs"))


def calendar_days(energy: DataFrame, windows: DataFrame) -> DataFrame:
    """Gap-free calendar per subject from its first to its last energy day."""
    span = energy.groupBy("subject_id").agg(F.min("day").alias("d0"), F.max("day").alias("d1"))
    days = span.select("subject_id", F.explode(F.sequence("d0", "d1")).alias("day"))
    w = windows.select("subject_id", "window_start", "window_end")
    flag = F.coalesce(F.col("day").between(F.col("window_start"), F.col("window_end")), F.lit(False))
    return days.join(w, "subject_id", "left").select(
        "subject_id", "day", F.year("day").alias("year"), F.month("day").alias("month"),
        F.date_format("day", "EEEE").alias("day_of_week"), flag.alias("is_analysis_window"))


def daily_fact(device: DataFrame, food: DataFrame, weights: DataFrame, pivot: DataFrame,
               windows: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """The daily fact table: every calendar day of each subject's energy span.

    Built in one pass so each input is read and shuffled once. The per-day
    device, food and training aggregates are already partitioned by
    (subject_id, day) and full-join without a further shuffle. One window per
    subject (one row per observed day or weigh-in day, so bounded by the
    calendar) then carries the latest weight forward, finds the span from the
    first to the last energy day and the next observed day; each observed day
    expands into itself plus the empty days up to the next one. Equals the
    calendar left-joined to the energy, protein, recovery and volume models:
    only total_working_sets is filled (with 0), and columns come out in
    contract order with their natural types, nothing cast.
    """
    key = ["subject_id", "day"]
    meals = food.select("subject_id", F.col("log_date").alias("day"),
                        F.col("food_calories").alias("intake_kcal"), "protein_g",
                        F.lit(True).alias("has_food"))
    observed = (device.select(*key, "active_kcal", "basal_kcal", "n_burn", "resting_hr_bpm",
                              "hrv_sdnn_ms", "asleep_minutes")
                .join(meals, key, "full").join(pivot, key, "full")
                .withColumn("side", F.lit(1)))
    weigh_days = weights.groupBy("subject_id", F.col("log_date").alias("day")).agg(
        F.max("weight_lbs").alias("reading")).withColumn("side", F.lit(0))
    rows = observed.unionByName(weigh_days, allowMissingColumns=True)

    energy_day = (F.col("side") == 1) & ((F.coalesce(F.col("n_burn"), F.lit(0)) > 0)
                                          | F.coalesce(F.col("has_food"), F.lit(False)))
    subject = Window.partitionBy("subject_id")
    ordered = subject.orderBy("day", "side")
    rows = rows.withColumns({
        "weight_asof": F.last("reading", ignorenulls=True).over(
            ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        "d0": F.min(F.when(energy_day, F.col("day"))).over(subject),
        "d1": F.max(F.when(energy_day, F.col("day"))).over(subject),
        "energy_day": energy_day,
    })
    # Without the weigh-ins the next row is the next observed day: one linear pass, same partitioning.
    rows = rows.filter(F.col("side") == 1).withColumn("next_day", F.lead("day").over(ordered))
    span = rows.filter(F.col("day").between(F.col("d0"), F.col("d1")))
    last_day = F.least(F.coalesce(F.date_sub("next_day", 1), F.col("d1")), F.col("d1"))
    days = span.withColumn("cal_day", F.explode(F.sequence(F.col("day"), last_day)))

    def today(c: F.Column) -> F.Column:
        return F.when(F.col("cal_day") == F.col("day"), c)

    has_food = F.coalesce(F.col("has_food"), F.lit(False))
    tdee = F.when(F.col("energy_day"), F.coalesce(F.col("active_kcal"), F.lit(0.0))
                  + F.coalesce(F.col("basal_kcal"), F.lit(0.0)))
    weight = F.when(has_food, F.col("weight_asof"))
    per_kg = F.round(F.try_divide(F.col("protein_g"), weight / F.lit(s.lb_per_kg)), 2)
    w = windows.select("subject_id", "window_start", "window_end")
    flag = F.coalesce(F.col("cal_day").between(F.col("window_start"), F.col("window_end")),
                      F.lit(False))
    return days.join(w, "subject_id", "left").select(
        "subject_id", F.col("cal_day").alias("day"), flag.alias("is_analysis_window"),
        today(F.col("active_kcal")).alias("active_kcal"),
        today(F.col("basal_kcal")).alias("basal_kcal"),
        today(tdee).alias("tdee_kcal"),
        today(F.col("intake_kcal")).alias("intake_kcal"),
        today(F.col("intake_kcal") - tdee).alias("net_balance_kcal"),
        today(F.col("protein_g")).alias("protein_g"),
        today(per_kg).alias("protein_g_per_kg"),
        today(weight).alias("weight_lbs"),
        today(F.col("resting_hr_bpm")).alias("resting_hr_bpm"),
        today(F.col("hrv_sdnn_ms")).alias("hrv_sdnn_ms"),
        today(F.round(F.col("asleep_minutes") / F.lit(60.0), 2)).alias("sleep_hours"),
        today(F.col("arms_volume_lbs")).alias("arms_volume_lbs"),
        today(F.col("legs_volume_lbs")).alias("legs_volume_lbs"),
        today(F.col("trunk_volume_lbs")).alias("trunk_volume_lbs"),
        today(F.col("total_volume_lbs")).alias("total_volume_lbs"),
        F.coalesce(today(F.col("total_working_sets")), F.lit(0)).alias("total_working_sets"),
    )


def observed_days(samples: DataFrame, sleep: DataFrame, food: DataFrame) -> DataFrame:
    """Distinct days any energy or recovery input covers, per subject."""
    covered = samples.filter(
        F.col("metric").isin("active_energy", "basal_energy", "resting_heart_rate", "hrv_sdnn")
    ).select("subject_id", "day")
    return (covered.unionByName(sleep.select("subject_id", F.col("sleep_date").alias("day")))
            .unionByName(food.select("subject_id", F.col("log_date").alias("day")))
            .filter(F.col("day").isNotNull())
            .distinct())
