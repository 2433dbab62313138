"""Population yardsticks computed from survey respondents.

Respondents are reduced to counts per distinct value or to a mergeable quantile
sketch before a band comes together in one task, and no subject is paired with
individual respondents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Quantile sketch accuracy: rank error at most n / ACCURACY.
ACCURACY = 10_000
# Number of evenly spaced quantiles kept per band to place a subject in it.
CDF_POINTS = 1_000


def _respondents_in_bands(population: DataFrame, chart: DataFrame) -> DataFrame:
    people = population.filter(
        F.col("sex").isNotNull() & F.col("age_years").isNotNull()
        & F.col("total_body_fat_pct").isNotNull())
    bands = chart.select("sex", "age_min", "age_max")
    return people.join(
        bands, (people["sex"] == bands["sex"])
        & people["age_years"].between(bands["age_min"], bands["age_max"]), "inner"
    ).select(bands["sex"], "age_min", "age_max", "total_body_fat_pct")


def survey_bodyfat_percentiles(population: DataFrame, chart: DataFrame) -> DataFrame:
    """Body-fat 20/40/60/80th percentiles per chart band (sex and inclusive age range).

    A percentile is the respondents' value at or below which the share of the
    band comes closest to it; of equally close values the lower one. Respondents
    are counted per distinct value first, so many equal values are one row.
    """
    band = ["sex", "age_min", "age_max"]
    values = _respondents_in_bands(population, chart).groupBy(*band, "total_body_fat_pct").agg(F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy(*band)
    counted = values.withColumns({
        "at_or_below": F.sum("n").over(group.orderBy("total_body_fat_pct")),
        "total": F.sum("n").over(group),
    })
    value = F.col("total_body_fat_pct")
    return counted.groupBy(*band).agg(
        F.first("total").alias("n_respondents"),
        *[F.min_by(value, F.struct(F.abs(F.col("at_or_below") * 100 - F.col("total") * p), value)).alias(f"p{p}")
          for p in (20, 40, 60, 80)])


def subject_population_rank(totals: DataFrame, cuts: DataFrame, population: DataFrame,
                            chart: DataFrame) -> DataFrame:
    """Share of same-sex, same-band respondents at or below each subject's latest fat %.

    Each band is summarised by ``CDF_POINTS`` evenly spaced quantiles (a fixed
    size per band, so the summary can be broadcast); the share is the fraction
    of those quantiles at or below the subject's value, within 1/CDF_POINTS
    plus the sketch error of the exact fraction.
    """
    latest = totals.groupBy("subject_id").agg(
        F.max_by(F.struct("scan_date", "fat_pct"), F.struct("scan_date", "fat_pct")).alias("s"))
    latest = latest.select("subject_id", F.col("s.scan_date").alias("scan_date"),
                           F.col("s.fat_pct").alias("fat_pct"))
    qs = [i / CDF_POINTS for i in range(1, CDF_POINTS + 1)]
    summary = _respondents_in_bands(population, chart).groupBy("sex", "age_min").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("total_body_fat_pct", qs, ACCURACY).alias("cdf"))
    placed = latest.join(cuts.select("subject_id", "sex", "age_min"), "subject_id", "inner") \
        .join(summary, ["sex", "age_min"], "left")
    share = F.size(F.filter("cdf", lambda q: q <= F.col("fat_pct"))) / F.lit(float(CDF_POINTS))
    return placed.select(
        "subject_id", "scan_date", "fat_pct",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_reference"),
        F.when(F.col("n") > 0, share).alias("share_at_or_below"))
