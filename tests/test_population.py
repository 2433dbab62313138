"""Population percentiles on respondents with many equal values."""

from __future__ import annotations

from bodyledger.operators.population import survey_bodyfat_percentiles


def test_percentiles_of_tied_values_are_the_closest_ones(spark):
    fat = [20.0] * 30 + [25.0] * 28 + [30.0] * 5 + [35.0] * 37
    people = spark.createDataFrame([("male", 30.0, x) for x in fat], "sex string, age_years double, total_body_fat_pct double")
    chart = spark.createDataFrame([("male", 18, 39), ("female", 18, 39)], "sex string, age_min int, age_max int")
    # At or below: 30, 58, 63 and 100 of 100 respondents.
    assert [tuple(r) for r in survey_bodyfat_percentiles(people, chart).collect()] == [("male", 18, 39, 100, 20.0, 20.0, 25.0, 30.0)]
