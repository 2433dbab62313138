"""Access to the raw landed tables, always with their declared schemas."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from bodyledger.schemas import RAW


class RawTables:
    """The raw tables under one folder, as ``<root>/<name>.parquet``.

    Reading goes through a declared schema; Catalyst prunes columns and pushes
    filters into the Parquet scan for whatever a job actually uses.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(RAW[name]).parquet(f"{self.root}/{name}.parquet")

    @cached_property
    def subjects(self) -> DataFrame:
        return self.read("subjects")

    @cached_property
    def health_records(self) -> DataFrame:
        return self.read("health_records")

    @cached_property
    def food_log(self) -> DataFrame:
        return self.read("food_log")

    @cached_property
    def calorie_summary(self) -> DataFrame:
        return self.read("calorie_summary")

    @cached_property
    def weigh_ins(self) -> DataFrame:
        return self.read("weigh_ins")

    @cached_property
    def lift_sets(self) -> DataFrame:
        return self.read("lift_sets")

    @cached_property
    def scan_pages(self) -> DataFrame:
        return self.read("scan_pages")

    @cached_property
    def scan_results(self) -> DataFrame:
        return self.read("scan_results")

    @cached_property
    def exercise_map(self) -> DataFrame:
        return self.read("exercise_map")

    @cached_property
    def bodyfat_chart(self) -> DataFrame:
        return self.read("bodyfat_chart")

    @cached_property
    def survey_people(self) -> DataFrame:
        return self.read("survey_people")

    @cached_property
    def survey_dxa(self) -> DataFrame:
        return self.read("survey_dxa")
