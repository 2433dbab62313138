"""Landing raw sources as typed bronze tables, and reading them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bodyledger.plans.models import Bronze
from bodyledger.plans.storage import SnapshotWriter, latest_snapshot, read_table
from bodyledger.schemas import HEALTH_RECORDS_TYPED
from bodyledger.settings import DEFAULT, Settings
from bodyledger.sources.tables import RawTables

# Bronze tables: (source, table name) and the typed query that fills each.
LANDED = [
    ("wearable", "health_records"), ("food", "food_days"), ("food", "calorie_days"),
    ("food", "weights"), ("lifting", "sets"), ("scans", "scan_rows"),
    ("survey", "population_bodycomp"), ("reference", "guideline_targets"),
]
_ATTRIBUTE = {"health_records": "health_records", "food_days": "food_days",
              "calorie_days": "calorie_days", "weights": "weights", "sets": "sets",
              "scan_rows": "scan_rows", "population_bodycomp": "population_bodycomp",
              "guideline_targets": "guideline_targets"}


# Health records are written partitioned by metric, sorted by metric within each
# task so each task keeps one open file per metric; no shuffle is added, so a
# metric holding most of the rows is still spread over every task.


def bronze_write(spark: SparkSession, bronze: Bronze, root: str) -> DataFrame:
    """Land typed health records (one partition per metric), food days, weigh-ins and
    sets as a new bronze snapshot; one row per (table_name, metric) with rows written."""
    writer = SnapshotWriter(spark, root)
    written = writer.write_many({
        "health_records": (bronze.health_records.sortWithinPartitions("metric"), ["metric"]),
        "food_days": bronze.food_days, "weights": bronze.weights, "sets": bronze.sets})
    writer.commit()
    health = written.pop("health_records")
    others = written
    counts = health.groupBy(F.lit("health_records").alias("table_name"), "metric").agg(
        F.count(F.lit(1)).alias("n_rows"))
    for name, df in others.items():
        counts = counts.unionByName(df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), F.lit(None).cast("string").alias("metric"), "n_rows"))
    return counts


def ingest_sources(spark: SparkSession, raw: RawTables, root: str, include_survey: bool = True,
                   s: Settings = DEFAULT) -> DataFrame:
    """Land every raw source as one bronze snapshot; one row per table with its row count."""
    bronze = Bronze(raw, s)
    writer = SnapshotWriter(spark, root)
    landed = [(source, name) for source, name in LANDED
              if include_survey or name != "population_bodycomp"]
    plans = {name: getattr(bronze, _ATTRIBUTE[name]) for _, name in landed}
    plans["health_records"] = (bronze.health_records.sortWithinPartitions("metric"), ["metric"])
    stored = writer.write_many(plans)
    writer.commit()
    written = [(source, name, stored[name]) for source, name in landed]
    counts = None
    for source, name, df in written:
        c = df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(source).alias("source"), F.lit(name).alias("table_name"), "n_rows")
        counts = c if counts is None else counts.unionByName(c)
    return counts


def bronze_scan(spark: SparkSession, root: str, metric: str = "resting_heart_rate") -> DataFrame:
    """One metric of the newest bronze health records, read with the declared schema.

    The filter is on the partition column, so only that metric's folder is read.
    """
    schema = T.StructType([f for f in HEALTH_RECORDS_TYPED.fields if f.name != "metric"]
                          + [T.StructField("metric", T.StringType(), True)])
    df = read_table(spark, root, "health_records", schema)
    return df.filter(F.col("metric") == metric).select(
        *[f.name for f in HEALTH_RECORDS_TYPED.fields])


class StoredBronze:
    """Bronze inputs of the warehouse read from the newest bronze snapshot.

    Subjects and the two seed lookups are read from the raw tables, as they are
    not landed through bronze.
    """

    def __init__(self, spark: SparkSession, bronze_root: str, raw: RawTables):
        self.spark = spark
        # Resolved once, so that a build never mixes tables of two snapshots.
        self.snapshot = latest_snapshot(spark, bronze_root)
        self.raw = raw

    def _t(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.snapshot}/{name}")

    @property
    def health_records(self) -> DataFrame:
        return self._t("health_records").select(*[f.name for f in HEALTH_RECORDS_TYPED.fields])

    @property
    def food_days(self) -> DataFrame:
        return self._t("food_days")

    @property
    def weights(self) -> DataFrame:
        return self._t("weights")

    @property
    def sets(self) -> DataFrame:
        return self._t("sets")

    @property
    def scan_rows(self) -> DataFrame:
        return self._t("scan_rows")

    @property
    def population_bodycomp(self) -> DataFrame:
        return self._t("population_bodycomp")

    @property
    def subjects(self) -> DataFrame:
        return self.raw.subjects

    @property
    def exercise_map(self) -> DataFrame:
        return self.raw.exercise_map

    @property
    def bodyfat_chart(self) -> DataFrame:
        return self.raw.bodyfat_chart
