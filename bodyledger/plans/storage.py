"""Snapshot storage: every write lands in a new folder, and readers take the newest.

A table set is written under ``<root>/<run_id>/<table>`` and then marked with
``<root>/<run_id>/committed``. Readers resolve the newest committed run, so a
rewrite replaces what readers see all at once, a failed run is never visible,
and nothing is deleted: earlier snapshots stay until an operator prunes them.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from bodyledger.session import new_run_id

COMMIT_MARKER = "committed"


class NoSnapshot(LookupError):
    pass


def latest_snapshot(spark: SparkSession, root: str) -> str:
    """Path of the newest committed snapshot under ``root``."""
    root = root.rstrip("/")
    try:
        marks = spark.read.text(f"{root}/*/{COMMIT_MARKER}")
    except AnalysisException as exc:
        raise NoSnapshot(f"no committed snapshot under {root}") from exc
    newest = marks.agg(F.max("value").alias("run")).first()["run"]
    if newest is None:
        raise NoSnapshot(f"no committed snapshot under {root}")
    return f"{root}/{newest}"


class SnapshotWriter:
    """Writes one snapshot's tables, then commits it with a marker."""

    def __init__(self, spark: SparkSession, root: str, run_id: str | None = None):
        self.spark = spark
        self.run_id = run_id or new_run_id()
        self.path = f"{root.rstrip('/')}/{self.run_id}"

    def table_path(self, name: str) -> str:
        return f"{self.path}/{name}"

    def write(self, name: str, df: DataFrame, partition_by: Iterable[str] = ()) -> DataFrame:
        """Write one table into this snapshot (a fresh folder) and return it read back."""
        writer = df.write.mode("errorifexists")
        cols = list(partition_by)
        if cols:
            writer = writer.partitionBy(*cols)
        writer.parquet(self.table_path(name))
        return self.read(name, df.schema)

    def write_many(self, tables: Mapping[str, DataFrame | tuple[DataFrame, Iterable[str]]],
                   max_parallel: int = 8) -> dict[str, DataFrame]:
        """Write independent tables as concurrent Spark jobs; returns them read back.

        Each value is a DataFrame or (DataFrame, partition columns). Small
        tables then share the cluster instead of running one after another.
        """
        def one(item):
            name, value = item
            df, parts = value if isinstance(value, tuple) else (value, ())
            return name, self.write(name, df, parts)

        if not tables:
            return {}
        with ThreadPoolExecutor(max_workers=min(max_parallel, len(tables))) as pool:
            return dict(pool.map(one, tables.items()))

    def read(self, name: str, schema=None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.table_path(name))

    def commit(self) -> str:
        marker = self.spark.createDataFrame([(self.run_id,)], "value string").coalesce(1)
        marker.write.mode("errorifexists").text(f"{self.path}/{COMMIT_MARKER}")
        return self.path


def read_table(spark: SparkSession, root: str, name: str, schema=None) -> DataFrame:
    """A table of the newest committed snapshot under ``root``."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{latest_snapshot(spark, root)}/{name}")
