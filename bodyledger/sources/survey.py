"""Population survey: SAS transport files and the joined body-composition yardstick."""

from __future__ import annotations

import io
import logging

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger(__name__)

# Survey variable names and the column each lands in.
DEMOGRAPHICS_COLUMNS = {"SEQN": "respondent_id", "RIAGENDR": "sex_code", "RIDAGEYR": "age_years"}
BODY_COMPOSITION_COLUMNS = {
    "SEQN": "respondent_id", "DXDTOPF": "total_body_fat_pct", "DXDTOFAT": "total_fat_g",
    "DXDTOLI": "total_lean_g", "DXDTRFAT": "trunk_fat_g", "DXDTRLI": "trunk_lean_g",
}
_CHUNK_ROWS = 50_000


def _output_schema(column_map: dict[str, str]) -> T.StructType:
    return T.StructType([
        T.StructField(name, T.LongType() if name == "respondent_id" else T.DoubleType(), True)
        for name in column_map.values()])


def _read_xport_batches(column_map: dict[str, str], chunk_rows: int = _CHUNK_ROWS):
    """Per-task decoder of whole transport files into the mapped columns.

    Built as a closure so executors need only pandas, not this package.
    """
    names = list(column_map.values())

    def read(batches):
        for files in batches:
            for content in files["content"]:
                reader = pd.read_sas(io.BytesIO(content), format="xport", chunksize=chunk_rows)
                with reader:
                    for chunk in reader:
                        chunk.columns = [str(c).strip().upper() for c in chunk.columns]
                        out = pd.DataFrame(index=chunk.index)
                        for src, dst in column_map.items():
                            col = chunk[src] if src in chunk.columns else pd.Series(
                                float("nan"), index=chunk.index)
                            col = pd.to_numeric(col, errors="coerce")
                            out[dst] = col.round().astype("Int64") if dst == "respondent_id" \
                                else col.astype("Float64")
                        yield out[names]
    return read


def _xport_columns():
    """Per-task reader of each file's variable list (only its header is decoded)."""
    def columns(batches):
        for files in batches:
            for path, content in zip(files["path"], files["content"]):
                with pd.read_sas(io.BytesIO(content), format="xport", chunksize=1) as reader:
                    cols = [str(c).strip().upper() for c in reader.columns]
                yield pd.DataFrame({"path": [path] * len(cols), "column": cols})
    return columns


def survey_xport_scan(spark: SparkSession, path: str, column_map: dict[str, str]) -> DataFrame:
    """Rows of the SAS transport file(s) at ``path`` with the mapped columns renamed.

    Files are spread over tasks and each is decoded in bounded chunks by the
    pandas reader. A mapped column the file lacks comes out NULL, and a
    warning names it; unmapped columns are dropped.
    """
    # One row per (file, absent column): bounded by the number of files.
    for row in missing_survey_columns(spark, path, column_map).collect():
        log.warning("survey file %s has no column %s; %s is NULL",
                    row["path"], row["column"], column_map[row["column"]])
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInPandas(_read_xport_batches(column_map), _output_schema(column_map))


def missing_survey_columns(spark: SparkSession, path: str,
                           column_map: dict[str, str]) -> DataFrame:
    """(path, column) for each mapped column that a transport file lacks."""
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    present = files.mapInPandas(_xport_columns(), "path string, column string")
    wanted = F.explode(F.array(*[F.lit(c) for c in column_map])).alias("column")
    expected = files.select("path", wanted)
    return expected.join(present, ["path", "column"], "left_anti")


def population_bodycomp(survey_people: DataFrame, survey_dxa: DataFrame) -> DataFrame:
    """Respondents with both demographics and a whole-body scan."""
    sex = (F.when(F.col("sex_code") == 1, F.lit("male"))
           .when(F.col("sex_code") == 2, F.lit("female")))
    return survey_people.join(survey_dxa, "respondent_id", "inner").select(
        "respondent_id", sex.alias("sex"), "age_years", "total_body_fat_pct", "total_lean_g",
        "total_fat_g")


def land_survey(spark: SparkSession, demographics_path: str, body_composition_path: str,
                dest: str) -> dict[str, DataFrame]:
    """Read both survey files and land them as one bronze snapshot, read back."""
    from bodyledger.plans.storage import SnapshotWriter

    writer = SnapshotWriter(spark, dest)
    out = {
        "demographics": writer.write(
            "demographics", survey_xport_scan(spark, demographics_path, DEMOGRAPHICS_COLUMNS)),
        "body_composition": writer.write(
            "body_composition",
            survey_xport_scan(spark, body_composition_path, BODY_COMPOSITION_COLUMNS)),
    }
    writer.commit()
    return out
