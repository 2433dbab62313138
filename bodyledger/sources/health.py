"""Wearable exports: newest snapshot per subject, typing, and the XML reader."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bodyledger.functions.parsing import coerce_value, local_date_of, parse_offset_time
from bodyledger.session import run_dir

QUANTITY = "HKQuantityTypeIdentifier"
CATEGORY = "HKCategoryTypeIdentifier"

# The ten record types kept, and their short metric names.
METRICS = {
    QUANTITY + "ActiveEnergyBurned": "active_energy",
    QUANTITY + "BasalEnergyBurned": "basal_energy",
    QUANTITY + "StepCount": "steps",
    QUANTITY + "HeartRate": "heart_rate",
    QUANTITY + "RestingHeartRate": "resting_heart_rate",
    QUANTITY + "HeartRateVariabilitySDNN": "hrv_sdnn",
    QUANTITY + "VO2Max": "vo2max",
    QUANTITY + "DietaryProtein": "dietary_protein",
    QUANTITY + "DietaryEnergyConsumed": "dietary_energy",
    CATEGORY + "SleepAnalysis": "sleep",
}


def newest_exports(records: DataFrame) -> DataFrame:
    """(subject_id, export_id) of each subject's newest export.

    Newest is the greatest exported_at, ties to the greater export_id. Both
    aggregates collapse map-side, so only one row per export is shuffled.
    """
    per_export = records.groupBy("subject_id", "export_id").agg(
        F.max("exported_at").alias("exported_at"))
    return per_export.groupBy("subject_id").agg(
        F.max_by("export_id", F.struct("exported_at", "export_id")).alias("export_id"))


def latest_export_records(records: DataFrame) -> DataFrame:
    """Rows of each subject's newest export only; an export is a full snapshot.

    A semi join against the small per-export table: AQE turns it into a
    broadcast join from the measured size, and otherwise splits the skewed
    export (one export may hold a large share of all rows) across tasks.
    """
    return records.join(newest_exports(records), ["subject_id", "export_id"], "left_semi")


def type_records(records: DataFrame) -> DataFrame:
    """Keep the ten known record types, name their metrics, parse times and split values."""
    metric_map = F.create_map(*[F.lit(x) for kv in METRICS.items() for x in kv])
    start_ts = parse_offset_time("start_date")
    value_num, value_str = coerce_value(F.col("value"))
    return (
        records.filter(F.col("type").isin(list(METRICS)))
        .select(
            "subject_id",
            F.try_element_at(metric_map, F.col("type")).alias("metric"),
            "source_name",
            "unit",
            start_ts.alias("start_ts"),
            parse_offset_time("end_date").alias("end_ts"),
            local_date_of("start_date", start_ts).alias("local_date"),
            value_num.alias("value_num"),
            value_str.alias("value_str"),
        )
    )


def health_records_typed(records: DataFrame) -> DataFrame:
    """Typed records of every subject's current (newest) export."""
    return type_records(latest_export_records(records))


# --- XML exports -----------------------------------------------------------------

# XML attribute names of a <Record> and the column each lands in.
XML_ATTRIBUTES = {
    "type": "type", "sourceName": "source_name", "sourceVersion": "source_version",
    "device": "device", "unit": "unit", "creationDate": "creation_date",
    "startDate": "start_date", "endDate": "end_date", "value": "value",
}
# The attributes of a start tag: name="value" or name='value' pairs up to '>' or '/>'.
_START_TAG = r"""^\s*((?:[A-Za-z_:][-A-Za-z0-9_:.]*\s*=\s*(?:"[^"]*"|'[^']*')\s*)*)/?>"""

# A value without damage: no bare '&' or '<' and no control character.
_SOUND_TEXT = r"""[^"&<\p{Cntrl}]*+"""
_SOUND_VALUE = f'"{_SOUND_TEXT}(?:&(?:amp|lt|gt|quot|apos|#9|#10|#13);{_SOUND_TEXT})*+"'
# A start tag that is certainly well-formed: the known attributes, each at most once and in the order of an export.
_SOUND_TAG = r"^[ \t\r\n]+type=" + _SOUND_VALUE + "".join(
    rf"(?:[ \t\r\n]+{a}={_SOUND_VALUE})?+" for a in XML_ATTRIBUTES if a != "type") + r"[ \t\r\n]*+/?>"


# What a text last did to comments: nothing, begin one or end one.
_NOTHING, _BEGAN, _ENDED = 0, 1, 2


def _last_comment_mark(chunk: str) -> Column:
    """What the last comment mark in a text leaves behind, whatever came before it."""
    marked = F.contains(chunk, F.lit("<!--")) | F.contains(chunk, F.lit("-->"))
    last = F.regexp_extract(chunk, r"(?s)^.*(<!--|-->)", 1)
    return F.when(~marked, _NOTHING).when(last == "<!--", _BEGAN).otherwise(_ENDED).cast("tinyint")


def marks_before(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    """For rows in file order, the last mark before each in the same part of a file; 0 if there is none."""
    part, mark = None, _NOTHING
    for parts, marks in batches:
        # The row before the first one is the last of the batch before, or one of no part.
        parts = np.concatenate(([parts.iloc[0] if part is None else part], parts.to_numpy()))
        marks = np.concatenate(([mark], marks.to_numpy())).astype(np.int8)
        row = np.arange(len(parts))
        begin = np.maximum.accumulate(np.where(np.diff(parts, prepend=parts[:1]) != 0, row, 0))
        last = np.maximum.accumulate(np.where(marks != _NOTHING, row, 0))
        state = np.where(last >= begin, marks[last], _NOTHING)
        before = np.where(begin[1:] == row[1:], _NOTHING, state[:-1])
        part, mark = parts[-1], state[-1]
        yield pd.Series(before.astype(np.int8))


def _comments_across_parts(chunks: DataFrame) -> DataFrame:
    """Where comments go on beyond their part of a file: (in_file, after, until).

    The parts that start after ``after`` and up to ``until`` (NULL: all others)
    begin inside a comment. Only records with comment marks are looked at, and
    the few rows are stored, so that Spark knows their size when it joins them.
    """
    marked = chunks.where(F.col("mark") != _NOTHING).select("file_path", "part_start", "mark", F.monotonically_increasing_id().alias("at"))
    last = marked.groupBy("file_path", "part_start").agg(F.max_by("mark", "at").alias("mark"))
    following = F.lead("part_start").over(Window.partitionBy("file_path").orderBy("part_start"))
    path = run_dir(chunks.sparkSession, "comments")
    last.withColumn("until", following).where(F.col("mark") == _BEGAN).select(
        F.col("file_path").alias("in_file"), F.col("part_start").alias("after"), "until").write.parquet(path)
    return chunks.sparkSession.read.schema("in_file string, after bigint, until bigint").parquet(path)


def _xml_chunks(spark: SparkSession, path: str, export_pattern: str) -> DataFrame:
    """Text of each export split at every '<Record' into one chunk per record, without those in comments.

    The line reader splits large files across tasks at chunk boundaries, so one
    big export never has to fit into one task.
    """
    chunks = (
        spark.read.option("lineSep", "<Record").option("recursiveFileLookup", "true")
        .text(path)
        .select(F.col("value").alias("chunk"), F.col("_metadata.file_path").alias("file_path"),
                F.col("_metadata.file_block_start").alias("part_start"), _last_comment_mark("value").alias("mark"))
    )
    # Only the marks go to Python. As the function sees rows in file order, no filter may move below it.
    before = F.pandas_udf(marks_before, "tinyint").asNondeterministic()
    part = F.xxhash64("file_path", "part_start")
    inside = (F.col("file_path") == F.col("in_file")) & (F.col("part_start") > F.col("after")) & (
        F.col("until").isNull() | (F.col("part_start") <= F.col("until")))
    known = chunks.withColumn("before", before(part, F.col("mark"))).join(_comments_across_parts(chunks), inside, "left")
    outside = (F.col("before") == _ENDED) | ((F.col("before") == _NOTHING) & F.col("in_file").isNull())
    return known.where(outside).select(
        "chunk", "file_path", F.regexp_extract("file_path", export_pattern, 1).try_cast("bigint").alias("export_id"))


def _parse_chunks(chunks: DataFrame) -> DataFrame:
    # A chunk that begins with markup ('<?xml', '<!DOCTYPE', the root tag) is the
    # prolog before the first record. A record's chunk goes on with white space; anything else
    # belongs to an element with a longer name.
    records = chunks.filter(F.col("chunk").rlike(r"^\s+[^<\s]"))
    attrs = F.regexp_extract("chunk", _START_TAG, 1)
    schema = ", ".join(f"`_{a}` string" for a in XML_ATTRIBUTES) + ", `_corrupt` string"
    element = F.concat(F.lit("<Record "), attrs, F.lit("/>"))
    matched = F.length(attrs) > 0
    parsed = F.from_xml(
        element, schema,
        {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt", "rowTag": "Record",
         "ignoreSurroundingSpaces": "false"})
    return records.select(
        "export_id", "file_path", "chunk", matched.alias("matched"), parsed.alias("r"))


def parse_exports(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the XML exports under ``path`` with the columns of the raw record table.

    The folders name what the records lack: ``subject_id=<n>/export_id=<n>/exported_at=<n>``,
    the last in microseconds since 1970. ``file_path`` and ``rejected`` say where a
    record stands and whether it is damaged, in which case its texts are NULL.
    """
    parsed = _parse_chunks(_xml_chunks(spark, path, r"export_id=([0-9]+)"))
    rejected = ~F.col("matched") | F.col("r._corrupt").isNotNull()

    def in_path(name: str):
        return F.regexp_extract("file_path", name + "=([0-9]+)", 1).try_cast("bigint")

    return parsed.select(
        in_path("subject_id").alias("subject_id"), "export_id",
        F.timestamp_micros(in_path("exported_at")).alias("exported_at"),
        *[F.when(~rejected, F.col(f"r._{a}")).alias(c) for a, c in XML_ATTRIBUTES.items()],
        "file_path", rejected.alias("rejected"))


def health_xml_scan(spark: SparkSession, path: str,
                    export_pattern: str = r"export_id=([0-9]+)") -> DataFrame:
    """Attribute texts of every readable <Record> in the XML exports under ``path``.

    Records nested inside others are found too; a damaged record (for example a
    bare '&') is rejected alone while the rest of its file is kept. Records in
    comments add nothing, however many a comment holds and wherever Spark splits
    the file. The export id comes from the file path. A missing path raises.
    """
    parsed = _parse_chunks(_xml_chunks(spark, path, export_pattern))
    ok = F.col("matched") & F.col("r._corrupt").isNull()
    row = F.struct("export_id", *[
        F.col(f"r._{a}").alias(XML_ATTRIBUTES[a]) for a in
        ("type", "sourceName", "unit", "creationDate", "startDate", "endDate", "value")])
    # One row or none for each record. Spark would move a filter below the XML parser and so parse twice.
    return parsed.select(F.inline(F.when(ok, F.array(row))))


def health_xml_rejects(spark: SparkSession, path: str,
                       export_pattern: str = r"export_id=([0-9]+)") -> DataFrame:
    """Per file: how many record chunks were read and how many were rejected."""
    parsed = _parse_chunks(_xml_chunks(spark, path, export_pattern))
    # Most tags are plainly sound; the XML parser, which takes far longer, judges only the others.
    # XML also forbids two characters that would slow down the pattern.
    forbidden = F.contains("chunk", F.lit("\uFFFE")) | F.contains("chunk", F.lit("\uFFFF"))
    bad = F.when(F.col("chunk").rlike(_SOUND_TAG) & ~forbidden, False).otherwise(~F.col("matched") | F.col("r._corrupt").isNotNull())
    return parsed.groupBy("file_path", "export_id").agg(
        F.count("*").alias("n_records"), F.count_if(bad).alias("n_rejected"))


def export_coverage(records: DataFrame, typed: DataFrame) -> DataFrame:
    """Per subject: exports landed, the current one, and what became of its rows.

    superseded_rows are rows of older exports (replaced by the current
    snapshot); kept_rows are current rows of the ten known types, of which
    unparsed_start_rows have a start time that did not parse.
    """
    per_export = records.groupBy("subject_id", "export_id").agg(
        F.max("exported_at").alias("exported_at"), F.count(F.lit(1)).alias("n"))
    summary = per_export.groupBy("subject_id").agg(
        F.count(F.lit(1)).alias("n_exports"), F.sum("n").alias("total_rows"),
        F.max_by(F.struct("export_id", "exported_at", "n"),
                 F.struct("exported_at", "export_id")).alias("c"))
    kept = typed.groupBy("subject_id").agg(
        F.count(F.lit(1)).alias("kept_rows"),
        F.count_if(F.col("start_ts").isNull()).alias("unparsed_start_rows"))
    return summary.join(kept, "subject_id", "left").select(
        "subject_id", "n_exports", F.col("c.export_id").alias("current_export_id"),
        F.col("c.exported_at").alias("current_exported_at"), F.col("c.n").alias("current_rows"),
        (F.col("total_rows") - F.col("c.n")).alias("superseded_rows"),
        F.coalesce(F.col("kept_rows"), F.lit(0)).alias("kept_rows"),
        F.coalesce(F.col("unparsed_start_rows"), F.lit(0)).alias("unparsed_start_rows"))
