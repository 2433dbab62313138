"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes (spark, docs, root) and returns the documents that it keeps,
with the same columns; the last one returns token ids. ``run`` writes the result
of each stage to shared storage and reads it again before the next, so a lost
executor costs no more than the stage at hand.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bodyledger.llm import bpe, decontamination, near_dedup, quality_rules, suffix_dedup
from bodyledger.llm.columns import stored


def keep_good_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    judged = quality_rules.apply_rules(docs, into="_rules")
    return judged.where("_rules.kept").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of documents that are near copies of each other, keep the one with the smallest id."""
    dropped = near_dedup.near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut out of each text what a document with a smaller id has too; n_chars follows the text."""
    cut = suffix_dedup.remove_repeated_bytes(docs, into="_cut", whole_characters=True,
                                             keep=[c for c in docs.columns if c not in ("text", "n_chars")])
    text = F.when(F.col("_cut.n_bytes") > 0, F.col("_cut.kept").cast("string")).otherwise(F.lit(""))
    made = {"text": text, "n_chars": F.length(text).cast("bigint")}
    return cut.select(*(made[c].alias(c) if c in made else F.col(f"`{c}`") for c in docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that contain much of the benchmark's questions and answers."""
    benchmark = spark.read.parquet(f"{root}/benchmark.parquet")
    found = decontamination.find_benchmark(docs, benchmark, into="_contamination")
    return found.where("not _contamination.contaminated").select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each text: doc_id, n_tokens and ids (little-endian unsigned 32-bit integers)."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return bpe.encode(docs, ranks, into="_encoding", keep=["doc_id"]).select("doc_id", "_encoding.*")


STAGES = [
    ("quality rules", keep_good_text),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
