"""The corpus operators applied to the tables of a folder; each function takes (spark, root)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bodyledger.llm import (
    bpe, collocations, decontamination, language_id, near_dedup, packing, quality_classifier, quality_rules, suffix_dedup,
    token_store, toxicity, window_dedup,
)
from bodyledger.llm.samples import fold
from bodyledger.session import run_dir


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_hits(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document stands in benchmark items, and which items those are."""
    found = decontamination.find_benchmark(_table(spark, root, "documents"), _table(spark, root, "benchmark"), keep=["doc_id"])
    hit = F.col("contamination")
    return found.select(
        "doc_id", hit["n_words"].alias("n_words"), hit["n_hit"].alias("n_hit"),
        F.size(hit["items"]).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(hit["items"], ",").cast("binary"), 256).alias("items_sha256"),
        hit["contaminated"].alias("contaminated"))


def bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Every text encoded to token ids and decoded again, with digests of both."""
    found = bpe.round_trip(_table(spark, root, "documents"), _tokenizer("byte_bpe_50k.tiktoken"), keep=["doc_id"])
    return found.select("doc_id", "round_trip.n_tokens", F.sha2("round_trip.ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("round_trip.text").cast("binary"), 256).alias("decoded_sha256"))


def rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The quality rules' counts for each document and whether it is kept."""
    judged = quality_rules.apply_rules(_table(spark, root, "documents"), keep=["doc_id"])
    return judged.select("doc_id", *(F.col("rules")[c].alias(c) for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "bits_per_word", "lower", "upper")))


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Every text's token ids, written to a token store and read back: where they start, how many, and their checksum."""
    path = run_dir(spark, "llm-tokens")
    token_store.write_tokens(_table(spark, root, "documents"), path, _tokenizer("byte_bpe_50k.json"), end_id=2)
    return token_store.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def common_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language that stand together most beyond chance."""
    return collocations.collocations(_table(spark, root, "documents"), top=2000)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every text's token ids, written as sequences of power-of-two lengths and read back, with where they lie and a checksum."""
    path = run_dir(spark, "llm-sequences")
    packing.write_sequences(_table(spark, root, "documents"), path, _tokenizer("byte_bpe_50k.json"), end_id=1)
    return packing.read_sequences(spark, path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", F.lit(0).cast("bigint").alias("offset"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that each document belongs to; the smallest id of a group is kept."""
    return near_dedup.near_duplicates(_table(spark, root, "documents"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Each document without the 50-word passages that a smaller document has, as counts and a digest."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    found = window_dedup.remove_repeated_windows(docs, keep=["doc_id"]).select("doc_id", "deduplicated.*")
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Each document without the 50-byte strings that a smaller document has, as counts and a digest."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    found = suffix_dedup.remove_repeated_bytes(docs, keep=["doc_id"]).select("doc_id", "deduplicated.*")
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def _labelled(spark: SparkSession, root: str, label: str) -> DataFrame:
    """One of the labels of each labelled document, without the held-out fold."""
    return _table(spark, root, "labels").select("doc_id", F.col(label).alias("label")).where(fold("doc_id", 3) != 1)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """The chance that each text is of good quality, learned from two thirds of the labelled documents."""
    scored = quality_classifier.score_quality(_table(spark, root, "documents"), _labelled(spark, root, "quality"), keep=["doc_id"])
    return scored.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "quality.score",
                         (F.col("quality.score") >= 0.5).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """The chance that each text is toxic, learned from two thirds of the labelled documents."""
    scored = toxicity.score_toxicity(_table(spark, root, "documents"), _labelled(spark, root, "toxic"), keep=["doc_id"])
    return scored.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "toxicity.score",
                         (F.col("toxicity.score") >= 0.7).cast("int").alias("predicted"))


def predicted_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each text, learned from four fifths of the documents with a known one."""
    docs = _table(spark, root, "documents")
    found = language_id.identify_language(docs, docs.where(fold("doc_id", 5) != 0), keep=["doc_id"])
    return found.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score")
