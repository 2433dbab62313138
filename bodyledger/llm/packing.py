"""Training sequences of power-of-two lengths, each from one document.

The ids of a document are cut into full sequences and, for the rest, into one
piece for each binary digit of its length. Every piece is a sequence of its own,
so none holds ids of two documents and none needs padding. Sequences of one
length lie together in a folder of their own and are numbered in a row, so a
batch of equal lengths is a range of numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType

from bodyledger.llm.bpe import SPLIT_PATTERN
from bodyledger.llm.columns import stored, struct_of
from bodyledger.llm.segments import read_tokenizer, tokenizer

PIECES = struct_of(doc_id=LongType(), start=LongType(), doc_tokens=LongType(), ids=BinaryType(), part=IntegerType(),
                   place=LongType(), length=LongType())


def binary_pieces(sizes: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For documents of ``sizes`` ids: the document, start and length of each piece, in order.

    ``longest`` is a power of two. All lengths are powers of two up to it, and only full ones occur twice in a document.
    """
    digits = longest >> np.arange(longest.bit_length())
    counts = np.concatenate((sizes[:, None] // longest, (sizes[:, None] & digits[None, 1:]) > 0), 1).astype(np.int64)
    length = np.repeat(np.tile(digits, len(sizes)), counts.ravel())
    document = np.repeat(np.arange(len(sizes)), counts.sum(1))
    before = np.cumsum(length) - length
    return document, before - (np.cumsum(sizes) - sizes)[document], length


def write_sequences(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, longest: int = 2048,
                    doc_id: str = "doc_id", text: str = "text") -> None:
    """Write the ids of every text, with ``end_id`` after each, to ``path`` as sequences of power-of-two lengths.

    Null and empty texts give one sequence, the end id. Rows that share a doc_id
    or lack one are packed like any others. The folder must not exist yet; it
    gets a subfolder for each length.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError(f"{longest} is no power of two")
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, written = TaskContext.get().partitionId(), np.zeros(longest + 1, np.int64)
        texts, end = tokenizer(tokenizer_path, vocabulary, SPLIT_PATTERN), np.array([end_id], "<u4")
        for batch in batches:
            ids = [np.append(np.frombuffer(i, "<u4"), end) for i in texts.encode(batch.column(1)).to_pylist()]
            sizes = np.array(list(map(len, ids)), np.int64)
            document, start, length = binary_pieces(sizes, longest)
            place = np.empty_like(length)
            for size in np.unique(length):
                same = np.flatnonzero(length == size)
                place[same] = written[size] + np.arange(len(same))
                written[size] += len(same)
            joined = np.concatenate(ids) if ids else np.zeros(0, "<u4")
            values = pa.Array.from_buffers(pa.large_binary(), len(length), [
                None, pa.py_buffer(4 * np.concatenate(([0], np.cumsum(length)))), pa.py_buffer(joined)])
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(document)), pa.array(start), pa.array(sizes[document]), values.cast(pa.binary()),
                pa.array(np.full(len(length), part, np.int32)), pa.array(place), pa.array(length)], PIECES.names)

    columns = docs.select(F.col(f"`{doc_id}`").cast("bigint").alias("doc_id"), F.col(f"`{text}`").cast("string").alias("text"))
    columns.mapInArrow(run, PIECES).write.partitionBy("length").parquet(path)


def read_sequences(spark: SparkSession, path: str) -> DataFrame:
    """Every sequence: sequence_id, length, ids, and where they stand in their document (doc_id, start, doc_tokens).

    Sequences are numbered from 0, shorter ones first, without gaps.
    """
    pieces = spark.read.schema(PIECES).parquet(path)
    # One row for each task that wrote and each length, so a single running total is small at any size.
    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.orderBy("length", "part").rowsBetween(Window.unboundedPreceding, -1))
    firsts = stored(counts.select("length", "part", F.coalesce(before, F.lit(0)).alias("first")), "sequence-numbers")
    return pieces.join(firsts, ["length", "part"]).select(
        (F.col("first") + F.col("place")).alias("sequence_id"), "length", "ids", "doc_id", "start", "doc_tokens")
