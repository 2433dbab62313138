"""Token ids of a corpus as entropy-coded files, in order of document id.

A stripe holds the ids of consecutive documents. Its ids are cut into blocks,
each of which is coded on its own by 64 interleaved range asymmetric numeral
system (rANS) states under the frequency table that the stripe's blocks share.
The stripe lists where each block's words begin (the checkpoints) and a checksum
of each block, so blocks can be decoded side by side and damage is found. All
blocks of a stripe have the same number of steps, which lets one array operation
serve every state at once. Spark writes and reads the stripes as Parquet rows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType

from bodyledger.llm.bpe import SPLIT_PATTERN
from bodyledger.llm.columns import stored, struct_of
from bodyledger.llm.segments import read_tokenizer, tokenizer

#: Interleaved states of a block, and ids that each of them codes.
LANES, STEPS = 64, 512
#: Ids after which a stripe is closed; it ends with a whole document.
STRIPE = 4_000_000
#: Frequencies of a table add up to 2^SCALE.
SCALE = 18
LOW, WORD = np.uint64(1 << 31), np.uint64(32)

STRIPES = struct_of(part=IntegerType(), stripe=IntegerType(), n_tokens=LongType(), doc_ids=ArrayType(LongType()),
                    lengths=ArrayType(LongType()), symbols=BinaryType(), frequencies=BinaryType(), states=BinaryType(),
                    words=BinaryType(), checkpoints=ArrayType(LongType()), checksums=ArrayType(LongType()))
DOCUMENTS = struct_of(part=IntegerType(), stripe=IntegerType(), doc_id=LongType(), before=LongType(),
                      n_tokens=LongType(), ids=BinaryType())


def scaled(counts: np.ndarray) -> np.ndarray:
    """Frequencies in proportion to counts, one at least, that add up to 2^SCALE."""
    found = np.maximum(1, counts * (1 << SCALE) // counts.sum())
    spare = (1 << SCALE) - int(found.sum())
    if spare >= 0:
        found[found.argmax()] += spare
    for i in np.argsort(-found) if spare < 0 else ():
        taken = min(int(found[i]) - 1, -spare)
        found[i] -= taken
        spare += taken
        if not spare:
            break
    return found.astype(np.uint64)


def encode_stripe(ids: np.ndarray) -> dict[str, object]:
    """The coded blocks of a non-empty array of ids, with their table, checkpoints and checksums."""
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    counts, places = counts[symbols], np.searchsorted(symbols, np.arange(len(counts)))[ids]
    frequency = scaled(counts)
    start = np.cumsum(frequency) - frequency
    blocks = -(-len(ids) // (LANES * STEPS))
    filled = np.full(blocks * LANES * STEPS, counts.argmax())
    filled[: len(ids)] = places
    steps = np.ascontiguousarray(filled.reshape(blocks, STEPS, LANES).transpose(1, 0, 2))
    state = np.full((blocks, LANES), LOW)
    words, written = np.zeros(steps.shape, np.uint32), np.zeros(steps.shape, bool)
    room = frequency << np.uint64(63 - SCALE)
    for step in range(STEPS - 1, -1, -1):
        now = steps[step]
        full = state >= room[now]
        words[step], written[step] = state, full
        state = np.where(full, state >> WORD, state)
        f = frequency[now]
        quotient = state // f
        state = (quotient << np.uint64(SCALE)) + (state - quotient * f) + start[now]
    by_block = written.transpose(1, 0, 2)
    sizes = by_block.sum((1, 2))
    parts = [ids[i : i + LANES * STEPS] for i in range(0, len(ids), LANES * STEPS)]
    return {
        "symbols": symbols.astype("<u4").tobytes(), "frequencies": frequency.astype("<u4").tobytes(),
        "states": state.astype("<u8").tobytes(), "words": words.transpose(1, 0, 2)[by_block].astype("<u4").tobytes(),
        "checkpoints": (np.cumsum(sizes) - sizes).tolist(),
        "checksums": [zlib.crc32(p.astype("<u4").tobytes()) for p in parts],
    }


def decode_stripe(row: dict[str, object], first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids of blocks ``first`` up to ``last`` of a stripe (all by default); raises ValueError if a checksum differs."""
    symbols, frequency = np.frombuffer(row["symbols"], "<u4"), np.frombuffer(row["frequencies"], "<u4").astype(np.uint64)
    start = np.cumsum(frequency) - frequency
    at_slot = np.repeat(np.arange(len(symbols), dtype=np.uint32), frequency.astype(np.int64))
    state = np.frombuffer(row["states"], "<u8").reshape(-1, LANES)[first:last].copy()
    position = np.array(row["checkpoints"][first:last], np.int64)[:, None]
    words = np.append(np.frombuffer(row["words"], "<u4"), np.uint32(0)).astype(np.uint64)
    found = np.empty((STEPS, *state.shape), np.uint32)
    for step in range(STEPS):
        slot = state & np.uint64((1 << SCALE) - 1)
        now = at_slot[slot]
        found[step] = now
        state = frequency[now] * (state >> np.uint64(SCALE)) + slot - start[now]
        low = state < LOW
        taken = np.cumsum(low, 1)
        next_words = words[np.minimum(position + taken - 1, len(words) - 1)]
        state = np.where(low, (state << WORD) | next_words, state)
        position = position + taken[:, -1:]
    size = LANES * STEPS
    ids = symbols[found.transpose(1, 0, 2).reshape(-1)][: row["n_tokens"] - first * size]
    for i, expected in enumerate(row["checksums"][first:last]):
        if zlib.crc32(ids[i * size : (i + 1) * size].astype("<u4").tobytes()) != expected:
            raise ValueError(f"block {first + i} of stripe {row['stripe']} in part {row['part']} is damaged")
    return ids


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, doc_id: str = "doc_id",
                 text: str = "text") -> None:
    """Write the ids of every text, each followed by ``end_id``, to ``path`` in ascending order of ``doc_id``.

    Null and empty texts have the end id alone. Rows that share a doc_id are
    kept, in order of their text; rows without one come first. The folder must
    not exist yet.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, end = tokenizer(tokenizer_path, vocabulary, SPLIT_PATTERN), np.array([end_id], "<u4").tobytes()
        part, stripe, total, names, parts = TaskContext.get().partitionId(), 0, 0, [], []

        def closed() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(parts), "<u4")
            row = {"part": part, "stripe": stripe, "n_tokens": len(ids), "doc_ids": names,
                   "lengths": [len(p) // 4 for p in parts]} | encode_stripe(ids)
            return pa.RecordBatch.from_pylist([row], pa.schema([
                (name, {"i": pa.int32(), "b": pa.int64(), "a": pa.list_(pa.int64())}.get(kind[0]) if kind != "binary" else pa.binary())
                for name, kind in ((f.name, f.dataType.simpleString()) for f in STRIPES)]))

        for batch in batches:
            for name, value in zip(batch.column(0).to_pylist(), texts.encode(batch.column(1)), strict=True):
                parts.append(value.as_py() + end)
                names.append(name)
                total += len(parts[-1]) // 4
                if total >= STRIPE:
                    yield closed()
                    stripe, total, names, parts = stripe + 1, 0, [], []
        if parts:
            yield closed()

    ordered = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).cast("string").alias("text"))
    shuffled = ordered.repartitionByRange(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "doc_id")
    shuffled.sortWithinPartitions("doc_id", "text").mapInArrow(run, STRIPES).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a token store: doc_id, start (ids of all documents before it), n_tokens and ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, lengths = decode_stripe(row).astype("<u4").tobytes(), np.array(row["lengths"])
                before = np.cumsum(lengths) - lengths
                for low in range(0, len(lengths), 1000):
                    some = slice(low, low + 1000)
                    n = len(lengths[some])
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.full(n, row["part"], np.int32)), pa.array(np.full(n, row["stripe"], np.int32)),
                        pa.array(row["doc_ids"][some], pa.int64()), pa.array(before[some]), pa.array(lengths[some]),
                        pa.array([ids[4 * a : 4 * (a + b)] for a, b in zip(before[some], lengths[some], strict=True)], pa.binary()),
                    ], DOCUMENTS.names)

    stripes = spark.read.schema(STRIPES).parquet(path)
    # One row for each stripe of millions of ids, so a single running total is small at any size.
    # Stored, its size is known, and Spark needn't shuffle the ids to join it.
    starts = stored(stripes.select("part", "stripe", F.coalesce(F.sum("n_tokens").over(
        Window.orderBy("part", "stripe").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("stripe_start")), "stripe-starts")
    return stripes.mapInArrow(run, DOCUMENTS).join(starts, ["part", "stripe"]).select(
        "doc_id", (F.col("stripe_start") + F.col("before")).alias("start"), "n_tokens", "ids")
