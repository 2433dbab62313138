"""Near-duplicate documents by SetSketch registers over word shingles.

Each document's shingles throw exponentially distributed points at 128
registers; a register keeps the smallest, truncated to a logarithmic scale.
Sketches of two sets merge register by register, and equal registers are as
likely as the sets are similar. Documents that agree in all registers of a band
are candidates; the joint likelihood of their registers estimates the
similarity, and links are confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType

from bodyledger.llm.columns import (
    LOWER, annotate, find_words, mixed, prefix_hashes, range_hashes, ranges, stored, struct_of, text_slices, window_starts,
    word_hashes,
)
from bodyledger.llm.components import components

#: Registers of a sketch (a power of two) and of a band: at a similarity of 0.75, 5 pairs in a million share no band.
REGISTERS, BAND = 128, 4
#: Logarithm of the base of the register scale.
LOG_BASE = np.log(1.001)
#: Candidates with a lower estimate are dropped: four standard errors below a similarity of 0.75.
LEAST_ESTIMATE = 0.6
#: Members of a bucket that one task compares with each other.
BLOCK = 2000
#: Shingles of those members whose full sets one task compares.
BLOCK_SHINGLES = 400_000

SHINGLES = struct_of(n_shingles=LongType(), shingles=BinaryType())
SKETCH = struct_of(n_shingles=LongType(), set_key=BinaryType(), registers=BinaryType())


def shingle_sets(data: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of each document's ``size``-word shingles in ascending order, and where each document's begin."""
    data = LOWER[data]
    words = find_words(data, bounds)
    n_words = np.diff(words.first)
    starts, counts = window_starts(words.first, size)
    short = np.flatnonzero((n_words > 0) & (n_words < size))
    document = np.concatenate((np.repeat(np.arange(len(n_words)), counts), short))
    ends = np.concatenate((starts + size, words.first[short + 1]))
    starts = np.concatenate((starts, words.first[short]))
    hashes = range_hashes(prefix_hashes(word_hashes(data, words)), starts, ends)
    order = np.lexsort((hashes, document))
    hashes, document = hashes[order], document[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (document[1:] != document[:-1])
    return hashes[new], np.searchsorted(document[new], np.arange(len(bounds)))


def sketch(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Registers of each document's set of hashes.

    An element's points come in ascending order, each for another register, so
    it is done once they exceed all of its document's registers.
    """
    documents = len(first) - 1
    least = np.full(documents * REGISTERS, np.inf, np.float32)
    owner = np.repeat(np.arange(documents), np.diff(first))
    place, stride = (hashes & np.uint64(REGISTERS - 1)).astype(np.int64), ((hashes >> np.uint64(7)) | np.uint64(1)).astype(np.int64) & (REGISTERS - 1)
    point = np.zeros(len(hashes), np.float32)
    for turn in range(REGISTERS):
        chance = (mixed(hashes + np.uint64(turn * 0x632BE59BD9B4E019 & (1 << 64) - 1)) >> np.uint64(40)).astype(np.float32)
        point = point - np.log((chance + np.float32(0.5)) * np.float32(2.0**-24)) / np.float32(REGISTERS - turn)
        np.minimum.at(least, owner * REGISTERS + ((place + turn * stride) & (REGISTERS - 1)), point)
        open_ = point < least.reshape(documents, REGISTERS).max(1)[owner]
        hashes, owner, place, stride, point = hashes[open_], owner[open_], place[open_], stride[open_], point[open_]
        if not len(hashes):
            break
    with np.errstate(divide="ignore"):
        scaled = np.floor(-np.log(least) / LOG_BASE)
    return np.clip(scaled, -32768, 32767).astype("<i2").reshape(documents, REGISTERS)


def estimated(left: np.ndarray, right: np.ndarray, n_left: np.ndarray, n_right: np.ndarray) -> np.ndarray:
    """The similarity that makes the registers of each pair of sketches likeliest, given the sizes of both sets.

    A register is larger on one side with the chance that the smallest point
    of the union belongs to that side alone.
    """
    above, below = (left > right).sum(1)[:, None], (left < right).sum(1)[:, None]
    share = (n_left / (n_left + n_right))[:, None]
    grid = np.linspace(0.005, 1, 200)[None, :]
    with np.errstate(divide="ignore", invalid="ignore"):
        chances = np.maximum(share - (1 - share) * grid, 1e-9), np.maximum(1 - share - share * grid, 1e-9)
        likelihood = above * np.log(chances[0]) + below * np.log(chances[1]) + (left.shape[1] - above - below) * np.log(grid)
    return grid[0][likelihood.argmax(1)]


def sketches(docs: DataFrame, size: int, doc_id: str, text: str) -> DataFrame:
    """One row for each document: n_shingles, set_key (equal for equal sets) and registers."""
    def read(texts: pa.Array) -> dict[str, pa.Array]:
        counts, keys, registers = [], [], []
        for _, data, bounds in text_slices(texts):
            hashes, first = shingle_sets(data, bounds, size)
            counts.append(np.diff(first))
            sums = [np.concatenate((np.zeros(1, np.uint64), np.cumsum(h))) for h in (mixed(hashes), mixed(~hashes))]
            keys += [row.tobytes() for row in np.stack([s[first[1:]] - s[first[:-1]] for s in sums], 1)]
            registers += [row.tobytes() for row in sketch(hashes, first)]
        return {"n_shingles": pa.array(np.concatenate(counts) if counts else [], pa.int64()),
                "set_key": pa.array(keys, pa.binary()), "registers": pa.array(registers, pa.binary())}

    return annotate(docs, read, SKETCH, "sketch", text, [doc_id]).select(F.col(doc_id).alias("doc_id"), "sketch.*")


def shingles(docs: DataFrame, size: int) -> DataFrame:
    """The full shingle sets of documents, as sorted 64-bit hashes."""
    def read(texts: pa.Array) -> dict[str, pa.Array]:
        counts, sets = [], []
        for _, data, bounds in text_slices(texts):
            hashes, first = shingle_sets(data, bounds, size)
            counts += np.diff(first).tolist()
            sets += [hashes[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
        return {"n_shingles": pa.array(counts, pa.int64()), "shingles": pa.array(sets, pa.binary())}

    return annotate(docs, read, SHINGLES, "found", "text", ["doc_id"]).select("doc_id", "found.shingles")


def likely(pairs: DataFrame, signatures: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sketches make a similarity of at least LEAST_ESTIMATE likeliest."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                left, right = (np.frombuffer(b"".join(batch.column(i).to_pylist()), "<i2").reshape(-1, REGISTERS) for i in (2, 3))
                close = estimated(left, right, *(batch.column(i).to_numpy() for i in (4, 5))) >= LEAST_ESTIMATE
                yield pa.RecordBatch.from_arrays([c.filter(pa.array(close)) for c in batch.columns[:2]], ["a", "b"])

    a, b = (signatures.select(F.col("doc_id").alias(x), F.col("registers").alias(f"registers_{x}"), F.col("n_shingles").alias(f"n_{x}"))
            for x in "ab")
    return pairs.join(a, "a").join(b, "b").where("4 * least(n_a, n_b) >= 3 * greatest(n_a, n_b)").select(
        "a", "b", "registers_a", "registers_b", "n_a", "n_b").mapInArrow(run, pairs.select("a", "b").schema)


def leaders_of(rows: DataFrame) -> DataFrame:
    """Each bucket of two or more with its ``leader``: the member that shares its buckets with the most documents.

    In a group of edited copies that is the copy closest to the others.
    """
    sizes = rows.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    shared = stored(rows.join(sizes, "bucket"), "shared")
    central = shared.groupBy("doc_id").agg(F.sum("size").alias("weight"))
    return shared.join(central, "doc_id").groupBy("bucket").agg(F.max_by("doc_id", F.struct("weight", -F.col("doc_id"))).alias("leader"))


def in_blocks(rows: DataFrame, volume: Column, most: int) -> DataFrame:
    """Members of buckets (bucket, doc_id, ...) dealt into groups (bucket, low, high) in which every pair of a bucket meets.

    A large bucket is cut into blocks of about ``most`` units of ``volume``, and each pair of blocks is a group
    of its own; ``block`` tells them apart. Buckets with the same members count once.
    """
    same = rows.groupBy("bucket").agg(F.count("*").alias("size"), F.sum(F.xxhash64("doc_id").cast("decimal(38,0)")).alias("members"),
                                      F.ceil(F.sum(volume) / most).cast("int").alias("blocks"))
    once = same.groupBy("size", "members").agg(F.min_by(F.struct("bucket", "blocks"), "bucket").alias("one")).select("one.*")
    return rows.join(once, "bucket").withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumn("low", F.least("block", "other")).withColumn(
        "high", F.greatest("block", "other")).drop("blocks", "other")


def _partners(i: int, table: pa.Table, roots: np.ndarray, sizes: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """The later members of a group that number i may be linked with: of another root, of fitting size, of the other block if there are two."""
    fits = (roots[i + 1 :] != roots[i]) & (4 * np.minimum(sizes[i + 1 :], sizes[i]) >= 3 * np.maximum(sizes[i + 1 :], sizes[i]))
    if table["low"][0] != table["high"][0]:
        fits &= blocks[i + 1 :] != blocks[i]
    return np.flatnonzero(fits) + i + 1


def likely_across(apart: DataFrame, signatures: DataFrame) -> DataFrame:
    """The members of buckets (bucket, doc_id, root) whose sketch makes a link with a member of another root likely.

    Tasks compare registers as arrays and return members, not pairs, so a large group gives no more rows than it has members.
    """
    def run(table: pa.Table) -> pa.Table:
        roots, sizes, blocks = (table[c].to_numpy() for c in ("root", "n_shingles", "block"))
        registers = np.frombuffer(b"".join(table["registers"].to_pylist()), "<i2").reshape(-1, REGISTERS)
        found = np.zeros(len(roots), bool)
        for i in range(len(roots) - 1):
            rest = _partners(i, table, roots, sizes, blocks)
            if found[i]:
                rest = rest[~found[rest]]
            rest = rest[(registers[rest] == registers[i]).sum(1) >= (LEAST_ESTIMATE - 0.05) * REGISTERS]
            if len(rest):
                rest = rest[estimated(registers[i][None], registers[rest], sizes[i], sizes[rest]) >= LEAST_ESTIMATE]
                found[rest] = True
                found[i] |= len(rest) > 0
        return table.select(["bucket", "doc_id", "root", "n_shingles"]).filter(pa.array(found))

    members = struct_of(bucket=LongType(), doc_id=LongType(), root=LongType(), n_shingles=LongType())
    rows = in_blocks(apart, F.lit(1), BLOCK).join(signatures, "doc_id")
    return rows.select("bucket", "low", "high", "block", "doc_id", "root", "n_shingles", "registers").groupBy(
        "bucket", "low", "high").applyInArrow(run, members).distinct()


def confirmed_across(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between members of a bucket with different roots, confirmed on full shingle sets.

    One link is enough to join two roots, so a group gives fewer links than it has members.
    """
    def run(table: pa.Table) -> pa.Table:
        docs, roots, blocks = table["doc_id"].to_numpy(), table["root"].to_numpy().copy(), table["block"].to_numpy()
        parts = table["shingles"].to_pylist()
        sizes = np.array([len(part) // 8 for part in parts])
        firsts = np.cumsum(sizes) - sizes
        values, numbers = np.unique(np.frombuffer(b"".join(parts), np.uint64), return_inverse=True)
        own, left, right = np.zeros(len(values), bool), [], []
        for i in range(len(docs) - 1):
            rest = _partners(i, table, roots, sizes, blocks)
            if not len(rest):
                continue
            mine = numbers[firsts[i] : firsts[i] + sizes[i]]
            own[mine] = True
            hits = own[numbers[ranges(firsts[rest], sizes[rest])]]
            own[mine] = False
            shared = np.add.reduceat(hits, np.cumsum(sizes[rest]) - sizes[rest], dtype=np.int64)
            linked = rest[100 * shared >= percent * (sizes[i] + sizes[rest] - shared)]
            joined, one = np.unique(roots[linked], return_index=True)
            left += [docs[i]] * len(one)
            right += docs[linked[one]].tolist()
            roots[np.isin(roots, joined)] = roots[i]
        left, right = np.array(left, np.int64), np.array(right, np.int64)
        return pa.table({"a": np.minimum(left, right), "b": np.maximum(left, right)})

    rows = in_blocks(members, F.greatest("n_shingles", F.lit(BLOCK_SHINGLES // BLOCK)), BLOCK_SHINGLES).join(sets, "doc_id")
    return rows.select("bucket", "low", "high", "block", "doc_id", "root", "shingles").groupBy(
        "bucket", "low", "high").applyInArrow(run, struct_of(a=LongType(), b=LongType())).distinct()


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets reach the similarity."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            close = []
            for left, right in zip(batch.column(2), batch.column(3), strict=True):
                both = np.concatenate([np.frombuffer(x.as_buffer(), np.uint64) for x in (left, right)])
                size = len(both)
                both.sort()
                shared = int((both[1:] == both[:-1]).sum())
                close.append(100 * shared >= percent * (size - shared))
            yield pa.RecordBatch.from_arrays([c.filter(pa.array(close, pa.bool_())) for c in batch.columns[:2]], ["a", "b"])

    a, b = (sets.select(F.col("doc_id").alias(x), F.col("shingles").alias(f"set_{x}")) for x in "ab")
    return pairs.join(a, "a").join(b, "b").select("a", "b", "set_a", "set_b").mapInArrow(run, pairs.select("a", "b").schema)


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 75, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    Documents are linked if their sets of distinct ``size``-word shingles (A-Z
    lower-cased; fewer words make one shingle) have a similarity of ``percent``
    per cent or more, at least 75. ``component_id`` is the smallest id that
    links lead to, ``kept`` marks that document. Null and wordless texts have
    no shingles and no links. Rows that share an id are one document with all
    their links; a row without an id stays alone, with a null component, and is kept.

    Equal sets count as one. In each band's bucket all sets are first compared
    with its most central one, which joins a large group by as many pairs as it
    has members; then sets of a bucket that are still in different components are
    compared with each other, so no link between candidates is lost.
    """
    found = stored(sketches(docs, size, doc_id, text), "sketches")
    full = found.where("n_shingles > 0 and doc_id is not null")
    classes = full.groupBy("set_key", "n_shingles").agg(F.min("doc_id").alias("root"))
    twins = full.join(classes, ["set_key", "n_shingles"])
    own = stored(twins.where("doc_id = root").drop("root", "set_key").dropDuplicates(["doc_id", "registers"]), "classes")

    def bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            registers = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint64).reshape(batch.num_rows, -1)
            keys = mixed(registers + np.arange(registers.shape[1], dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
            yield pa.RecordBatch.from_arrays([pa.array(keys.ravel().view(np.int64)), pa.array(
                np.repeat(batch.column(0).to_numpy(), registers.shape[1]))], ["bucket", "doc_id"])

    rows = own.select("doc_id", "registers").mapInArrow(bands, struct_of(bucket=LongType(), doc_id=LongType()))
    rows = stored(rows, "bands")
    buckets = stored(rows.join(leaders_of(rows), "bucket"), "buckets")
    members = buckets.select("doc_id").distinct()
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    sets = stored(shingles(texts.join(members, "doc_id", "left_semi"), size), "shingles")

    stars = buckets.where("doc_id != leader").select(F.least("leader", "doc_id").alias("a"), F.greatest("leader", "doc_id").alias("b")).distinct()
    links = stored(confirmed(likely(stars, own), sets, percent), "pairs")
    grouped = buckets.join(components(links), buckets["doc_id"] == F.col("node"), "left").select(
        "bucket", "doc_id", F.coalesce("root", "doc_id").alias("root"))
    roots = grouped.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high").select("bucket")
    apart = stored(grouped.join(roots, "bucket"), "apart")
    links = links.union(stored(confirmed_across(stored(likely_across(apart, own), "likely"), sets, percent), "pairs"))
    links = links.union(twins.where("doc_id != root").select(F.col("root").alias("a"), F.col("doc_id").alias("b")))
    return found.join(components(links), found["doc_id"] == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("root", "doc_id"), F.lit(True)).alias("kept"))
