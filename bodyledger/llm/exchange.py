"""Finding what documents share, with many small items packed into few rows.

Items are numpy records with a 64-bit ``key``, the ``doc`` that has it and more
fields. Tasks pack them into one binary value for each bucket of keys, so Spark
shuffles some rows for each batch of documents instead of one for each item.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType

from bodyledger.llm.columns import mixed, stored, struct_of

BUCKETED = struct_of(bucket=IntegerType(), items=BinaryType(), settled=BinaryType())
ANSWERS = struct_of(part=IntegerType(), items=BinaryType())
BY_DOCUMENT = struct_of(doc_id=LongType(), items=BinaryType())


def pack(items: np.ndarray) -> bytes:
    """Records field by field, which compresses better than record by record."""
    return b"".join(np.ascontiguousarray(items[name]).tobytes() for name in items.dtype.names)


def unpack(data: bytes, kind: np.dtype) -> np.ndarray:
    items, at = np.empty(len(data) // kind.itemsize, kind), 0
    for name in kind.names:
        items[name] = np.frombuffer(data, kind[name], len(items), at)
        at += len(items) * kind[name].itemsize
    return items


def squeezed(items: np.ndarray) -> bytes:
    """Packed records, compressed. Numbers are laid out by significance first, which brings like bytes together."""
    fields = (np.ascontiguousarray(items[name]).view(np.uint8).reshape(len(items), -1) for name in items.dtype.names)
    return zstandard.compress(b"".join((f.T if f.shape[1] <= 8 else f).tobytes() for f in fields), 1)


def unsqueezed(data: bytes, kind: np.dtype) -> np.ndarray:
    raw, at = np.frombuffer(zstandard.decompress(data), np.uint8), 0
    items = np.empty(len(raw) // kind.itemsize, kind)
    for name in kind.names:
        size = kind[name].itemsize
        field = raw[at : at + size * len(items)]
        field = field.reshape(size, -1).T if size <= 8 else field
        items[name] = np.ascontiguousarray(field).reshape(-1).view(kind[name])
        at += size * len(items)
    return items


def unsqueezed_all(values: pa.Array | pa.ChunkedArray, kind: np.dtype) -> np.ndarray:
    parts = [unsqueezed(v.as_buffer(), kind) for v in values if v.is_valid]
    return np.concatenate(parts) if parts else np.empty(0, kind)


def in_buckets(frame: DataFrame, find: Callable[[pa.RecordBatch], Iterator[np.ndarray]],
               settle: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """The items that ``find`` yields for each batch of ``frame``, packed by bucket of their key.

    ``settle`` splits the items of a batch into those that other batches must
    be asked about and those whose answer is certain already. It leaves few
    items of any key to ask about, however many documents have it; the settled
    ones travel spread by document.
    """
    buckets = int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def packed(items: np.ndarray, bucket: np.ndarray) -> list[bytes | None]:
        order = np.argsort(bucket, kind="stable")
        items, first = items[order], np.searchsorted(bucket[order], np.arange(buckets + 1))
        return [squeezed(items[a:b]) if a < b else None for a, b in zip(first[:-1], first[1:], strict=True)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = list(find(batch)) if batch.num_rows else []
            if parts:
                asked, settled = settle(np.concatenate(parts))
                columns = (packed(asked, (asked["key"] >> np.uint64(32)) % np.uint64(buckets)), packed(settled, settled["doc"] % buckets))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(buckets), pa.int32()), *(pa.array(c, pa.binary()) for c in columns)], BUCKETED.names)

    return frame.mapInArrow(run, BUCKETED).where("items is not null or settled is not null")


def answered(packed: DataFrame, kind: np.dtype, decide: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """What ``decide`` makes of the asked and settled items of each bucket.

    Its records come packed by part of the documents (part, items), so the rows
    depend on the number of tasks, not on how many documents share something.
    """
    parts = int(packed.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def run(table: pa.Table) -> pa.Table:
        found = decide(unsqueezed_all(table["items"], kind), unsqueezed_all(table["settled"], kind))
        part = (mixed(found["doc"].astype(np.uint64)) >> np.uint64(32)) % np.uint64(parts)
        order = np.argsort(part, kind="stable")
        found, first = found[order], np.searchsorted(part[order], np.arange(parts + 1))
        filled = np.flatnonzero(np.diff(first))
        return pa.table([pa.array(filled, pa.int32()), pa.array([squeezed(found[first[i] : first[i + 1]]) for i in filled], pa.binary())], ANSWERS.names)

    return packed.groupBy("bucket").applyInArrow(run, ANSWERS)


def by_document(answers: DataFrame, kind: np.dtype) -> DataFrame:
    """One row for each document in the answers: (doc_id, items), its records without the document."""
    names = [n for n in kind.names if n != "doc"]

    def run(table: pa.Table) -> pa.Table:
        found = unsqueezed_all(table["items"], kind)
        found = found[np.argsort(found["doc"], kind="stable")]
        edges = np.append(np.flatnonzero(np.diff(found["doc"], prepend=~found["doc"][:1])), len(found))
        return pa.table([pa.array(found["doc"][edges[:-1]], pa.int64()), pa.array(
            [pack(found[names][a:b]) for a, b in zip(edges[:-1], edges[1:], strict=True)], pa.binary())], BY_DOCUMENT.names)

    return answers.groupBy("part").applyInArrow(run, BY_DOCUMENT)


def groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings equal keys together, and where each group starts in it."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    return order, np.flatnonzero(np.concatenate((np.ones(min(1, len(keys)), bool), ordered[1:] != ordered[:-1])))


def spread(values: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """One value for each group, repeated for its members."""
    return np.repeat(values, np.diff(np.append(starts, length)))


def shared(items: np.ndarray) -> np.ndarray:
    """Which items have a key that stands in another text too."""
    found = np.zeros(len(items), bool)
    if len(items):
        order, starts = groups(items["key"])
        texts = items["text"][order]
        found[order] = spread(np.minimum.reduceat(texts, starts) != np.maximum.reduceat(texts, starts), starts, len(items))
    return found


def settle_shared(items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Items to ask about and settled ones, for ``shared``: a key that two texts have here needs only two witnesses."""
    certain = shared(items)
    settled = items[certain]
    if not len(settled):
        return items, settled
    order = np.lexsort((settled["text"], settled["key"]))
    keys = settled["key"][order]
    change = keys[1:] != keys[:-1]
    witness = np.concatenate(([True], change)) | np.concatenate((change, [True]))
    return np.concatenate((items[~certain], settled[order[witness]])), settled


def settle_later(items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Items to ask about and settled ones, for ``first_documents``: only the smallest document with a key must ask."""
    later = items["doc"] > first_documents(items)
    return items[~later], items[later]


def first_documents(items: np.ndarray) -> np.ndarray:
    """For each item, the smallest document that has its key."""
    found = np.zeros(len(items), np.int64)
    if len(items):
        order, starts = groups(items["key"])
        found[order] = spread(np.minimum.reduceat(items["doc"][order], starts), starts, len(items))
    return found


def later_copies(docs: DataFrame) -> DataFrame:
    """Ids of documents whose whole text a smaller id has too; ``docs`` has _doc and _text."""
    digests = docs.where("_doc is not null and _text is not null").select(F.col("_doc").alias("doc_id"), F.md5(F.col("_text").cast("binary")).alias("digest"))
    first = digests.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    return stored(digests.join(first, "digest").where("doc_id > first").select("doc_id").distinct(), "copies")


def smallest_in_windows(hashes: np.ndarray, first: np.ndarray, width: int) -> np.ndarray:
    """Positions whose hash is the smallest of some ``width`` consecutive ones of one document.

    ``first`` bounds the documents. Equal stretches choose equal positions, so a
    repeated stretch of that width is always found by one of its positions.
    """
    if not len(hashes):
        return np.zeros(0, np.int64)

    def slid(values: np.ndarray, pick: np.ufunc, size: int) -> np.ndarray:
        reach = 1
        while reach < size:
            step = min(reach, size - reach)
            values = pick(values[:-step], values[step:])
            reach += step
        return values

    usable = np.maximum(np.diff(first) - width + 1, 0)
    if len(hashes) < width or not usable.any():
        return np.zeros(0, np.int64)
    least = slid(hashes, np.minimum, width)
    inside = np.bincount(first[:-1][usable > 0], minlength=len(least) + 1)[: len(least)] - np.bincount(
        (first[:-1] + usable)[usable > 0], minlength=len(least) + 1)[: len(least)]
    least = np.where(np.cumsum(inside) > 0, least, np.uint64(0))
    padding = np.zeros(width - 1, np.uint64)
    return np.flatnonzero((slid(np.concatenate((padding, least, padding)), np.maximum, width) == hashes) & (hashes > 0))


#: The marks of a document whose whole text a smaller document has.
COPY = b"copy"


def identified(docs: DataFrame, doc_id: str, text: str, keep: list[str] | None) -> DataFrame:
    """The columns to keep with ``_doc`` and ``_text``, the id and text under names of their own."""
    return docs.select(*(docs[f"`{c}`"] for c in (docs.columns if keep is None else keep) if c not in ("_doc", "_text", text)),
                       docs[f"`{doc_id}`"].cast("bigint").alias("_doc"), docs[f"`{text}`"].cast("string").alias("_text"))


def with_marks(docs: DataFrame, marks: DataFrame, copies: DataFrame) -> DataFrame:
    """``docs`` with a binary column ``_marks``: COPY, or the items that ``marks`` has for the document.

    A caller that joins the same documents twice in one query and reads all columns each time has their texts shuffled only once.
    """
    # A copy adds a row without items, so one aggregation settles both.
    rows = marks.select("doc_id", "items").union(copies.select("doc_id", F.lit(None).cast("binary")))
    every = rows.groupBy(F.col("doc_id").alias("_marked")).agg(
        F.when(F.count("items") < F.count("*"), F.lit(COPY)).otherwise(F.max("items")).alias("_marks"))
    return docs.join(every.hint("shuffle_merge"), docs["_doc"] == F.col("_marked"), "left").drop("_marked")


def read_marks(value: bytes | None, kind: np.dtype) -> np.ndarray:
    """The items in a value of the column that ``with_marks`` makes."""
    return np.empty(0, kind) if value in (None, COPY) else unpack(value, kind)
