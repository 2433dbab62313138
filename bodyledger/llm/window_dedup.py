"""Repeated passages of 50 words and more, found by doubling window lengths.

A passage that repeats also repeats in each of its halves. So windows of a
quarter of the length are compared first, chosen such that every full window
contains one; where one repeats in another text, the half-length windows around
it are compared; and only where those repeat, the full windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType

from bodyledger.llm.columns import (
    annotate, covered, find_words, prefix_hashes, range_hashes, struct_of, text_slices,
    window_starts, word_hashes,
)
from bodyledger.llm.exchange import (
    COPY, answered, by_document, first_documents, identified, in_buckets, later_copies, read_marks, settle_later,
    settle_shared, shared, smallest_in_windows, unsqueezed_all, with_marks,
)

#: A short window with the half-length windows that begin and end with it.
ANCHOR = np.dtype([("key", "u8"), ("doc", "i8"), ("text", "u8"), ("at", "i4"), ("right", "u8"), ("left", "u8")])
HALF = np.dtype([("key", "u8"), ("doc", "i8"), ("text", "u8"), ("at", "i4")])
PLACE = np.dtype([("doc", "i8"), ("at", "i4")])
WINDOW = np.dtype([("key", "u8"), ("doc", "i8"), ("at", "i4")])
AT = np.dtype([("at", "i4")])

KEPT = struct_of(n_words=LongType(), n_removed=LongType(), text=StringType())


def _records(kind: np.dtype, **fields: np.ndarray) -> np.ndarray:
    made = np.empty(len(fields["at"]), kind)
    for name, values in fields.items():
        made[name] = values
    return made


def anchors(docs: DataFrame, size: int) -> DataFrame:
    """Short windows of every text, at least one inside each window of ``size`` words."""
    half, short = size // 2, size // 4

    def find(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        ids = batch.column(0).to_numpy()
        for row, data, bounds in text_slices(batch.column(1)):
            words = find_words(data, bounds)
            prefixes = prefix_hashes(word_hashes(data, words))
            starts, counts = window_starts(words.first, short)
            first = np.concatenate(([0], np.cumsum(counts)))
            chosen = smallest_in_windows(range_hashes(prefixes, starts, starts + short), first, size - short + 1)
            at, document = starts[chosen], np.searchsorted(first, chosen, "right") - 1
            low, high = words.first[document], words.first[document + 1]
            whole = range_hashes(prefixes, words.first[:-1], words.first[1:])
            yield _records(
                ANCHOR, key=range_hashes(prefixes, at, at + short), doc=ids[row + document], text=whole[document], at=at - low,
                right=np.where(at + half <= high, range_hashes(prefixes, at, np.minimum(at + half, high)), 0),
                left=np.where(at + short - half >= low, range_hashes(prefixes, np.maximum(at + short - half, low), at + short), 0))

    return in_buckets(docs.where("_doc is not null").select("_doc", "_text"), find, settle_shared)


def repeated_halves(packed: DataFrame, size: int) -> DataFrame:
    """Documents with the starts of half-length windows that repeat in another text, where a short window does."""
    half, short = size // 2, size // 4

    def short_ones(asked: np.ndarray, settled: np.ndarray) -> np.ndarray:
        return np.concatenate((asked[shared(asked)], settled))

    def find(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        items = unsqueezed_all(batch["items"], ANCHOR)
        for side, shift in (("right", 0), ("left", short - half)):
            own = items[items[side] != 0]
            yield _records(HALF, key=own[side], doc=own["doc"], text=own["text"], at=own["at"] + shift)

    def half_ones(asked: np.ndarray, settled: np.ndarray) -> np.ndarray:
        kept = np.concatenate((asked[shared(asked)], settled))
        return _records(PLACE, doc=kept["doc"], at=kept["at"])

    halves = in_buckets(answered(packed, ANCHOR, short_ones), find, settle_shared)
    return by_document(answered(halves, HALF, half_ones), PLACE)


def repeated_windows(marked: DataFrame, size: int) -> DataFrame:
    """Documents with the starts of full windows that a smaller document has too; ``marked`` has their marks."""
    half = size // 2

    def find(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        ids, marks = batch["_doc"].fill_null(-1).to_numpy(), batch["_marks"].to_pylist()
        for row, data, bounds in text_slices(batch["_text"]):
            words = find_words(data, bounds)
            prefixes = prefix_hashes(word_hashes(data, words))
            for i in range(len(bounds) - 1):
                if marks[row + i] in (None, COPY):
                    continue
                low, high = words.first[i], words.first[i + 1]
                halves = read_marks(marks[row + i], AT)["at"] + low
                starts = np.flatnonzero(covered(high - low, np.maximum(halves - (size - half), low) - low, halves + 1 - low)) + low
                starts = starts[starts + size <= high]
                if len(starts):
                    yield _records(WINDOW, key=range_hashes(prefixes, starts, starts + size), doc=np.full(len(starts), ids[row + i]), at=starts - low)

    def later(asked: np.ndarray, settled: np.ndarray) -> np.ndarray:
        kept = np.concatenate((asked[asked["doc"] > first_documents(asked)], settled))
        return _records(PLACE, doc=kept["doc"], at=kept["at"])

    return by_document(answered(in_buckets(marked, find, settle_later), WINDOW, later), PLACE)


def remove_repeated_windows(docs: DataFrame, size: int = 50, doc_id: str = "doc_id", text: str = "text",
                            into: str = "deduplicated", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with a struct column in place of the text: the text without passages that smaller documents have.

    A word is removed if it lies in a window of ``size`` consecutive words that
    also starts in a document with a smaller id. Fields: ``n_words``,
    ``n_removed`` and ``text`` (the kept words joined by one space). Null texts
    have no words. Rows that share an id count as one document and lose what any
    of them shares with smaller ids; rows without an id lose nothing. A column named ``into`` is replaced.
    """
    texts = identified(docs, doc_id, text, keep)
    copies = later_copies(texts)
    marked = with_marks(texts, repeated_halves(anchors(texts, size), size), copies)

    def read(texts: pa.Array, marks: pa.Array) -> dict[str, pa.Array]:
        n_words, n_removed, kept = [], [], []
        texts, marks = texts.cast(pa.string()), marks.to_pylist()
        for row, data, bounds in text_slices(texts):
            words = find_words(data, bounds)
            for i in range(len(bounds) - 1):
                low, high = words.first[i], words.first[i + 1]
                starts = read_marks(marks[row + i], AT)["at"].astype(np.int64)
                gone = covered(high - low, starts, starts + size)
                if marks[row + i] == COPY:
                    gone = np.full(high - low, high - low >= size)
                n_words.append(high - low)
                n_removed.append(int(gone.sum()))
                own = bytes(data[bounds[i] : bounds[i + 1]]).split()
                kept.append(b" ".join([w for w, g in zip(own, gone.tolist(), strict=True) if not g] if n_removed[-1] else own).decode())
        return {"n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64()), "text": pa.array(kept, pa.string())}

    kept = [c for c in texts.columns if c not in ("_doc", "_text")]
    found = with_marks(texts, repeated_windows(marked, size), copies)
    return annotate(found, read, KEPT, into, ["_text", "_marks"], kept, kind="binary")
