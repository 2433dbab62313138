"""Arrow text columns as flat byte arrays, and rows annotated in place.

Operators that read whole texts work on slices of an Arrow batch: one byte
array holding many documents, with the bounds between them. Word borders and
window hashes are then array operations, never loops over Python strings.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructType

from bodyledger.session import run_dir

#: Bytes of text that one slice holds, unless a single document is longer.
SLICE_BYTES = 1 << 20

#: The bytes that separate words: space, tab, line feed, vertical tab, form feed, return.
WHITE = np.zeros(256, bool)
WHITE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

#: Every ASCII byte but letters and digits: what separates words without their punctuation.
BREAKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

#: Maps A-Z to a-z and leaves every other byte.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


class Slice(NamedTuple):
    """Documents ``row`` to ``row + len(bounds) - 1`` of a batch; document i is data[bounds[i]:bounds[i + 1]]."""

    row: int
    data: np.ndarray
    bounds: np.ndarray


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """The UTF-8 bytes of a string column in slices of whole documents; null counts as empty."""
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    if not len(texts):
        return
    _, ends, data = texts.buffers()
    bounds = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + limit, "right")) - 1)
        yield Slice(row, raw[bounds[row] : bounds[stop]], bounds[row : stop + 1] - bounds[row])
        row = stop


class Words(NamedTuple):
    """Words of a slice: byte positions of their starts and ends; document i has words first[i] to first[i + 1]."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def find_words(data: np.ndarray, bounds: np.ndarray, separators: np.ndarray = WHITE) -> Words:
    """Maximal runs of bytes that are no separators, within each document."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none, none, np.zeros(len(bounds), np.int64))
    inside = ~separators[data]
    filled = bounds[:-1] < bounds[1:]
    before = np.empty_like(inside)
    before[1:] = inside[:-1]
    before[bounds[:-1][filled]] = False
    after = np.empty_like(inside)
    after[:-1] = inside[1:]
    after[bounds[1:][filled] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    return Words(starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(starts, bounds))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64."""
    both = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        powers = np.full(size, base, np.uint64)
        powers[0] = 1
        both.append(np.multiply.accumulate(powers))
    return both[0], both[1]


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``size`` powers; sizes are rounded up so that few tables are made."""
    return _powers(max(SLICE_BYTES + 1, 1 << int(size).bit_length()))


def mixed(values: np.ndarray) -> np.ndarray:
    """A fixed bijection of 64-bit values that spreads every bit."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))


def prefix_hashes(values: np.ndarray) -> np.ndarray:
    """Polynomial hashes of all prefixes (modulo 2^64), the empty one first."""
    up, _ = powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return sums


def range_hashes(prefixes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the ranges from starts to ends; equal content gives equal hashes wherever it stands."""
    _, down = powers(len(prefixes))
    return mixed((prefixes[ends] - prefixes[starts]) * down[starts])


def word_hashes(data: np.ndarray, words: Words) -> np.ndarray:
    """One 64-bit hash for each word's bytes."""
    return range_hashes(prefix_hashes(BYTE_VALUES[data]), words.starts, words.ends)


def window_starts(first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all windows of ``size`` units that lie in one document, and how many each document has."""
    counts = np.maximum(np.diff(first) - size + 1, 0)
    return ranges(first[:-1], counts), counts


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """starts[i], starts[i] + 1, ... with counts[i] values each, joined."""
    total = int(counts.sum())
    begin = np.cumsum(counts) - counts
    return np.arange(total) + np.repeat(starts - begin, counts)


def covered(length: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``length`` positions lie in any range from starts to ends."""
    change = np.bincount(starts, minlength=length + 1) - np.bincount(ends, minlength=length + 1)
    return np.cumsum(change[:length]) > 0


def annotate(docs: DataFrame, read: Callable[..., dict[str, pa.Array]], result: StructType, into: str,
             text: str | list[str] = "text", keep: list[str] | None = None, kind: str = "string") -> DataFrame:
    """``docs`` with a struct column ``into`` that ``read`` derives from each batch of texts.

    ``read`` takes the column ``text`` of a batch (or several columns, if it is
    a list), read as type ``kind``, and returns an array for each field of
    ``result``. ``keep`` names the columns to carry along (all by default); a
    carried column named ``into`` is replaced. Nothing is shuffled.
    """
    kept = [c for c in (docs.columns if keep is None else keep) if c != into]
    schema = StructType([docs.schema[c] for c in kept]).add(into, result)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = read(*batch.columns[len(kept) :])
            column = pa.StructArray.from_arrays([found[f] for f in result.names], result.names)
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], column], [*kept, into])

    inputs = [text] if isinstance(text, str) else text
    return docs.select(*(docs[f"`{c}`"] for c in kept), *(
        docs[f"`{c}`"].cast(kind).alias(f"_input_{i}") for i, c in enumerate(inputs))).mapInArrow(run, schema)


def per_document(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of values between consecutive bounds."""
    sums = np.concatenate(([0], np.cumsum(values)))
    return sums[bounds[1:]] - sums[bounds[:-1]]


#: The setting by which Spark removes a query's shuffle files as soon as the query ends.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(frame: DataFrame, name: str) -> DataFrame:
    """The frame, written once to a new folder in the session's shared storage and read from there.

    What was shuffled for it is freed at once, so later steps don't need disk on top of it.
    """
    path, conf = run_dir(frame.sparkSession, f"llm-{name}"), frame.sparkSession.conf
    before = conf.get(FREE_SHUFFLES, "false")
    conf.set(FREE_SHUFFLES, "true")
    try:
        frame.write.parquet(path)
    finally:
        conf.set(FREE_SHUFFLES, before)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def struct_of(**fields: DataType) -> StructType:
    """A struct type from names and types."""
    made = StructType()
    for name, kind in fields.items():
        made = made.add(name, kind)
    return made


def groups_of(values: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs of a value and its owner."""
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return values[new], owner[new]
