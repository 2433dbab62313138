"""Repeated byte strings of 50 bytes and more, found by sorting suffixes.

Suffixes are compared through prefix polynomial hashes: binary search over
their common length finds where two of them first differ, so a comparison takes
a logarithmic number of steps, and a merge sort needs few comparisons. Equal
neighbours are then checked byte by byte.

Sorting every suffix of a corpus against all others isn't needed. Each string
of 50 bytes holds an anchor, a 20-byte stretch with the smallest hash inside
it, and equal strings hold equal anchors. Only suffixes that start around an
anchor which other texts have too are sorted, each against those around the
same anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType

from bodyledger.llm.columns import (
    BYTE_VALUES, annotate, covered, mixed, powers, prefix_hashes, range_hashes, ranges, stored, struct_of, text_slices,
    window_starts,
)
from bodyledger.llm.exchange import (
    COPY, answered, by_document, groups, identified, in_buckets, later_copies, read_marks, settle_shared, shared, smallest_in_windows,
    spread, with_marks,
)

#: Bytes of a repeated string, and of an anchor.
SIZE, ANCHOR_SIZE = 50, 20
#: Starts that a string can have around its anchor, and bytes that all of them span.
REACH = SIZE - ANCHOR_SIZE
SPAN = SIZE + REACH

ANCHOR = np.dtype([("key", "u8"), ("doc", "i8"), ("text", "u8"), ("at", "i4")])
SHARED = np.dtype([("key", "u8"), ("doc", "i8"), ("at", "i4")])
ANCHOR_PLACE = np.dtype([("key", "u8"), ("at", "i4")])
#: An anchor with the bytes around it; strings may start from ``low`` to ``high`` of them.
CONTEXT = np.dtype([("key", "u8"), ("doc", "i8"), ("at", "i4"), ("low", "u1"), ("high", "u1"), ("bytes", f"V{SPAN}")])
RUN = np.dtype([("doc", "i8"), ("start", "i4"), ("end", "i4")])
RUN_PLACE = np.dtype([("start", "i4"), ("end", "i4")])
#: Bits of an anchor's hash that are compared; strings around equal ones are compared byte by byte later.
KEY_BITS = np.uint64((1 << 48) - 1)
#: Neighbouring columns whose suffixes are ruled out together.
STEP = 4
#: Contexts whose suffixes are sorted at a time.
BLOCK = 20_000

KEPT = struct_of(n_bytes=LongType(), n_removed=LongType(), n_spans=LongType(), kept=BinaryType())


def anchors(docs: DataFrame) -> DataFrame:
    """Anchors of every text, packed by bucket of their hash."""
    def find(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        ids = batch.column(0).to_numpy()
        for row, data, bounds in text_slices(batch.column(1)):
            prefixes = prefix_hashes(BYTE_VALUES[data])
            starts, counts = window_starts(bounds, ANCHOR_SIZE)
            first = np.concatenate(([0], np.cumsum(counts)))
            hashes = range_hashes(prefixes, starts, starts + ANCHOR_SIZE)
            chosen = smallest_in_windows(hashes, first, REACH + 1)
            document = np.searchsorted(first, chosen, "right") - 1
            found = np.empty(len(chosen), ANCHOR)
            found["key"], found["doc"] = hashes[chosen] & KEY_BITS, ids[row + document]
            found["text"] = range_hashes(prefixes, bounds[:-1], bounds[1:])[document]
            found["at"] = starts[chosen] - bounds[document]
            yield found

    return in_buckets(docs.where("_doc is not null").select("_doc", "_text"), find, settle_shared)


def shared_anchors(packed: DataFrame) -> DataFrame:
    """Documents with the anchors that another text has too."""
    found = answered(packed, ANCHOR, lambda asked, settled: np.concatenate((asked[shared(asked)], settled))[list(SHARED.names)])
    return by_document(found, SHARED)


def first_with_context(items: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order of the contexts by key and bytes, where each distinct one starts, and whether a smaller document has an item's context."""
    order = np.lexsort((items["doc"], context_hashes(items), items["key"]))
    ordered = items[order]
    new = np.ones(len(items), bool)
    new[1:] = (ordered["key"][1:] != ordered["key"][:-1]) | (ordered["bytes"][1:] != ordered["bytes"][:-1]) | (
        ordered["low"][1:] != ordered["low"][:-1]) | (ordered["high"][1:] != ordered["high"][:-1])
    starts = np.flatnonzero(new)
    later = np.zeros(len(items), bool)
    if len(items):
        later[order] = ordered["doc"] > spread(ordered["doc"][starts], starts, len(items))
    return order, starts, later


def context_hashes(items: np.ndarray) -> np.ndarray:
    return prefix_table(items)[:, -1] ^ mixed(items["low"].astype(np.uint64) << np.uint64(8) | items["high"])


def letters(items: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(items["bytes"]).view(np.uint8).reshape(len(items), SPAN)


def prefix_table(items: np.ndarray) -> np.ndarray:
    """Polynomial hashes of every prefix of each context."""
    table = np.zeros((len(items), SPAN + 1), np.uint64)
    np.cumsum(BYTE_VALUES[letters(items)] * powers(SPAN)[0][:SPAN], axis=1, out=table[:, 1:])
    return table


def full_runs(items: np.ndarray) -> np.ndarray:
    """The bytes of all strings around each anchor."""
    found = np.empty(len(items), RUN)
    found["doc"] = items["doc"]
    found["start"] = items["at"] - REACH + items["low"]
    found["end"] = items["at"] - REACH + items["high"].astype(np.int32) + SIZE
    return found


def settle_contexts(items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of documents with the same context, only the smallest has to be compared with others."""
    _, _, later = first_with_context(items)
    return items[~later], items[later]


def contexts(marked: DataFrame) -> DataFrame:
    """The bytes around the shared anchors of each document, packed by bucket of the anchor."""
    def find(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        ids, marks = batch["_doc"].fill_null(-1).to_numpy(), batch["_marks"].to_pylist()
        for row, data, bounds in text_slices(batch["_text"]):
            padded = np.concatenate((np.zeros(REACH, np.uint8), data, np.zeros(SPAN, np.uint8)))
            for i in range(len(bounds) - 1):
                if marks[row + i] in (None, COPY):
                    continue
                own, length = read_marks(marks[row + i], ANCHOR_PLACE), int(bounds[i + 1] - bounds[i])
                found = np.empty(len(own), CONTEXT)
                found["key"], found["doc"], found["at"] = own["key"], ids[row + i], own["at"]
                low, high = np.maximum(REACH - own["at"], 0), np.minimum(REACH, length - SIZE + REACH - own["at"])
                found["low"], found["high"] = low, np.maximum(high, 0)
                columns = np.arange(SPAN)[None, :]
                around = padded[own["at"][:, None] + int(bounds[i]) + columns]
                around[(columns < low[:, None]) | (columns >= (high + SIZE)[:, None])] = 0
                found["bytes"] = np.ascontiguousarray(around).view(f"V{SPAN}").ravel()
                yield found[high >= low]

    return in_buckets(marked.select("_doc", "_text", "_marks"), find, settle_contexts)


def sort_suffixes(text: np.ndarray, table: np.ndarray, row: np.ndarray, column: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge sort of the suffixes text[row, column:column + SIZE] within each group.

    ``group`` is ascending and a group's suffixes share their column. Returns
    the order and which suffixes equal the one before them. All groups merge
    runs of the same width at once.
    """
    order, n = np.arange(len(row)), len(row)
    begin = np.searchsorted(group, group)
    end = np.searchsorted(group, group, "right")

    hashes, hash_at = table.ravel(), row * (SPAN + 1) + column
    flat, byte_at = text.ravel(), row * SPAN + column

    def common(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Length of the common start of two suffixes: all of it at once, or else by binary search over equal hashes."""
        a, b = hash_at[left], hash_at[right]
        shift = hashes[a] - hashes[b]
        found = np.where(hashes[a + SIZE] - hashes[b + SIZE] == shift, SIZE, 0)
        differ = np.flatnonzero(found == 0)
        a, b, shift, length = a[differ], b[differ], shift[differ], np.zeros(len(differ), np.int64)
        for step in (32, 16, 8, 4, 2, 1):
            longer = np.minimum(length + step, SIZE - 1)
            length = np.where(hashes[a + longer] - hashes[b + longer] == shift, longer, length)
        found[differ] = length
        return found

    width = 1
    while n and width < int((end - begin).max()):
        inside = np.arange(n) - begin
        run = inside // width
        low = np.minimum(begin + (run ^ 1) * width, end)
        first, high = low.copy(), np.minimum(low + width, end)
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) // 2
            mine, other = order[active], order[middle]
            same = common(mine, other)
            after = (run[active] & 1) == 1
            differ = np.flatnonzero(same < SIZE)
            after[differ] = flat[byte_at[other[differ]] + same[differ]] < flat[byte_at[mine[differ]] + same[differ]]
            low[active] = np.where(after, middle + 1, low[active])
            high[active] = np.where(after, high[active], middle)
            active = active[low[active] < high[active]]
        merged = np.empty(n, np.int64)
        merged[begin + (run & ~1) * width + inside % width + low - first] = order
        order, width = merged, width * 2
    equal = np.zeros(n, bool)
    beside = np.flatnonzero(group[1:] == group[:-1]) + 1
    beside = beside[common(order[beside - 1], order[beside]) == SIZE]
    span = np.arange(SIZE)[None, :]
    a, b = order[beside - 1], order[beside]
    equal[beside[(text[row[a][:, None], column[a][:, None] + span] == text[row[b][:, None], column[b][:, None] + span]).all(1)]] = True
    return order, equal


def repeated_runs(asked: np.ndarray, settled: np.ndarray) -> np.ndarray:
    """Runs of bytes that lie in a string which a smaller document has too."""
    order, starts, later = first_with_context(asked)
    found = [full_runs(settled), full_runs(asked[later])]
    distinct = asked[order[starts]]
    # A document can have a context at several places. One of them is compared, and all get what is found.
    places = np.add.reduceat((~later[order]).astype(np.int64), starts) if len(starts) else starts
    _, edges = groups(distinct["key"])
    sizes = np.diff(np.append(edges, len(distinct)))
    several = np.repeat(sizes > 1, sizes)
    distinct, starts, places = distinct[several], starts[several], places[several]
    key_start = np.flatnonzero(np.diff(distinct["key"], prepend=~distinct["key"][:1])) if len(distinct) else np.zeros(0, np.int64)
    at = 0
    while at < len(distinct):
        next_start = np.searchsorted(key_start, at + BLOCK)
        stop = int(key_start[next_start]) if next_start < len(key_start) else len(distinct)
        runs = _runs_of_block(distinct[at:stop])
        context = at + runs["doc"]
        same = asked[order[ranges(starts[context], places[context])]]
        runs = np.repeat(runs, places[context])
        runs["doc"] = same["doc"]
        runs["start"] += same["at"] - REACH
        runs["end"] += same["at"] - REACH
        found.append(joined_runs(runs))
        at = stop
    return np.concatenate(found)


def with_repeated_middle(items: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Which suffixes (context, column) may equal another one of the same anchor and column.

    Suffixes of STEP neighbouring columns have nearly all their bytes in common.
    If no other context has those, none of these suffixes has an equal.
    """
    possible = np.zeros((len(items), REACH + 1), bool)
    keys = mixed(items["key"])
    for first in range(0, REACH + 1, STEP):
        last = min(first + STEP - 1, REACH)
        middle = keys + table[:, first + SIZE] - table[:, last]
        order, starts = groups(middle)
        sizes = np.diff(np.append(starts, len(order)))
        possible[order[np.repeat(sizes > 1, sizes)], first : last + 1] = True
    columns = np.arange(REACH + 1)[None, :]
    return possible & (columns >= items["low"][:, None]) & (columns <= items["high"][:, None])


def _runs_of_block(items: np.ndarray) -> np.ndarray:
    """Runs of each context's bytes that a smaller document has too, with the context's number in place of the document."""
    table = prefix_table(items)
    number = np.cumsum(np.diff(items["key"], prepend=items["key"][:1]) != 0)
    row, column = np.nonzero(with_repeated_middle(items, table))
    group = number[row] * (REACH + 1) + column
    by_group = np.argsort(group, kind="stable")
    row, column, group = row[by_group], column[by_group], group[by_group]
    order, equal = sort_suffixes(letters(items), table, row, column, group)
    starts = np.flatnonzero(~equal)
    docs = items["doc"][row[order]]
    hit = order[docs > spread(np.minimum.reduceat(docs, starts), starts, len(docs))]
    found = np.empty(len(hit), RUN)
    found["doc"], found["start"] = row[hit], column[hit]
    found["end"] = found["start"] + SIZE
    return joined_runs(found)


def joined_runs(runs: np.ndarray) -> np.ndarray:
    """The runs with those joined that start at most one byte after the one before them in their document."""
    runs = runs[np.lexsort((runs["start"], runs["doc"]))]
    new = np.ones(len(runs), bool)
    new[1:] = (runs["doc"][1:] != runs["doc"][:-1]) | (runs["start"][1:] > runs["start"][:-1] + 1)
    starts = np.flatnonzero(new)
    found = runs[starts]
    found["end"] = np.maximum.reduceat(runs["end"], starts) if len(runs) else runs["end"]
    return found


def remove_repeated_bytes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", into: str = "deduplicated",
                          keep: list[str] | None = None, whole_characters: bool = False) -> DataFrame:
    """``docs`` with a struct column in place of the text: the text without byte strings that smaller documents have.

    A byte is removed if a string of 50 bytes around it also starts in a
    document with a smaller id. Fields: ``n_bytes``, ``n_removed``, ``n_spans``
    (runs of removed bytes) and ``kept`` (the other bytes). A character may be cut,
    unless ``whole_characters`` also removes the rest of each. Null texts are empty. Rows that share an id count as one document and
    lose what any of them shares with smaller ids; rows without an id lose
    nothing. A column named ``into`` is replaced.
    """
    texts = identified(docs, doc_id, text, keep)
    copies = later_copies(texts)
    # Both steps are stored, so that the disk holds the shuffled items of one of them at a time.
    marked = with_marks(texts, stored(shared_anchors(anchors(texts)), "anchors"), copies)
    runs = stored(by_document(answered(contexts(marked), CONTEXT, lambda asked, settled: joined_runs(repeated_runs(asked, settled))), RUN), "runs")

    def read(texts: pa.Array, marks: pa.Array) -> dict[str, pa.Array]:
        rows: dict[str, list] = {name: [] for name in KEPT.names}
        marks = marks.to_pylist()
        for row, data, bounds in text_slices(texts):
            for i in range(len(bounds) - 1):
                own = data[bounds[i] : bounds[i + 1]]
                if marks[row + i] is None:
                    result = len(own), 0, 0, own.tobytes()
                elif marks[row + i] == COPY:
                    result = (len(own), len(own), 1, b"") if len(own) >= SIZE else (len(own), 0, 0, own.tobytes())
                else:
                    found = read_marks(marks[row + i], RUN_PLACE)
                    found = found[found["end"] <= len(own)]
                    gone = covered(len(own), found["start"], found["end"])
                    if whole_characters:
                        character = np.cumsum((own & 0xC0) != 0x80)
                        gone = (np.bincount(character, gone) > 0)[character]
                    spans = int((gone & ~np.concatenate(([False], gone[:-1]))).sum())
                    result = len(own), int(gone.sum()), spans, own[~gone].tobytes()
                for name, value in zip(KEPT.names, result, strict=True):
                    rows[name].append(value)
        return {name: pa.array(values, pa.binary() if name == "kept" else pa.int64()) for name, values in rows.items()}

    kept = [c for c in texts.columns if c not in ("_doc", "_text")]
    return annotate(with_marks(texts, runs, copies), read, KEPT, into, ["_text", "_marks"], kept, kind="binary")
