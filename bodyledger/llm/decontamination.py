"""Benchmark decontamination: find test questions and answers inside documents.

One Aho-Corasick automaton holds every window of 13 words of the normalised
benchmark texts. Each document is normalised the same way and scanned once;
matches are mapped back to byte offsets in the original text.
"""

from __future__ import annotations

from uuid import uuid4

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType

from bodyledger.llm.columns import annotate, covered, struct_of

#: Lower-cases A-Z and turns every ASCII byte that is no letter or digit into a space.
NORMAL = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)

#: Characters of benchmark text that one automaton may hold (about 40 bytes of memory each and more).
BLOCK_CHARS = 2_000_000

RESULT = struct_of(
    n_words=LongType(),
    items=ArrayType(StringType()),
    word_runs=ArrayType(ArrayType(LongType())),
    byte_runs=ArrayType(ArrayType(LongType())),
)


def normalised(text: str | None) -> str:
    """The words of a text between single spaces, with a space at both ends; one character for each UTF-8 byte."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(NORMAL).split()
    return " ".join(["", *(w.decode("latin-1") for w in words), ""]) if words else " "


def windows(text: str | None, size: int) -> list[str]:
    """Every run of ``size`` words, or the whole text if it has fewer words, but not none."""
    words = normalised(text).split(" ")[1:-1]
    return [f" {' '.join(words[i : i + size])} " for i in range(max(1, len(words) - size + 1))] if words else []


_BUILT: dict[str, tuple[ahocorasick.Automaton, list[list[str]]]] = {}


def _automaton(key: str, patterns: Broadcast) -> tuple[ahocorasick.Automaton, list[list[str]]]:
    """The automaton of one block of patterns, built once in each Python worker."""
    if key in _BUILT:
        return _BUILT[key]
    made, items = ahocorasick.Automaton(), []
    for pattern, owners in patterns.value:
        made.add_word(pattern, (pattern.count(" ") - 1, len(items)))
        items.append(owners)
    if items:
        made.make_automaton()
    _BUILT.clear()
    _BUILT[key] = made, items
    return made, items


def _word_bounds(raw: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets at which the words of an original text start and end."""
    inside = np.frombuffer(b" " + raw.translate(NORMAL) + b" ", np.uint8) != 32
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def _runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(np.concatenate(([0], mask.astype(np.int8), [0]))))
    return edges[::2], edges[1::2]


def scan(docs: DataFrame, patterns: Broadcast, into: str, text: str, keep: list[str] | None) -> DataFrame:
    """``docs`` with the matches of one block of patterns in a struct column."""
    key = uuid4().hex

    def read(texts: pa.Array) -> dict[str, pa.Array]:
        automaton, owners = _automaton(key, patterns)
        rows: dict[str, list] = {name: [] for name in RESULT.names}
        for value in texts:
            raw = (value.as_py() or "").encode()
            hay = b" ".join([b"", *raw.translate(NORMAL).split(), b""]) or b" "
            n_words = max(hay.count(b" ") - 1, 0)
            matches = list(automaton.iter(hay.decode("latin-1"))) if owners and n_words else []
            items, word_runs, byte_runs = set(), [], []
            if matches:
                spaces = np.flatnonzero(np.frombuffer(hay, np.uint8) == 32)
                ends = np.searchsorted(spaces, [end for end, _ in matches])
                starts = ends - [size for _, (size, _) in matches]
                for owner in {which for _, (_, which) in matches}:
                    items.update(owners[owner])
                first, stop = _runs(covered(n_words, starts, ends))
                begins, finishes = _word_bounds(raw)
                word_runs = np.stack((first, stop), 1).tolist()
                byte_runs = np.stack((begins[first], finishes[stop - 1]), 1).tolist()
            for name, found in zip(RESULT.names, (n_words, sorted(items), word_runs, byte_runs), strict=True):
                rows[name].append(found)
        pairs = pa.list_(pa.list_(pa.int64()))
        kinds = (pa.int64(), pa.list_(pa.string()), pairs, pairs)
        return {name: pa.array(rows[name], kind) for name, kind in zip(RESULT.names, kinds, strict=True)}

    return annotate(docs, read, RESULT, into, text, keep)


def pattern_blocks(benchmark: DataFrame, window: int, item: str, text: str) -> list[list[tuple[str, list[str]]]]:
    """The distinct windows of all benchmark rows with their item ids, in blocks of bounded size.

    The benchmark is a stated query set: it is streamed to the driver and cut
    into blocks, each of which is scanned against all documents.
    """
    blocks: list[dict[str, set[str]]] = [{}]
    size = 0
    for row in benchmark.select(F.col(item).cast("string"), F.col(text).cast("string")).toLocalIterator():
        for pattern in windows(row[1], window):
            if pattern not in blocks[-1]:
                if size + len(pattern) > BLOCK_CHARS * 8:
                    blocks.append({})
                    size = 0
                size += len(pattern)
            blocks[-1].setdefault(pattern, set()).update([row[0]] if row[0] is not None else [])
    return [[(p, sorted(owners)) for p, owners in block.items()] for block in blocks]


def find_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 13, percent: int = 5,
                   item: str = "item_id", text: str = "text", into: str = "contamination",
                   keep: list[str] | None = None) -> DataFrame:
    """``docs`` with a struct column telling which benchmark items each text contains.

    Fields: ``n_words``; ``n_hit`` (words inside any matched window);
    ``items`` (ids of items with a matching window, sorted); ``byte_runs``
    (matched stretches as [start, end) UTF-8 byte offsets of the original
    text); ``contaminated`` (some word is hit, and at least ``percent`` per
    cent of the words are). Null and empty texts have no words and are clean;
    benchmark rows without words match nothing, and a match of a row without
    an id marks words but names no item. A column named ``into`` is replaced.
    """
    spark = docs.sparkSession
    kept = [c for c in (docs.columns if keep is None else keep) if c != into]
    blocks = pattern_blocks(benchmark, window, item, text)
    parts = [f"_matches_{i}" for i in range(len(blocks))]
    found = docs
    for i, (part, block) in enumerate(zip(parts, blocks, strict=True)):
        last = i == len(blocks) - 1
        carried = [*dict.fromkeys([*kept, *([] if last else [text])]), *parts[:i]]
        found = scan(found, spark.sparkContext.broadcast(block), part, text, carried)

    def joined(field: str) -> Column:
        return F.flatten(F.array(*(F.col(p)[field] for p in parts)))

    return found.select(
        *(F.col(f"`{c}`") for c in kept),
        F.struct(
            F.col(parts[0])["n_words"].alias("n_words"),
            _total(_merged(joined("word_runs"))).alias("n_hit"),
            F.array_sort(F.array_distinct(joined("items"))).alias("items"),
            _merged(joined("byte_runs")).alias("byte_runs"),
        ).alias(into),
    ).withColumn(into, F.col(into).withField("contaminated", (F.col(into)["n_hit"] > 0) & (
        F.col(into)["n_hit"] * 100 >= F.col(into)["n_words"] * percent)))


def _merged(runs: Column) -> Column:
    """Sorted runs with overlapping and touching ones joined."""
    empty = F.array().cast("array<array<bigint>>")
    return F.aggregate(F.array_sort(runs), empty, lambda done, run: F.when(
        (F.size(done) > 0) & (F.element_at(F.element_at(done, -1), 2) >= run[0]),
        F.concat(F.slice(done, 1, F.size(done) - 1),
                 F.array(F.array(F.element_at(done, -1)[0], F.greatest(F.element_at(F.element_at(done, -1), 2), run[1])))),
    ).otherwise(F.concat(done, F.array(run))))


def _total(runs: Column) -> Column:
    return F.aggregate(runs, F.lit(0).cast("bigint"), lambda total, run: total + run[1] - run[0])
