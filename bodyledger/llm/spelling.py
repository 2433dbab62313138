"""Spelling variants: words that differ by one letter, grouped under the form that occurs most.

One error leaves the first or the last half of a word intact. Words are dealt
out by such halves, and within a group a bit-sliced index holds, for each
position and letter, one bit for every word that has the letter there. Running
along a word, the sets of words that agree so far without an error and with one
(a letter replaced, inserted or left out, so that positions shift) are kept for
64 words in one machine word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType

from bodyledger.llm.columns import LOWER, find_words, ranges, stored, struct_of, text_slices
from bodyledger.llm.word_counts import counted, values_between

#: Words of a group that one task looks up; larger groups are shared out.
SHARE = 20_000
#: Cells of the index (positions times machine words) and pairs of a word and a machine word held at once.
CELLS, PAIRS = 100_000, 500_000

COUNTS = struct_of(word=BinaryType(), n=LongType())
NEAR = struct_of(word=StringType(), n_near=LongType(), near_n=LongType(), near=StringType())

_LETTERS = np.array([chr(b).isalpha() and b < 128 for b in range(256)])


def count_words(docs: DataFrame, text: str = "text", shortest: int = 7, least: int = 2) -> DataFrame:
    """How often each Latin word (A-Z in lower case) of at least ``shortest`` letters occurs, if ``least`` times or more.

    Words are maximal runs of A-Z, a-z and U+00C0 to U+00FF. Null texts have none.
    """
    def tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in batches:
            for _, data, bounds in text_slices(batch.column(0)):
                # U+00C0 to U+00FF are the characters whose first byte is C3.
                inside = _LETTERS[data] | (data == 0xC3)
                inside[1:] |= data[:-1] == 0xC3
                runs = find_words(np.where(inside, data, 0x20), bounds)
                letters = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
                long = letters[runs.ends] - letters[runs.starts] >= shortest
                counts = values_between(LOWER[data], runs.starts[long], runs.ends[long]).value_counts()
                yield pa.table({"word": counts.field(0).cast(pa.binary()), "n": counts.field(1)})

    words = docs.select(F.col(f"`{text}`").cast("string")).mapInArrow(lambda batches: counted(tables(batches), ["word"]), COUNTS)
    return words.groupBy(F.col("word").cast("string").alias("word")).agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _half(length):
    """Letters that two words share at one end if they differ by one letter and the shorter has ``length``."""
    return length // 2


def _search(words: list[bytes], n: np.ndarray, size: np.ndarray, backward: np.ndarray, asks: np.ndarray,
            groups: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows (one that asks, one near it) of whole groups. ``groups`` are the rows where groups begin, and the end.

    A group's words have ``size`` letters or one more and agree in half of them, at the end if ``backward``.
    """
    count = np.diff(groups)
    group = np.repeat(np.arange(len(count)), count)
    blocks = -(-count // 64)
    first_block = np.cumsum(blocks) - blocks
    rest = [(w[::-1] if b else w)[_half(s) :] for w, s, b in zip(words, size.tolist(), backward.tolist(), strict=True)]
    lengths = np.array(list(map(len, rest)))
    longest = int(lengths.max())
    if len(count) > 1 and int(blocks.sum()) * (longest + 2) > CELLS:
        middle = len(count) // 2
        for part in (groups[: middle + 1], groups[middle:]):
            rows = slice(part[0], part[-1])
            for a, b in _search(words[rows], n[rows], size[rows], backward[rows], asks[rows], part - part[0]):
                yield a + part[0], b + part[0]
        return
    texts = np.frombuffer(b"".join(r.ljust(longest, b"\0") for r in rest), np.uint8).reshape(len(rest), longest)
    alphabet = np.unique(texts)
    texts = np.searchsorted(alphabet, texts)
    place = np.arange(len(words)) - groups[group]
    block, bit = first_block[group] + place // 64, np.uint64(1) << (place % 64).astype(np.uint64)
    # Position p of the words is slice p + 1; the slices around them are empty.
    index = np.zeros((longest + 2, len(alphabet), int(blocks.sum())), np.uint64)
    np.bitwise_or.at(index, (np.arange(1, longest + 1)[None, :], texts, block[:, None]), bit[:, None])
    of_length = np.zeros((longest + 2, index.shape[2]), np.uint64)
    np.bitwise_or.at(of_length, (lengths, block), bit)
    head = pd.factorize(np.array([w[: _half(s)] for w, s in zip(words, size.tolist(), strict=True)], object))[0]
    shorter = np.array(list(map(len, words))) == size

    asking = np.flatnonzero(asks & (count[group] > 1))
    for length in np.unique(lengths[asking]).tolist():
        rows = asking[lengths[asking] == length]
        some = np.repeat(rows, blocks[group[rows]])
        among = ranges(first_block[group[rows]], blocks[group[rows]])
        for low in range(0, len(some), PAIRS):
            row, lane = some[low : low + PAIRS], among[low : low + PAIRS]
            exact = np.full(len(row), ~np.uint64(0))
            replaced, inserted, left_out = (np.zeros(len(row), np.uint64) for _ in range(3))
            for i in range(length):
                letter = texts[row, i]
                here = index[i + 1, letter, lane]
                inserted = (inserted | exact) & index[i + 2, letter, lane]
                left_out = (left_out & index[i, letter, lane]) | exact
                replaced = (replaced & here) | (exact & ~here)
                exact &= here
            found = np.where(shorter[row], (replaced & of_length[length, lane]) | ((inserted | exact) & of_length[length + 1, lane]),
                             left_out & of_length[length - 1, lane])
            hits = np.flatnonzero(found)
            which, bits = np.nonzero(np.unpackbits(found[hits].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
            asked, lane = row[hits[which]], lane[hits[which]]
            near = groups[group[asked]] + (lane - first_block[group[asked]]) * 64 + bits
            # Words that agree at both ends meet in two groups; the one of their beginnings counts.
            new = ~backward[asked] | (head[asked] != head[near])
            yield asked[new], near[new]


def _best(words: list[bytes], n: np.ndarray, pairs: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """For each word with near ones: how many, and the most frequent of them (the smallest, if several are)."""
    asked, near = (np.concatenate(column) for column in zip(*pairs)) if pairs else (np.zeros(0, np.int64),) * 2
    order = np.argsort(np.array(words, object), kind="stable")
    rank = np.empty(len(words), np.int64)
    rank[order] = np.arange(len(words))
    order = np.lexsort((rank[near], -n[near], asked))
    asked, near = asked[order], near[order]
    first = np.flatnonzero(np.diff(asked, prepend=-1))

    def texts(rows: np.ndarray) -> pa.Array:
        return pa.array([words[i].decode("latin-1") for i in rows.tolist()], pa.string())

    return pa.RecordBatch.from_arrays([texts(asked[first]), pa.array(np.diff(np.append(first, len(asked)))),
                                       pa.array(n[near[first]]), texts(near[first])], NEAR.names)


def near_words(words: DataFrame) -> DataFrame:
    """For each Latin word (word, n) that has words one letter away: n_near, and the most frequent of them (near, near_n)."""
    size, length = F.col("size"), F.length("word")
    sized = words.select("word", "n", F.explode(F.array(length, length - 1)).alias("size")).where("size > 1")
    half = F.floor(size / 2).cast("int")
    ends = F.array(F.struct(F.lit(False).alias("backward"), F.substring("word", F.lit(1), half).alias("half")),
                   F.struct(F.lit(True).alias("backward"), F.substring("word", length - half + 1, half).alias("half")))
    dealt = sized.select("word", "n", "size", F.explode(ends).alias("end")).select("word", "n", "size", "end.*")
    key = ["size", "backward", "half"]
    large = dealt.groupBy(key).agg(F.ceil(F.count("*") / SHARE).cast("int").alias("shares")).where("shares > 1")
    shares = F.coalesce("shares", F.lit(1))
    shared = dealt.join(large, key, "left").select(
        *key, "word", "n", shares.alias("shares"), F.explode(F.sequence(F.lit(0), shares - 1)).alias("share")).select(
        *key, "share", "word", "n", (F.pmod(F.xxhash64("word"), F.col("shares")) == F.col("share")).alias("asks"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []

        def searched(table: pa.Table) -> pa.RecordBatch:
            names = [w.encode("latin-1") for w in table["word"].to_pylist()]
            n, size, backward, asks = (table[c].to_numpy() for c in ("n", "size", "backward", "asks"))
            return _best(names, n, list(_search(names, n, size, backward, asks, np.append(begins(table), len(names)))))

        def begins(table: pa.Table) -> np.ndarray:
            codes = [pd.factorize(table[c].to_numpy())[0] for c in (*key, "share")]
            return np.flatnonzero(reduce(np.logical_or, (np.diff(c, prepend=-1) != 0 for c in codes)))

        for batch in batches:
            if not batch.num_rows:
                continue
            waiting.append(batch)
            # The last group may go on in the next batch.
            table = pa.Table.from_batches(waiting[-1:])
            if last := int(begins(table)[-1]):
                table = pa.Table.from_batches(waiting)
                cut = table.num_rows - batch.num_rows + last
                yield searched(table.slice(0, cut))
                waiting = table.slice(cut).to_batches()
        if waiting:
            yield searched(pa.Table.from_batches(waiting))

    found = shared.repartition(*key, "share").sortWithinPartitions(*key, "share").mapInArrow(run, NEAR)
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", (-F.col("best.less")).alias("near_n"), "best.near")


def spelling_variants(docs: DataFrame, text: str = "text", shortest: int = 7, least: int = 2, ratio: int = 10) -> DataFrame:
    """Every Latin word of the texts with the form it is probably a variant of.

    ``form`` is the most frequent word one letter away (inserted, left out or
    replaced; of equals the smallest), if it occurs at least ``ratio`` times as
    often, else null. ``root`` is where following forms ends. Columns: word, n,
    n_near, form, form_n, root. ``count_words`` says what ``shortest`` and
    ``least`` do; empty tables and texts give no rows.
    """
    if ratio < 2:
        raise ValueError("a form must occur more often than its variants")
    words = stored(count_words(docs, text, shortest, least), "words")
    fits = F.col("near_n") >= ratio * F.col("n")
    found = stored(words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(fits, F.col("near")).alias("form"), F.when(fits, F.col("near_n")).alias("form_n")), "forms")
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    # Each pass doubles the steps taken. Counts grow with every step, so there are few.
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        passed = stored(roots.join(further, "root", "left").select("word", F.coalesce("beyond", "root").alias("root"), "beyond"), "roots")
        roots = passed.select("word", "root")
        if passed.where("beyond is not null").isEmpty():
            break
    return found.join(roots, "word", "left").select(*found.columns, F.coalesce("root", "word").alias("root"))
