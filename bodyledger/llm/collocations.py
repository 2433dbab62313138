"""Phrases whose words stand together more often than chance, for each language.

Every word begins a suffix of up to five words. Suffixes are parted vertically:
all with one beginning go to one group, and a beginning with more suffixes than
a group may hold is extended by a word, until its parts fit. Each group builds
its part of the suffix tree alone, as sorted suffixes cut off at five words, and
reads the count of every phrase from the totals of its leaves. Words too rare to
stand in a result end a suffix.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StringType

from bodyledger.llm.columns import (
    BYTE_VALUES, LOWER, find_words, mixed, prefix_hashes, range_hashes, stored, struct_of, text_slices, word_hashes,
)
from bodyledger.llm.exchange import squeezed, unsqueezed_all
from bodyledger.llm.word_counts import counted, values_between

#: Words of the longest phrase.
DEPTH = 5
#: Suffixes that a group may hold, and the least number of groups, which keeps them even on small inputs.
BUDGET, GROUPS = 300_000, 400
#: Beginnings of one length that may be extended; beyond it, groups hold more.
EXTENDED = 1_000_000
#: Suffixes that a task gathers before it hands them on.
GATHERED = 250_000
#: Frequent words with short numbers, which take less room on their way; the others keep their codes.
NUMBERED = (1 << 16) - 1
#: Bits of the filter that tells rare words; a fuller filter lets more of them pass, which changes no result.
FILTER_BITS = 1 << 26

COUNTS = struct_of(lang=StringType(), word=BinaryType(), n=LongType(), code=LongType())
GROUPED = struct_of(group=IntegerType(), items=BinaryType())
PHRASES = struct_of(codes=ArrayType(LongType()), a=LongType())
SUFFIX = np.dtype([*((f"w{i}", "<u8") for i in range(DEPTH)), ("n", "<u8"), ("least", "u1")])

_STOPS = np.isin(np.arange(256), [*map(ord, ".,;:!?"), *range(0x0A, 0x0E)])
_BETWEEN = _STOPS | np.isin(np.arange(256), (0x20, 0x09))


def _seed_of(lang: str, seed: int) -> np.uint64:
    return np.frombuffer(hashlib.blake2b(lang.encode(), digest_size=8, salt=seed.to_bytes(8, "little")).digest(), "<u8")[0]


def _codes(hashes: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Codes of words in their languages, above the short numbers and 0, which is no word."""
    return np.maximum(mixed(hashes ^ seeds), np.uint64(NUMBERED + 1))


def _seeds(langs: pa.Array, seed: int) -> np.ndarray:
    langs = langs.dictionary_encode()
    return np.array([_seed_of(x, seed) for x in langs.dictionary.to_pylist()], np.uint64)[langs.indices.to_numpy()]


def _with_codes(batch: pa.RecordBatch, seed: int) -> pa.RecordBatch:
    """Counted words with their codes."""
    _, ends, data = batch.column("word").cast(pa.large_binary()).buffers()
    ends = np.frombuffer(ends, np.int64)[: batch.num_rows + 1]
    hashes = range_hashes(prefix_hashes(BYTE_VALUES[np.frombuffer(data or b"", np.uint8)]), ends[:-1], ends[1:])
    return pa.RecordBatch.from_arrays([*batch.columns, pa.array(_codes(hashes, _seeds(batch.column("lang"), seed)).view(np.int64))], COUNTS.names)


def _count_words(docs: DataFrame, seed: int) -> DataFrame:
    """How often each word occurs in each language, with its code."""
    def tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in batches:
            for row, data, bounds in text_slices(batch.column("text")):
                words = find_words(data, bounds, _BETWEEN)
                langs = batch.column("lang").slice(row, len(bounds) - 1).dictionary_encode()
                lang = np.repeat(langs.indices.to_numpy(), np.diff(words.first))
                texts = values_between(LOWER[data], words.starts, words.ends).dictionary_encode()
                pairs, n = np.unique(lang * np.int64(len(texts.dictionary)) + texts.indices.to_numpy(), return_counts=True)
                lang, text = np.divmod(pairs, max(1, len(texts.dictionary)))
                yield pa.table({"lang": langs.dictionary.take(pa.array(lang)), "word": texts.dictionary.take(pa.array(text)).cast(pa.binary()), "n": n})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_with_codes(batch, seed) for batch in counted(tables(batches), ["lang", "word"]) if batch.num_rows)

    return docs.mapInArrow(run, COUNTS).groupBy("lang", F.col("word").cast("string").alias("word"), "code").agg(F.sum("n").alias("n"))


def _filter_of(codes: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with a bit for each code."""
    place = F.pmod("code", F.lit(FILTER_BITS)) + 1
    rows = codes.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    found = np.zeros((FILTER_BITS >> 15, 1 << 12), np.uint8)
    for r in rows:
        found[r["bucket"] - 1] = np.frombuffer(r["bits"], np.uint8)
    return found.reshape(-1)


class Vocabulary(NamedTuple):
    """The filter that rare words don't pass, and the sorted codes of numbered words with their numbers."""

    known: np.ndarray
    codes: np.ndarray
    numbers: np.ndarray

    def look_up(self, codes: np.ndarray) -> np.ndarray:
        """0 for rare words, short numbers for the most frequent ones, codes for the others."""
        place = codes.view(np.int64) % FILTER_BITS
        passed = (self.known[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        return np.where(passed, np.where(self.codes[at] == codes, self.numbers[at], codes), np.uint64(0))


def _suffixes(batch: pa.RecordBatch, vocabulary: Vocabulary, seed: int) -> Iterator[np.ndarray]:
    """One row of DEPTH codes for each suffix of two or more words; 0 stands where it has ended."""
    for row, data, bounds in text_slices(batch.column("text")):
        words = find_words(data, bounds, _BETWEEN)
        if not len(words.starts):
            continue
        seeds = np.repeat(_seeds(batch.column("lang").slice(row, len(bounds) - 1), seed), np.diff(words.first))
        codes = vocabulary.look_up(_codes(word_hashes(LOWER[data], words), seeds))
        stops = np.concatenate(([0], np.cumsum(_STOPS[data])))
        follows = np.zeros(len(codes) + DEPTH, bool)
        follows[1 : len(codes)] = (stops[words.starts[1:]] == stops[words.ends[:-1]]) & (codes[:-1] > 0)
        follows[words.first[:-1][words.first[:-1] < len(codes)]] = False
        padded = np.concatenate((codes, np.zeros(DEPTH, np.uint64)))
        follows[: len(codes)] &= codes > 0
        begins = np.flatnonzero(follows[1 : len(codes) + 1])
        found = np.zeros((len(begins), DEPTH), np.uint64)
        found[:, 0] = codes[begins]
        goes_on = np.ones(len(begins), bool)
        for i in range(1, DEPTH):
            goes_on &= follows[begins + i]
            found[:, i] = np.where(goes_on, padded[begins + i], 0)
        yield found


def _beginning(suffixes: np.ndarray, words: int) -> np.ndarray:
    """One number for the first words of each suffix."""
    found = np.zeros(len(suffixes), np.uint64)
    for i in range(words):
        found = mixed(found * np.uint64(3) + suffixes[:, i])
    return found


def _joined(suffixes: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different suffixes in order, with their added counts."""
    order = np.lexsort(suffixes.T[::-1])
    suffixes, n = suffixes[order], n[order]
    first = np.flatnonzero(np.concatenate((np.ones(min(1, len(n)), bool), (suffixes[1:] != suffixes[:-1]).any(1))))
    return suffixes[first], np.add.reduceat(n, first) if len(n) else n


def _gathered(batches: Iterator[pa.RecordBatch], find: Callable[[pa.RecordBatch], Iterator[np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Different suffixes and their counts, over as many batches as fit the memory."""
    held, rows = [], 0
    for batch in batches:
        for suffixes in find(batch):
            held.append((suffixes, np.ones(len(suffixes), np.uint64)))
            rows += len(suffixes)
            if rows > GATHERED:
                held = [_joined(*map(np.concatenate, zip(*held)))]
                rows = len(held[0][1])
                if rows > GATHERED // 2:
                    yield held.pop()
                    rows = 0
    if rows:
        yield _joined(*map(np.concatenate, zip(*held)))


def _heavy_beginnings(docs: DataFrame, words: DataFrame, vocabulary, seed: int, budget: int) -> tuple[list[np.ndarray], list[tuple[list[int], int]]]:
    """Beginnings of one to DEPTH - 1 words with more than ``budget`` suffixes: sorted numbers by length, and their codes and counts."""
    rows = [([r["code"]], r["n"]) for r in words.where(F.col("n") > budget).select("code", "n").collect()]
    levels, found = [], []
    for length in range(1, DEPTH):
        codes = np.array([c for c, _ in rows], np.int64).reshape(len(rows), length).view(np.uint64)
        levels.append(np.sort(_beginning(codes, length)))
        found += rows
        if not rows or length == DEPTH - 1:
            break
        heavy = docs.sparkSession.sparkContext.broadcast(levels[-1])

        def run(batches: Iterator[pa.RecordBatch], length=length, heavy=heavy) -> Iterator[pa.RecordBatch]:
            def longer(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
                for suffixes in _suffixes(batch, vocabulary.value, seed):
                    yield suffixes[np.isin(_beginning(suffixes, length), heavy.value) & (suffixes[:, length] > 0)][:, : length + 1]

            for suffixes, n in _gathered(batches, longer):
                yield pa.RecordBatch.from_arrays([pa.array(list(suffixes.view(np.int64)), pa.list_(pa.int64())), pa.array(n.astype(np.int64))], PHRASES.names)

        counts = docs.mapInArrow(run, PHRASES).groupBy("codes").agg(F.sum("a").alias("a")).where(F.col("a") > budget)
        rows = [(list(r["codes"]), r["a"]) for r in counts.collect()]
    return levels, found


def _numbered(words: DataFrame) -> tuple[Vocabulary, DataFrame]:
    """The vocabulary of frequent words, and the words with short numbers in place of the codes of the most frequent."""
    top = [r["code"] for r in words.orderBy(F.desc("n"), "code").limit(NUMBERED).select("code").collect()]
    codes = np.array([*top, 0], np.int64).view(np.uint64)
    order = np.argsort(codes)
    vocabulary = Vocabulary(_filter_of(words), codes[order], np.append(np.arange(1, len(top) + 1), 0).astype(np.uint64)[order])
    numbers = words.sparkSession.createDataFrame(list(zip(top, range(1, len(top) + 1))), "code bigint, number bigint")
    return vocabulary, words.join(F.broadcast(numbers), "code", "left").select("lang", "word", "n", F.coalesce("number", "code").alias("code"))


def count_phrases(docs: DataFrame, frequent: DataFrame, vocabulary: Vocabulary, seed: int, least: int) -> DataFrame:
    """Phrases of two to DEPTH words that occur ``least`` times or more, as codes of their words, with their counts."""
    spark = docs.sparkSession
    vocabulary = spark.sparkContext.broadcast(vocabulary)
    total = frequent.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    budget = max(min(BUDGET, total // GROUPS), total // EXTENDED, 1)
    levels, heavy = _heavy_beginnings(docs, frequent, vocabulary, seed, budget)
    levels = spark.sparkContext.broadcast(levels)
    groups = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // budget))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for suffixes, n in _gathered(batches, lambda batch: _suffixes(batch, vocabulary.value, seed)):
            beginning, words_in = _beginning(suffixes, 1), np.ones(len(n), np.uint8)
            for length, heavy in enumerate(levels.value, 1):
                extended = (words_in == length) & np.isin(beginning, heavy)
                beginning[extended] = _beginning(suffixes[extended], length + 1)
                words_in[extended] += 1
            items = np.empty(len(n), SUFFIX)
            for i in range(DEPTH):
                items[f"w{i}"] = suffixes[:, i]
            items["n"], items["least"] = n, words_in
            group = (beginning % np.uint64(groups)).astype(np.int64)
            # A suffix that ends within its group's beginning was counted with the beginning.
            whole = np.flatnonzero(suffixes[np.arange(len(n)), words_in - 1] > 0)
            order = whole[np.argsort(group[whole], kind="stable")]
            items, group = items[order], group[order]
            first = np.flatnonzero(np.diff(group, prepend=-1))
            yield pa.RecordBatch.from_arrays([pa.array(group[first].astype(np.int32)), pa.array(
                [squeezed(items[a:b]) for a, b in zip(first, np.append(first[1:], len(items)), strict=True)], pa.binary())], GROUPED.names)

    def grow(table: pa.Table) -> pa.Table:
        items = unsqueezed_all(table["items"], SUFFIX)
        items = items[np.lexsort([items[f"w{i}"] for i in reversed(range(DEPTH))])]
        sums = np.concatenate(([0], np.cumsum(items["n"].astype(np.int64))))
        differs, codes, counts = np.ones(len(items), bool), [], []
        differs[1:] = items["w0"][1:] != items["w0"][:-1]
        for i in range(1, DEPTH):
            differs[1:] |= items[f"w{i}"][1:] != items[f"w{i}"][:-1]
            first = np.flatnonzero(differs)
            n = np.diff(sums[np.append(first, len(items))])
            node = items[first]
            kept = (n >= least) & (node[f"w{i}"] > 0) & (node["least"] <= i + 1)
            codes += np.stack([node[f"w{k}"][kept].view(np.int64) for k in range(i + 1)], 1).tolist()
            counts += n[kept].tolist()
        return pa.table([pa.array(codes, pa.list_(pa.int64())), pa.array(counts, pa.int64())], PHRASES.names)

    phrases = docs.mapInArrow(deal, GROUPED).groupBy("group").applyInArrow(grow, PHRASES)
    return phrases.union(spark.createDataFrame([row for row in heavy if len(row[0]) > 1], PHRASES))


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 100, absorbed: int = 100,
                 top: int | None = None) -> DataFrame:
    """Phrases of two to five words by how much more often they occur than their parts would by chance.

    Words are split at spaces and tabs, and no phrase goes across a line end or
    one of ``.,;:!?``. A-Z count as lower case. Each language (null: ``und``) is
    taken alone. Phrases that occur less than ``least`` times are left out, and
    so are those of which ``absorbed`` percent or more stand in one longer phrase.

    Columns: lang, rank, phrase, a (occurrences), l and r (those of the two parts
    that explain it best), n (words of the language) and score, which is
    1000 * a * n / (l * r) rounded down. ``top`` limits the ranks of each
    language. Null and empty texts have no words.
    """
    docs = docs.select(F.coalesce(F.col(f"`{lang}`").cast("string"), F.lit("und")).alias("lang"), F.col(f"`{text}`").cast("string").alias("text"))
    seed = 0
    while True:
        words = stored(_count_words(docs, seed), "word-counts")
        shared = words.groupBy("code").agg(F.count("*").alias("words"), F.max("n").alias("n"))
        # Phrases are counted by codes, so no frequent word may share its code with another word.
        if shared.where((F.col("words") > 1) & (F.col("n") >= least)).isEmpty():
            break
        seed += 1
    vocabulary, frequent = _numbered(words.where(F.col("n") >= least))
    frequent = stored(frequent, "frequent-words")
    phrases = stored(count_phrases(docs, frequent, vocabulary, seed, least), "phrases")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))

    size, k = F.size("codes"), F.col("k")
    counts = phrases.union(frequent.select(F.array("code"), "n"))
    cuts = phrases.select("codes", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "codes", "a", "k", F.slice("codes", F.lit(1), k).alias("left"), F.slice("codes", k + 1, size - k).alias("right"))
    cuts = cuts.join(counts.toDF("left", "l"), "left").join(counts.toDF("right", "r"), "right")

    parts = phrases.where(size > 2).select("a", "codes", F.explode(F.sequence(F.lit(2), size - 1)).alias("k")).select(
        "a", F.explode(F.transform(F.sequence(F.lit(1), size - k + 1), lambda i: F.slice("codes", i, k))).alias("codes"))
    longer = parts.groupBy("codes").agg(F.max("a").alias("longer"))
    kept = phrases.join(longer, "codes", "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < absorbed * F.col("a"))).select("codes", "a")
    spelled = kept.select("codes", F.posexplode("codes").alias("at", "code")).join(frequent.select("lang", "code", "word"), "code").groupBy(
        "codes").agg(F.min("lang").alias("lang"), F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ").alias("phrase"))

    # Whole-number division of decimals is exact where doubles and 64 bits aren't enough.
    scored = cuts.join(spelled, "codes").join(totals, "lang").withColumn("score", F.expr(
        "(1000 * cast(a as decimal(19)) * cast(n as decimal(15))) div (cast(l as decimal(19)) * cast(r as decimal(19)))"))
    best = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = best.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score").withColumn("rank", F.row_number().over(order))
    if top is not None:
        ranked = ranked.where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
