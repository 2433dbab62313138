"""Quality rules: repetition and length checks, then an n-gram language model.

A modified Kneser-Ney model over the bytes of all distinct texts, one for each value of
the language column, is counted and estimated by Spark. It holds every n-gram
under its full code, so it grows with the texts and no worker has all of it:
chunks of texts ask for the values of their distinct n-grams, which are spread
over buckets with the model's. A document is rejected if the
base rules fail or if its perplexity lies outside the band of its language,
which is set from the perplexities of all distinct texts of that language.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, DoubleType, IntegerType, LongType, StringType

from bodyledger.llm.columns import (
    BREAKS, BYTE_VALUES, WHITE, covered, find_words, mixed, per_document, prefix_hashes, range_hashes, stored,
    struct_of, text_slices, window_starts, word_hashes,
)
from bodyledger.llm.exchange import squeezed, unsqueezed

#: Bytes of an n-gram of the highest order.
ORDER = 5
#: Bytes of text in a chunk, unless a single text is longer.
CHUNK_BYTES = 4 << 20
#: Texts are shuffled in so many parts, one after another, as each part lies on disk once more meanwhile.
PARTS = 4
#: N-grams are dealt to buckets by their code modulo this prime.
DEAL = 1_000_003
#: Words of typical text that are added to a document's own, so that short texts are judged mildly.
PRIOR_WORDS = 30
#: The least distance from the middle of a band to its ends, as a share of the middle.
LEAST_REACH = 0.1

SYMBOLS = np.zeros(256, bool)
SYMBOLS[[ord(c) for c in "#*$%&|<>"]] = True

RULES = struct_of(n_words=LongType(), word_chars=LongType(), n_symbols=LongType(), n_dup_lines=LongType(),
                  n_repeat_words=LongType(), base_failed=BooleanType(), n_terms=LongType(), bits=DoubleType())

GRAM = np.dtype([("language", "i8"), ("gram", "i8")])
CHUNK = struct_of(chunk=StringType(), rows=BinaryType())
ASKED = struct_of(bucket=IntegerType(), part=IntegerType(), chunk=StringType(), grams=BinaryType())
FOUND = struct_of(part=IntegerType(), chunk=StringType(), bucket=IntegerType(), bits=BinaryType())


def _repeated(document: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item, whether an equal one stands in the same document, and whether it is not the first of them."""
    keys = mixed(hashes ^ (document.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again, any_twin = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    again[order[1:]] = same
    any_twin[order[1:]] = same
    any_twin[order[:-1]] |= same
    return any_twin, again


def base_counts(data: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    """Counts of words, their characters, symbols, repeated lines and repeated words for each document of a slice."""
    words = find_words(data, bounds)
    documents = len(bounds) - 1
    starts, counts = window_starts(words.first, 5)
    prefixes = prefix_hashes(word_hashes(data, words))
    twin, _ = _repeated(np.repeat(np.arange(documents), counts), range_hashes(prefixes, starts, starts + 5))
    repeated = covered(len(words.starts), starts[twin], starts[twin] + 5)

    breaks = np.flatnonzero(data == 10)
    edges = np.unique(np.concatenate((bounds[:-1], breaks + 1)))
    edges = edges[edges < len(data)]
    document = np.searchsorted(bounds, edges, "right") - 1
    ends = np.minimum(np.append(breaks, len(data))[np.searchsorted(breaks, edges)], bounds[document + 1])
    filled = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, edges)
    edges, ends, document = edges[filled], ends[filled], document[filled]
    _, again = _repeated(document, range_hashes(prefix_hashes(BYTE_VALUES[data]), edges, ends))
    return {
        "n_words": np.diff(words.first),
        "word_chars": per_document(((data & 0xC0) != 0x80) & ~WHITE[data], bounds),
        "n_symbols": per_document(SYMBOLS[data], bounds),
        "n_dup_lines": np.bincount(document[again], minlength=documents),
        "n_repeat_words": per_document(repeated, words.first),
    }


def gram_codes(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each byte, the number that it makes with the four bytes before it; documents start after four zero bytes."""
    sizes = np.diff(bounds)
    at = np.arange(len(data)) + np.repeat((ORDER - 1) * np.arange(1, len(sizes) + 1), sizes)
    padded = np.zeros(len(data) + (ORDER - 1) * len(sizes), np.int64)
    padded[at] = data
    codes = padded.copy()
    for back in range(1, ORDER):
        codes[back:] |= padded[:-back] << (8 * back)
    return codes[at]


def distinct_texts(docs: DataFrame, text: str, language: str) -> DataFrame:
    """Each text of each language once, in compressed chunks, so that a text with many copies doesn't shape the model.

    The chunks hold (language, digest, text) as ``_keys`` gives them. ``part`` numbers the parts in which they were made.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, _, bounds in text_slices(batch["text"], CHUNK_BYTES):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                    out.write_batch(batch.slice(row, len(bounds) - 1))
                yield pa.RecordBatch.from_arrays([pa.array([uuid4().hex]), pa.array([sink.getvalue().to_pybytes()], pa.binary())], CHUNK.names)

    group, digest, body = _keys(text, language)
    parts = []
    for part in range(PARTS):
        own = docs.where(F.pmod(F.xxhash64(body), F.lit(PARTS)) == part)
        once = own.select(group.alias("language"), digest.alias("digest"), body.alias("text")).groupBy(
            "language", "digest").agg(F.first("text").alias("text"))
        parts.append(stored(once.mapInArrow(run, CHUNK).withColumn("part", F.lit(part)), "texts"))
    return reduce(DataFrame.union, parts)


def _keys(text: str, language: str) -> tuple[Column, Column, Column]:
    """Language, digest and text of a row; nulls count as empty."""
    body, group = (F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")) for c in (text, language))
    return group, F.md5(body.cast("binary")), body


class Chunk:
    """The texts of a chunk with their distinct n-grams, and with ``places`` which of these ends at each byte."""

    def __init__(self, rows: pa.Scalar, places: bool = False) -> None:
        self.rows = pa.ipc.open_stream(rows.as_buffer()).read_all().combine_chunks()
        languages = self.rows["language"].combine_chunks().dictionary_encode()
        codes = np.array([language_code(x) for x in languages.dictionary.to_pylist()], np.int64)
        own = languages.indices.to_numpy().astype(np.int64)
        self.texts = self.rows["text"].combine_chunks()
        keys = [gram_codes(data, bounds) | np.repeat(own[row : row + len(bounds) - 1], np.diff(bounds)) << 8 * ORDER
                for row, data, bounds in text_slices(self.texts)]
        # Places need an order of all bytes, which takes much longer than sorted n-grams alone.
        found, *more = np.unique(np.concatenate(keys), return_inverse=places, return_counts=True)
        self.place, self.counts = more if places else (None, more[0])
        self.grams = np.empty(len(found), GRAM)
        self.grams["language"], self.grams["gram"] = codes[found >> 8 * ORDER], found & ((1 << 8 * ORDER) - 1)

    def dealt(self, buckets: int) -> tuple[np.ndarray, np.ndarray]:
        """An order of the n-grams by bucket, and where each bucket starts and ends in it."""
        bucket = self.grams["gram"] % DEAL % buckets
        order = np.argsort(bucket, kind="stable")
        return order, np.searchsorted(bucket[order], np.arange(buckets + 1))


def count_grams(texts: DataFrame) -> DataFrame:
    """How often each n-gram of the highest order stands in the texts of each language, over all chunks."""
    schema = struct_of(language=LongType(), gram=LongType(), n=LongType())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in batch["rows"]:
                chunk = Chunk(rows)
                yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(x)) for x in (
                    chunk.grams["language"], chunk.grams["gram"], chunk.counts.astype(np.int64))], schema.names)

    return texts.select("rows").mapInArrow(run, schema).groupBy("language", "gram").agg(F.sum("n").alias("n"))


def language_code(language: str) -> int:
    """A 64-bit number that stands for a language."""
    return int.from_bytes(hashlib.blake2b(language.encode(), digest_size=8).digest(), "little", signed=True)


def _discount(n: Column, d: Column) -> Column:
    return F.when(n == 1, d[0]).when(n == 2, d[1]).otherwise(d[2])


def estimate(grams: DataFrame) -> DataFrame:
    """Log2 probabilities and back-off weights of a modified Kneser-Ney model, as (order, is_weight, language, gram, value).

    ``grams`` has the counts of the highest order. A lower order counts in how
    many different contexts an n-gram stands. Weights stand under their context.
    """
    counts = [grams]
    for order in range(ORDER - 1, 0, -1):
        counts.insert(0, stored(counts[0].groupBy("language", F.col("gram").bitwiseAND((1 << 8 * order) - 1).alias("gram")).agg(
            F.count("*").alias("n")), "grams"))
    lower, parts = None, []
    for order, table in enumerate(counts, 1):
        ones = [F.sum(F.when(F.col("n") == i, 1).otherwise(0)).cast("double") for i in range(1, 5)]
        y = ones[0] / F.nullif(ones[0] + 2 * ones[1], F.lit(0))
        discounts = table.groupBy("language").agg(F.array(*(
            F.least(F.greatest(F.coalesce(i - (i + 1) * y * ones[i] / F.nullif(ones[i - 1], F.lit(0)), F.lit(i / 2)), F.lit(i / 10)), F.lit(i * 0.95))
            for i in (1, 2, 3))).alias("d"))
        context = Window.partitionBy("language", "context")
        taken = _discount(F.col("n"), F.col("d"))
        table = table.join(discounts, "language").select(
            "language", "gram", "n", F.shiftright("gram", 8).alias("context"), taken.alias("taken")).select(
            "language", "gram", "n", "context", ((F.col("n") - F.col("taken")) / F.sum("n").over(context)).alias("own"),
            (F.sum("taken").over(context) / F.sum("n").over(context)).alias("weight"))
        below = F.lit(1 / 256)
        if lower is not None:
            table = table.withColumn("shorter", F.col("gram").bitwiseAND((1 << 8 * (order - 1)) - 1)).join(
                lower, ["language", "shorter"])
            below = F.col("below")
        # Each order is stored, as the next one and the result both read it.
        table = stored(table.select("language", "gram", "context", "n", "weight", (F.col("own") + F.col("weight") * below).alias("p")), "model")
        lower = table.select("language", F.col("gram").alias("shorter"), F.col("p").alias("below"))
        parts.append(table.select(F.lit(order).alias("order"), F.lit(False).alias("is_weight"), "language", "gram", F.log2("p").alias("value")))
        parts.append(table.groupBy("language", "context").agg(F.first("weight").alias("weight")).select(
            F.lit(order), F.lit(True), "language", "context", F.log2("weight")))
    every = parts[0]
    for part in parts[1:]:
        every = every.union(part)
    return every


def gram_bits(texts: DataFrame, model: DataFrame) -> DataFrame:
    """For each chunk and bucket, minus the log2 probability of the last byte of each of its distinct n-grams.

    ``model`` has (language, gram, value). It was counted over the same texts, so it has all of their n-grams.
    """
    buckets = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, name, rows in zip(batch["part"], batch["chunk"], batch["rows"], strict=True):
                chunk = Chunk(rows)
                order, first = chunk.dealt(buckets)
                filled = np.flatnonzero(np.diff(first))
                yield pa.RecordBatch.from_arrays([
                    pa.array(filled, pa.int32()), pa.array([part.as_py()] * len(filled), pa.int32()), pa.array([name.as_py()] * len(filled), pa.string()),
                    pa.array([squeezed(chunk.grams[order[first[i] : first[i + 1]]]) for i in filled], pa.binary())], ASKED.names)

    def look_up(asked: pa.Table, known: pa.Table) -> pa.Table:
        languages, own = np.unique(known["language"].to_numpy(), return_inverse=True)
        keys = own << 8 * ORDER | known["gram"].to_numpy()
        order = np.argsort(keys)
        keys, values = keys[order], known["value"].to_numpy()[order]
        found = []
        for grams in asked["grams"]:
            items = unsqueezed(grams.as_buffer(), GRAM)
            at = np.searchsorted(keys, np.searchsorted(languages, items["language"]) << 8 * ORDER | items["gram"])
            found.append((-values[at]).astype(np.float32).tobytes())
        return pa.table([asked["part"], asked["chunk"], asked["bucket"], pa.array(found, pa.binary())], FOUND.names)

    known = model.select((F.col("gram") % DEAL % buckets).cast("int").alias("bucket"), "language", "gram", "value")
    return texts.mapInArrow(ask, ASKED).groupBy("bucket").cogroup(known.groupBy("bucket")).applyInArrow(look_up, FOUND)


def score_texts(texts: DataFrame, bits: DataFrame) -> DataFrame:
    """The rules' counts for each distinct text: (_group, _digest, and the fields of RULES)."""
    buckets = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = struct_of(_group=StringType(), _digest=StringType(), **{f.name: f.dataType for f in RULES})

    def run(packed: pa.Table, answers: pa.Table) -> pa.Table:
        chunk = Chunk(packed["rows"][0], places=True)
        order, _ = chunk.dealt(buckets)
        values = np.empty(len(order))
        if len(order):
            values[order] = np.frombuffer(b"".join(answers.sort_by("bucket")["bits"].to_pylist()), np.float32)
        parts, at = [], 0
        for _, data, bounds in text_slices(chunk.texts):
            own = values[chunk.place[at : at + len(data)]]
            at += len(data)
            parts.append(base_counts(data, bounds) | {
                "n_terms": np.diff(find_words(data, bounds, BREAKS).first), "bits": per_document(own, bounds)})
        joined = {k: np.concatenate([p[k] for p in parts]) for k in RULES.names if k != "base_failed"}
        joined["base_failed"] = (joined["n_words"] < 10) | (100 * joined["n_repeat_words"] > 20 * joined["n_words"])
        kinds = {"base_failed": bool, "bits": np.float64}
        return pa.table([chunk.rows["language"], chunk.rows["digest"], *(
            pa.array(joined[k].astype(kinds.get(k, np.int64))) for k in RULES.names)], schema.names)

    parts = []
    for part in range(PARTS):
        own, known = (frame.where(F.col("part") == part).groupBy("chunk") for frame in (texts, bits))
        parts.append(stored(own.cogroup(known).applyInArrow(run, schema), "rules"))
    return reduce(DataFrame.union, parts)


def language_bands(facts: DataFrame, spread: float) -> DataFrame:
    """The band of each language from its distinct texts (_group, bits, n_terms): (_group, _typical, _lower, _upper)."""
    typical = facts.groupBy("_group").agg((F.sum("bits") / F.sum("n_terms")).alias("_typical"))
    rates = facts.join(typical, "_group").select(
        "_group", "_typical", ((F.col("bits") + PRIOR_WORDS * F.col("_typical")) / (F.col("n_terms") + PRIOR_WORDS)).alias("rate"))
    middles = rates.groupBy("_group").agg(F.percentile_approx("rate", 0.5, 10_000).alias("middle"))
    away = F.percentile_approx(F.abs(F.col("rate") - F.col("middle")), 0.5, 10_000)
    reach = F.greatest((1 + 2 * spread) * F.col("away"), LEAST_REACH * F.col("middle"))
    return rates.join(middles, "_group").groupBy("_group", "_typical", "middle").agg(away.alias("away")).select(
        "_group", "_typical", (F.col("middle") - reach).alias("_lower"), (F.col("middle") + reach).alias("_upper"))


def apply_rules(docs: DataFrame, text: str = "text", language: str = "lang", spread: float = 4.0,
                into: str = "rules", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with a struct column of the rules' counts and verdict.

    ``base_failed``: fewer than 10 words, or over 20 % of the words stand in
    5-word windows that the text has twice or more. ``bits_per_word``: log2 of
    the perplexity of a word (a run of letters and digits, with what follows it), ``lower`` and ``upper``: the band of its language.
    Its middle is the median of the language's texts that pass the base rules,
    each text counted once however many copies it has. Half of them lie within
    some distance of it; the band reaches that distance and ``spread`` times
    twice as far again, so up to half of the texts can be unusual without
    widening it much. ``kept``: neither rule fails. Null and empty texts fail.
    Null languages count as empty. ``keep`` names the columns to carry along (all by default).
    """
    texts = distinct_texts(docs, text, language)
    model = estimate(stored(count_grams(texts), "grams")).where((F.col("order") == ORDER) & ~F.col("is_weight"))
    scored = score_texts(texts, stored(gram_bits(texts, model), "bits"))
    bands = stored(language_bands(scored.where("not base_failed"), spread), "bands")
    shrunk = (F.col("bits") + PRIOR_WORDS * F.col("_typical")) / (F.col("n_terms") + PRIOR_WORDS)
    kept = ~F.col("base_failed") & F.coalesce(shrunk.between(F.col("_lower"), F.col("_upper")), F.lit(False))
    judged = scored.join(bands, "_group", "left").select("_group", "_digest", F.struct(
        *RULES.names, shrunk.alias("bits_per_word"), F.col("_lower").alias("lower"), F.col("_upper").alias("upper"), kept.alias("kept")).alias("_judged"))
    group, digest, _ = _keys(text, language)
    carried = [c for c in (docs.columns if keep is None else keep) if c != into]
    return docs.select(*(F.col(f"`{c}`").alias(f"_kept_{i}") for i, c in enumerate(carried)), group.alias("_group"), digest.alias("_digest")).join(
        judged, ["_group", "_digest"], "left").select(*(F.col(f"_kept_{i}").alias(c) for i, c in enumerate(carried)), F.col("_judged").alias(into))
