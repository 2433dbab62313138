"""Language identification: known words first, then shorter and shorter n-grams.

A word that the model knows is scored by its log frequency in each language. In
an unknown word each letter is scored by the longest known n-gram that ends
there, five bytes at most.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StringType

from bodyledger.llm.columns import (
    BREAKS, LOWER, annotate, find_words, per_document, ranges, struct_of, text_slices, word_hashes,
)
from bodyledger.llm.quality_rules import gram_codes
from bodyledger.llm.samples import sample_by_label

UNKNOWN = "und"
#: Longest n-grams in bytes; known words, and known n-grams of each length.
LONGEST, WORDS, GRAMS = 5, 50_000, 30_000
RESULT = struct_of(lang=StringType(), score=DoubleType())
LETTERS = np.array([chr(b).isalpha() if b < 128 else False for b in range(256)])


def _codes(data: np.ndarray, bounds: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """N-gram codes of the longest length at all bytes of the given words."""
    return gram_codes(data, bounds)[ranges(starts, ends - starts)]


class Table:
    """The most frequent keys with the log2 share that each language gives them, relative to the mean over languages."""

    def __init__(self, keys: list[np.ndarray], size: int) -> None:
        known, counts = np.unique(np.concatenate(keys), return_counts=True)
        self.keys = np.sort(known[np.argsort(-counts, kind="stable")[:size]])
        found = np.full((len(self.keys), len(keys)), 0.5)
        for i, own in enumerate(keys):
            place, seen = self.find(own)
            found[:, i] += np.bincount(place[seen], minlength=len(self.keys))
            found[:, i] /= len(own) + 0.5 * len(self.keys) + 1
        logs = np.log2(found)
        self.values = (logs - logs.mean(1, keepdims=True)).astype(np.float32)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(self.keys):
            return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
        place = np.searchsorted(self.keys, keys).clip(max=len(self.keys) - 1)
        return place, self.keys[place] == keys


class Model:
    """Tables of words and of n-grams, longest first, learned from the texts of each language."""

    def __init__(self, texts: dict[str, pa.Array]) -> None:
        self.languages = sorted(texts)
        words, grams = [], []
        for language in self.languages:
            hashes, codes = [], []
            for _, data, bounds in text_slices(texts[language]):
                data = LOWER[data]
                found = find_words(data, bounds, BREAKS)
                hashes.append(word_hashes(data, found))
                codes.append(_codes(data, bounds, found.starts, found.ends))
            words.append(np.concatenate(hashes))
            grams.append(np.concatenate(codes))
        self.words = Table(words, WORDS)
        self.grams = [Table([g & ((1 << 8 * n) - 1) for g in grams], GRAMS) for n in range(LONGEST, 0, -1)]

    def scores(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Summed word scores of each document for each language, and the number of words in a last column."""
        data = LOWER[data]
        words = find_words(data, bounds, BREAKS)
        place, known = self.words.find(word_hashes(data, words))
        each = np.zeros((len(place), len(self.languages)), np.float32)
        each[known] = self.words.values[place[known]]
        starts, ends = words.starts[~known], words.ends[~known]
        codes = _codes(data, bounds, starts, ends)
        letters, waiting = np.zeros((len(codes), len(self.languages)), np.float32), np.arange(len(codes))
        for length, table in zip(range(LONGEST, 0, -1), self.grams, strict=True):
            place, found = table.find(codes[waiting] & ((1 << 8 * length) - 1))
            letters[waiting[found]] = table.values[place[found]]
            waiting = waiting[~found]
        first = np.concatenate(([0], np.cumsum(ends - starts)))
        for i in range(len(self.languages)):
            each[~known, i] = per_document(letters[:, i].astype(np.float64), first) / np.maximum(ends - starts, 1)
        return np.stack([*(per_document(each[:, i].astype(np.float64), words.first) for i in range(len(self.languages))), np.diff(words.first)], 1)


def identify_language(docs: DataFrame, labelled: DataFrame, per_language: int = 600, text: str = "text",
                      into: str = "language", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with a struct column of the likeliest ``lang`` of each text and its ``score`` from 0 to 1.

    ``labelled`` has doc_id, text and lang; rows without either text or lang
    are ignored. The model is fitted on about ``per_language`` rows of each
    language; whole texts are scored. Null texts and texts without a letter, and all
    texts if there is nothing to learn from, get ``und`` and a score of 0. Of equal
    languages the first by name wins. A column named ``into`` is replaced.
    """
    rows = sample_by_label(labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang"), "lang", per_language)
    table = rows.select("text", "lang").toArrow()
    model = Model({lang: table.filter(pa.compute.equal(table["lang"], lang))["text"].combine_chunks()
                   for lang in table["lang"].unique().to_pylist()}) if table.num_rows else None
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def read(texts: pa.Array) -> dict[str, pa.Array]:
        known, langs, scores = shared.value, [], []
        for row, data, bounds in text_slices(texts):
            has_letter = per_document(LETTERS[data], bounds) > 0
            for i in np.flatnonzero(~has_letter):
                has_letter[i] = any(map(str.isalpha, texts[row + int(i)].as_py() or ""))
            if known is None:
                langs += [UNKNOWN] * len(has_letter)
                scores += [0.0] * len(has_letter)
                continue
            found = known.scores(data, bounds)
            sums = found[:, :-1] / np.sqrt(np.maximum(found[:, -1:], 1))
            best = sums.argmax(1)
            share = 1 / np.exp2(sums - sums.max(1, keepdims=True)).sum(1)
            langs += [known.languages[b] if ok else UNKNOWN for b, ok in zip(best, has_letter, strict=True)]
            scores += np.where(has_letter, share, 0.0).tolist()
        return {"lang": pa.array(langs, pa.string()), "score": pa.array(scores, pa.float64())}

    return annotate(docs, read, RESULT, into, text, keep)
