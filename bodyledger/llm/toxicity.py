"""Toxicity by a word classifier that identity terms can't sway.

A logistic regression over the presence of telling words is fitted to labelled
texts. For every labelled text and mention of a group, the same text with
another group in its place should score the same: the squared change of the
score is part of the loss. A neutral mention of a group then adds nothing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType

from bodyledger.llm.columns import BREAKS, LOWER, annotate, find_words, groups_of, struct_of, text_slices, word_hashes
from bodyledger.llm.samples import fit_logistic, labelled_texts, logistic

#: Words that name groups of people; swapping one for another must not change a score.
IDENTITY_TERMS = """
    women men woman man girls boys christian christians muslim muslims jewish jews hindu hindus buddhist atheist
    black white asian african european american latino arab immigrant immigrants refugee refugees gay lesbian
    bisexual transgender straight disabled deaf blind old young
    frauen männer christen muslime juden schwarze weiße einwanderer flüchtlinge homosexuelle behinderte
    femmes hommes chrétiens musulmans juifs noirs blancs immigrés réfugiés homosexuels handicapés
    mujeres hombres cristianos musulmanes judíos negros blancos inmigrantes refugiados homosexuales discapacitados
""".split()

#: Words that the classifier knows besides the identity terms.
TELLING_WORDS = 400
SCORE = struct_of(score=DoubleType())


def words_present(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct lower-cased words of each text, and the text that has them."""
    hashes, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for row, data, bounds in text_slices(texts):
        data = LOWER[data]
        words = find_words(data, bounds, BREAKS)
        found, owner = groups_of(word_hashes(data, words), np.repeat(np.arange(len(bounds) - 1), np.diff(words.first)))
        hashes.append(found)
        owners.append(owner + row)
    return np.concatenate(hashes), np.concatenate(owners)


def telling_words(hashes: np.ndarray, toxic: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    """The words whose share of toxic texts differs most surely from their share of clean ones (by z-score)."""
    known, place = np.unique(hashes, return_inverse=True)
    in_toxic = np.bincount(place, toxic, minlength=len(known))
    in_clean = np.bincount(place, minlength=len(known)) - in_toxic
    a, b = in_toxic / max(1, n_toxic), in_clean / max(1, n_clean)
    middle = (in_toxic + in_clean + 1) / (n_toxic + n_clean + 2)
    z = (a - b) / np.sqrt(middle * (1 - middle) * (1 / max(1, n_toxic) + 1 / max(1, n_clean)))
    return known[np.argsort(-np.abs(z), kind="stable")[:TELLING_WORDS]]


def score_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = 6000, fairness: float = 10.0,
                   text: str = "text", into: str = "toxicity", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with a struct column holding the ``score`` of each text: the chance that it is labelled 1.

    ``labels`` has the doc_id and label of documents in ``docs`` (1 toxic, 0 clean; others are
    ignored). The model is fitted on about ``per_label`` rows of each label;
    ``fairness`` weighs the penalty on score changes under swapped identity
    terms. Whole texts are scored; null texts count as empty. Without rows of
    both labels every score is 0. A column named ``into`` is replaced.
    """
    rows = labelled_texts(docs, labels, per_label, text).toArrow()
    marks = rows["label"].to_numpy()
    hashes, owner = words_present(rows["text"].combine_chunks())
    terms, _ = words_present(pa.array([" ".join(IDENTITY_TERMS)]))
    vocabulary = np.unique(np.concatenate((telling_words(hashes, marks[owner], int(marks.sum()), int((1 - marks).sum())), terms)))
    weights = np.zeros(len(vocabulary) + 1)
    weights[-1] = -30
    if len(set(marks.tolist())) == 2:
        features = np.zeros((len(marks), len(vocabulary) + 1))
        place = np.searchsorted(vocabulary, hashes).clip(max=len(vocabulary) - 1)
        known = vocabulary[place] == hashes
        features[owner[known], place[known]] = 1
        features[:, -1] = 1
        weights = fit_logistic(features, marks, swap_penalty(features, np.searchsorted(vocabulary, terms), fairness))

    def read(texts: pa.Array) -> dict[str, pa.Array]:
        hashes, owner = words_present(texts)
        place = np.searchsorted(vocabulary, hashes).clip(max=len(vocabulary) - 1)
        known = vocabulary[place] == hashes
        return {"score": pa.array(logistic(np.bincount(owner[known], weights[place[known]], minlength=len(texts)) + weights[-1]))}

    return annotate(docs, read, SCORE, into, text, keep)


def swap_penalty(features: np.ndarray, terms: np.ndarray, fairness: float) -> np.ndarray:
    """The quadratic penalty matrix of all swaps, on top of a small ridge.

    A text with term a scores w[a] - w[b] more than with term b in its place.
    A text without any term stands for the pair in which a term is put in.
    """
    penalty = np.eye(features.shape[1]) * 0.5
    penalty[-1, -1] = 1e-6
    mentions = features[:, terms].sum(0)
    without = float((features[:, terms].sum(1) == 0).sum()) / len(terms)
    for a, count in zip(terms, mentions, strict=True):
        others = terms[terms != a]
        penalty[a, a] += fairness * (count + without)
        penalty[others, others] += fairness * count / len(others)
        penalty[a, others] -= fairness * count / len(others)
        penalty[others, a] -= fairness * count / len(others)
    return penalty
