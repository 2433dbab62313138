"""Spelling variants against brute force. All texts are made up for these tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from bodyledger.llm import spelling


def one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(texts: list[str | None], shortest: int, least: int, ratio: int) -> dict[str, tuple]:
    runs = Counter(w.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
                   for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in runs.items() if len(w) >= shortest and n >= least}
    near = {w: [v for v in counts if one_apart(w, v)] for w in counts}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= ratio * counts[w] else None

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    return {w: (n, len(near[w]), form[w], counts.get(form[w]), root(w)) for w, n in counts.items()}


@pytest.mark.parametrize(("shortest", "share"), [(7, 20_000), (7, 5), (1, 20_000)])
def test_variants(spark, monkeypatch, shortest, share):
    pick = random.Random(3)
    stems = ["".join(pick.choice("abeéÉÿ") for _ in range(pick.randint(5, 10))) for _ in range(25)] + ["x" * 400, "aaaaaaa"]
    words: list[str] = []
    for stem in stems:
        words += [stem] * pick.choice([3, 40, 400])
        for _ in range(12):
            at = pick.randrange(len(stem))
            words += [stem[:at] + pick.choice(["", "a", "é", stem[at] + "b"]) + stem[at + 1 :]] * pick.choice([1, 2, 2, 20])
    pick.shuffle(words)
    texts = [pick.choice([" ", "-", "中", "1"]).join(words[i : i + 40]) for i in range(0, len(words), 40)] + [None, "", "  ", "ÀÀÀÀÀÀÀ Other OTHER"]
    monkeypatch.setattr(spelling, "SHARE", share)
    docs = spark.createDataFrame([(i, t, "n") for i, t in enumerate(texts)], "word bigint, text string, n string").repartition(3)
    found = spelling.spelling_variants(docs, shortest=shortest).collect()
    wanted = expected(texts, shortest, 2, 10)
    assert len(found) == len(wanted)
    assert {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in found} == wanted


def test_small_memory_finds_the_same(monkeypatch):
    pick = random.Random(4)
    words = sorted({"abc" + "".join(pick.choice("ab") for _ in range(pick.choice([4, 5]))) for _ in range(60)} | {"b" * 7, "b" * 8})
    begins = np.array([0, sum(w[0] == "a" for w in words), len(words)])

    def pairs() -> set[tuple[int, int]]:
        args = (np.ones(len(words), int), np.full(len(words), 7), np.zeros(len(words), bool), np.ones(len(words), bool), begins)
        return {p for found in spelling._search([w.encode() for w in words], *args) for p in zip(*map(np.ndarray.tolist, found))}

    at_once = pairs()
    monkeypatch.setattr(spelling, "CELLS", 8)
    monkeypatch.setattr(spelling, "PAIRS", 7)
    assert pairs() == at_once == {(i, j) for i, v in enumerate(words) for j, w in enumerate(words)
                                  if one_apart(v, w) and min(len(v), len(w)) == 7}


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
