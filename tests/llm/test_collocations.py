"""Collocations against brute force. All texts are made up for these tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from bodyledger.llm import collocations


def expected(rows: list[tuple[str | None, str | None]], least: int) -> dict[str, list[tuple]]:
    counts: dict[str, Counter] = defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").encode().lower().decode()):
            words = re.findall("[^ \t]+", piece)
            counts[lang or "und"].update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    found = {}
    for lang, f in counts.items():
        n = sum(c for w, c in f.items() if len(w) == 1)
        rows = []
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        for p, a in candidates.items():
            if any(c >= a and len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q))) for q, c in candidates.items()):
                continue
            score, _, left, right = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            rows.append((" ".join(p), a, left, right, n, score))
        found[lang] = sorted(rows, key=lambda r: (-r[5], -r[1], r[0].encode()))
    return {lang: rows for lang, rows in found.items() if rows}


def made_up_rows() -> list[tuple[str | None, str | None]]:
    pick = random.Random(5)
    words = ["the", "of", "é", "New", "york", "city hall", "a-b", "x", "中文", *(f"rare{i}" for i in range(60))]
    weights = [30, 20, 10, 9, 8, 7, 6, 5, 5, *([1] * 60)]
    rows = []
    for i in range(300):
        text = "".join(w + pick.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n"]) for w in pick.choices(words, weights, k=pick.randint(0, 60)))
        rows.append((pick.choice(["en", "fr", None]), text + (" one two three four five six" if i % 3 else "")))
    return [*rows, ("en", None), ("fr", ""), ("xx", "alone"), ("en", "very long " * 5000)]


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


@pytest.mark.parametrize(("budget", "numbered"), [(2_000_000, 65_535), (100, 65_535), (100, 5)])
def test_collocations(spark, monkeypatch, rows, budget, numbered):
    monkeypatch.setattr(collocations, "BUDGET", budget)
    monkeypatch.setattr(collocations, "NUMBERED", numbered)
    docs = spark.createDataFrame([(lang, text, "a", 1) for lang, text in rows], "lang string, text string, word string, n int").repartition(4)
    found: dict[str, list[tuple]] = defaultdict(list)
    for r in sorted(collocations.collocations(docs, least=12).collect(), key=lambda r: (r["lang"], r["rank"])):
        found[r["lang"]].append((r["phrase"], r["a"], r["l"], r["r"], r["n"], r["score"]))
        assert r["rank"] == len(found[r["lang"]])
    assert found == expected(rows, 12)


def test_top_and_empty(spark, rows):
    docs = spark.createDataFrame(rows, "lang string, text string")
    found = collocations.collocations(docs, least=12, top=3).collect()
    assert sorted((r["lang"], r["rank"]) for r in found) == [(lang, i) for lang in ("en", "fr", "und") for i in (1, 2, 3)]
    assert collocations.collocations(docs.limit(0)).count() == 0
