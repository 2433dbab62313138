"""Corpus operators against brute force on small rows with nulls, empty and long texts, ties and repeats.

All texts are made up for these tests.
"""

from __future__ import annotations

import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from bodyledger.llm import (
    bpe, columns, decontamination, language_id, near_dedup, quality_classifier, quality_rules, suffix_dedup, token_store, toxicity,
    window_dedup,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts() -> dict[int, str | None]:
    """Random sentences with copies, shared passages, an edited copy, and odd texts."""
    pick = random.Random(7)
    words = ["".join(pick.choice("abcdeiouénst") for _ in range(pick.randint(1, 9))) for _ in range(300)]
    texts: dict[int, str | None] = {i: " ".join(pick.choice(words) for _ in range(pick.randint(1, 260))) for i in range(2, 60)}
    passage = " ".join(pick.choice(words) for _ in range(70))
    for i in (5, 9, 30, 31):
        texts[i] = f"{texts[i]} {passage}\n{texts[i + 1]}"
    texts[40], texts[41] = texts[12], texts[12]
    edited = texts[30].split(" ")
    edited[10] = "changed"
    texts[50] = " ".join(edited)
    return texts | {60: None, 61: "", 62: "   \n\t ", 63: "one", 64: "x" * 300, 65: "x" * 200, 66: "very long " * 20_000, 67: "🙂é\n" * 40}


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with extra columns under names that the operators use themselves."""
    rows = [(i, t, "en", i % 3, "mine") for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, bucket int, items string").repartition(3)


def test_repeated_bytes(spark, docs, texts):
    # A later text has a paragraph twice, and only the middle of it stands in an earlier one.
    pick = random.Random(11)
    before, middle, after = ("".join(pick.choice("ABCDEFGHIJKLMNOP") for _ in range(n)) for n in (90, 60, 90))
    more = {68: middle, 69: (before + middle + after) * 2}
    texts = texts | more
    docs = docs.unionByName(spark.createDataFrame(list(more.items()), "doc_id bigint, text string"), allowMissingColumns=True)
    found = {r.doc_id: r.deduplicated for r in suffix_dedup.remove_repeated_bytes(docs).collect()}
    first: dict[bytes, int] = {}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 49):
            if first.setdefault(data[at : at + 50], i) < i:
                gone[at : at + 50] = b"\1" * 50
        expected = (len(data), sum(gone), len(re.findall(b"\1+", gone)), bytes(b for b, g in zip(data, gone) if not g))
        assert (found[i].n_bytes, found[i].n_removed, found[i].n_spans, bytes(found[i].kept)) == expected, i


def test_stored_steps_free_what_they_shuffled(spark, docs):
    def shuffled() -> set[str]:
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString("\n").split("\n")
        return {f for f in files if "shuffle_" in f and f.endswith(".data")}

    before = shuffled()
    columns.stored(suffix_dedup.remove_repeated_bytes(docs, keep=["doc_id"]), "test")
    assert spark.conf.get(columns.FREE_SHUFFLES) == "false"
    # Spark removes the files in the background.
    until = time.time() + 20
    while shuffled() - before and time.time() < until:
        time.sleep(0.2)
    assert not shuffled() - before


def test_joined_runs_reach_the_greatest_end():
    runs = np.array([(1, 0, 70), (1, 0, 55), (1, 100, 160), (1, 101, 151), (2, 101, 155)], suffix_dedup.RUN)
    assert suffix_dedup.joined_runs(runs).tolist() == [(1, 0, 70), (1, 100, 160), (2, 101, 155)]
    assert not len(suffix_dedup.joined_runs(runs[:0]))


def test_repeated_passages(docs, texts):
    found = {r.doc_id: r.deduplicated for r in window_dedup.remove_repeated_windows(docs).collect()}
    first: dict[tuple, int] = {}
    for i in sorted(texts):
        words = WORD.findall(texts[i] or "")
        gone = [False] * len(words)
        for at in range(len(words) - 49):
            if first.setdefault(tuple(words[at : at + 50]), i) < i:
                gone[at : at + 50] = [True] * 50
        assert tuple(found[i]) == (len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g)), i


def linked_groups(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    """The number of shingles of each text and the smallest id that links lead to, by comparing all pairs."""
    sets = {}
    for i, text in texts.items():
        words = WORD.findall((text or "").lower())
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    links = [(a, b) for a in texts for b in texts if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    root = {i: i for i in texts}
    for _ in texts:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return {i: (len(sets[i]), root[i]) for i in texts}


def test_near_duplicates(docs, texts):
    found = {r.doc_id: r for r in near_dedup.near_duplicates(docs).collect()}
    expected = linked_groups(texts)
    assert {i: (r.n_shingles, r.component_id) for i, r in found.items()} == expected
    assert all(r.kept == (i == r.component_id) for i, r in found.items())
    assert expected[50][1] == 30 and expected[41][1] == 12


def test_edited_copies_around_the_threshold(spark, monkeypatch):
    """Copies of one text with a few words changed, some pairs just similar enough and some not, compared in small blocks."""
    monkeypatch.setattr(near_dedup, "BLOCK", 7)
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 1500)
    pick = random.Random(3)
    source, texts = [f"w{pick.randrange(10**6)}" for _ in range(200)], {}
    for i in range(90):
        words = list(source)
        for at in pick.sample(range(200), pick.choice((4, 5, 6, 7))):
            words[at] = f"changed{pick.randrange(9)}"
        texts[i] = " ".join(words)
    expected = linked_groups(texts)
    assert 5 < len({root for _, root in expected.values()}) < 85
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").repartition(4)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in near_dedup.near_duplicates(docs).collect()} == expected


def test_rules_count_words_lines_and_repeats(docs, texts):
    judged = {r.doc_id: r.rules for r in quality_rules.apply_rules(docs).collect()}
    for i, text in texts.items():
        text = text or ""
        words = WORD.findall(text)
        windows = Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
        repeated = {k + j for k in range(len(words) - 4) if windows[tuple(words[k : k + 5])] > 1 for j in range(5)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        expected = (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated))
        assert tuple(judged[i])[:5] == expected, i
        assert judged[i].base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (judged[i].base_failed and judged[i].kept)


def test_texts_are_shuffled_in_parts(spark, monkeypatch):
    steps = []

    def noted(frame, name):
        steps.append((name, columns.stored(frame, name)))
        return steps[-1][1]

    monkeypatch.setattr(quality_rules, "stored", noted)
    # Every text stands twice.
    rows = [(i, f"text number {i % 400} of this test", "en") for i in range(800)]
    judged = quality_rules.apply_rules(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    assert judged.where("rules is not null").count() == 800
    scored = [frame.count() for name, frame in steps if name == "rules"]
    assert sum(scored) == 400
    assert max(scored) < 200


def test_copies_of_one_text_leave_the_band_to_the_others(spark):
    pick = random.Random(3)
    words = ["".join(pick.choice("abdegilnorst") for _ in range(pick.randint(2, 8))) for _ in range(200)]
    texts = [" ".join(pick.choice(words) for _ in range(60)) for _ in range(40)]
    # Made-up junk: near copies of one string of random signs.
    signs = ["".join(chr(pick.randint(33, 126)) for _ in range(7)) for _ in range(60)]
    junk = [" ".join(signs[:k] + ["".join(chr(pick.randint(33, 126)) for _ in range(7))] + signs[k + 1 :]) for k in range(3)]
    rows = [(i, t, "en") for i, t in enumerate(texts + [texts[0]] * 160)] + [(1000 + i, t, "en") for i, t in enumerate(junk)]
    judged = quality_rules.apply_rules(spark.createDataFrame(rows, "doc_id bigint, text string, lang string")).collect()
    assert {r.doc_id for r in judged if r.rules.kept} == set(range(200))


def test_bands_ignore_a_third_of_unusual_texts(spark):
    rows = [("en", 1000.0 + i % 20, 100) for i in range(60)] + [("en", 3000.0 + i % 3, 100) for i in range(30)]
    band = quality_rules.language_bands(spark.createDataFrame(rows, "_group string, bits double, n_terms bigint"), 4.0).first()
    prior = quality_rules.PRIOR_WORDS
    usual, junk = ((bits + prior * band["_typical"]) / (100 + prior) for bits in (1000, 3000))
    assert band["_lower"] < usual < band["_upper"] < junk


def test_model_probabilities_add_up_to_one(spark):
    text = "the cat sat on the mat and the dog sat on the log " * 5
    texts = quality_rules.distinct_texts(spark.createDataFrame([(text, "en")], "text string, lang string"), "text", "lang")
    rows = quality_rules.estimate(quality_rules.count_grams(texts)).collect()
    model, code = {(r.order, r.is_weight, r.language, r.gram): r.value for r in rows}, quality_rules.language_code("en")

    def chance(gram: int) -> float:
        """The probability of the last byte, backing off to shorter n-grams where one is unknown."""
        weight = 0.0
        for order in range(quality_rules.ORDER, 0, -1):
            own = gram & ((1 << 8 * order) - 1)
            if (order, False, code, own) in model:
                return 2 ** (weight + model[order, False, code, own])
            weight += model.get((order, True, code, own >> 8), 0.0)
        return 2 ** (weight - 8)

    for context in (b"the ", b"zzzz", b"sat "):
        assert abs(sum(chance(int.from_bytes(context + bytes([b]))) for b in range(256)) - 1) < 0.02


def test_each_ngram_has_its_own_value(spark):
    # Codes that are equal modulo a prime near 2^22, and one that two languages have.
    grams = [(1, 97 + k * 4_194_301, n) for k, n in enumerate((1, 2, 3, 50))] + [(2, 97, 7)]
    rows = quality_rules.estimate(spark.createDataFrame(grams, "language bigint, gram bigint, n bigint")).where("order = 5 and not is_weight")
    assert sorted((r.language, r.gram) for r in rows.collect()) == sorted(g[:2] for g in grams)


def test_benchmark_windows_are_found_and_mapped_back(spark, docs):
    question = "Who, then, wrote the very first and rather long question of this small made-up test set?"
    rows = [(1, f"Before. {question.upper()} After."), (2, "Nothing here."), (3, None), (4, "short ANSWER"), (5, "a short-answer b")]
    items = spark.createDataFrame([("q1", question), ("q2", "Short answer"), ("q3", None), (None, "nothing"), ("q4", "...")], "item_id string, text string")
    found = {r.doc_id: r.contamination for r in decontamination.find_benchmark(spark.createDataFrame(rows, "doc_id bigint, text string"), items).collect()}
    assert (found[1].n_words, found[1].n_hit, found[1]["items"]) == (19, 17, ["q1"])
    low, high = found[1].byte_runs[0]
    assert rows[0][1][low:high] == question.upper()[:-1]
    assert (found[2].n_hit, found[2]["items"], found[2].contaminated) == (1, [], True)
    assert (found[3].n_words, found[3].contaminated) == (0, False)
    assert [found[i]["items"] for i in (4, 5)] == [["q2"], ["q2"]]


def test_bpe_equals_the_library_and_decodes_again(docs, texts):
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.read_ranks(path), special_tokens={})
    encoded = bpe.encode(docs, path).select("doc_id", "encoding.*")
    for row in bpe.decode(encoded, path).collect():
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(texts[row.doc_id] or "")
        assert row.decoding.text == (texts[row.doc_id] or "")


def test_utf8_stream_holds_back_unfinished_characters():
    stream, data = bpe.Utf8Stream(), "aé漢🙂".encode()
    assert "".join(stream.feed(data[i : i + 1]) for i in range(len(data))) + stream.feed(b"", last=True) == "aé漢🙂"
    assert bpe.Utf8Stream().feed(b"a\xf0\x9f", last=True) == "a�"


def test_token_store_reads_back_in_order(spark, docs, texts, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    token_store.write_tokens(docs, str(tmp_path / "tokens"), path, end_id=2)
    start = 0
    for row in token_store.read_tokens(spark, str(tmp_path / "tokens")).orderBy("doc_id").collect():
        ids = [*library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 2]
        assert (row.start, np.frombuffer(row.ids, "<u4").tolist()) == (start, ids)
        start += len(ids)


def test_damaged_block_is_found_and_blocks_decode_alone():
    ids = np.random.default_rng(1).zipf(1.4, 100_000).clip(max=40_000).astype(np.uint32)
    row = token_store.encode_stripe(ids) | {"n_tokens": len(ids), "part": 0, "stripe": 0}
    size = token_store.LANES * token_store.STEPS
    assert (token_store.decode_stripe(row, 1, 2) == ids[size : 2 * size]).all()
    words = bytearray(row["words"])
    words[100] ^= 1
    with pytest.raises(ValueError, match="block 0"):
        token_store.decode_stripe(row | {"words": bytes(words)})


def test_classifiers_learn_and_empty_tables_work(spark):
    pick = random.Random(3)
    plain = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join(pick.choices(plain, k=30)) + (" rotten" if i % 4 == 0 else "") + (" women" if i % 8 == 0 else "")) for i in range(400)]
    rows += [(400 + i, "!! ## " * 20 + " ".join(pick.choices(plain, k=5))) for i in range(100)] + [(600, None), (601, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = docs.select("doc_id", (F.col("text").contains("rotten")).cast("int").alias("label"))
    scores = {r.doc_id: r.toxicity.score for r in toxicity.score_toxicity(docs, labels).collect()}
    assert all((scores[i] > 0.7) == (i % 4 == 0) for i in range(400)) and scores[600] < 0.7
    neutral = spark.createDataFrame([(1, "w1 w2 women"), (2, "w1 w2 men"), (3, "w1 w2")], "doc_id bigint, text string")
    both = neutral.union(docs)
    near = {r.doc_id: r.toxicity.score for r in toxicity.score_toxicity(both.where("text is not null"), labels).where("text like 'w1 w2%' and length(text) < 12").collect()}
    assert max(near.values()) - min(near.values()) < 0.1
    labels = docs.select("doc_id", (F.col("doc_id") < 400).cast("int").alias("label"))
    scores = {r.doc_id: r.quality.score for r in quality_classifier.score_quality(docs, labels).collect()}
    assert sum((scores[i] >= 0.5) == (i < 400) for i in range(500)) >= 490 and 0 <= scores[600] == scores[601] <= 1
    none = labels.limit(0)
    assert {r.quality.score for r in quality_classifier.score_quality(docs, none).collect()} == {0.5}
    assert toxicity.score_toxicity(docs.limit(0), none).count() == 0


def test_language_of_known_and_unknown_words(spark):
    rows = [(i, "the house and the garden are green", "en") for i in range(5)] + [(i, "das haus und der garten sind grün", "de") for i in range(5, 10)]
    rows += [(10, "the greener housing", None), (11, "grünes haus", None), (12, None, "en"), (13, "12 !?", "en"), (14, "", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    found = {r.doc_id: r.language for r in language_id.identify_language(docs, docs).collect()}
    assert [found[i].lang for i in (0, 5, 10, 11, 12, 13, 14)] == ["en", "de", "en", "de", "und", "und", "und"]
    assert all(0 <= r.score <= 1 for r in found.values())


def test_empty_tables(docs, tmp_path, spark):
    empty, ranks = docs.limit(0), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    items = spark.createDataFrame([], "item_id string, text string")
    for frame in (suffix_dedup.remove_repeated_bytes(empty), window_dedup.remove_repeated_windows(empty), near_dedup.near_duplicates(empty),
                  quality_rules.apply_rules(empty), bpe.encode(empty, ranks), language_id.identify_language(empty, empty),
                  decontamination.find_benchmark(empty, items)):
        assert frame.count() == 0
    assert decontamination.find_benchmark(docs, items).where("contamination.contaminated").count() == 0
