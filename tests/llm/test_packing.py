"""Packing against the tokenizers library and the rules for sequences. All texts are made up for these tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from bodyledger.llm import bpe, packing, segments

TEXTS = {1: "one two  three", 2: None, 3: "", 4: "word " * 3000, 5: "<|endoftext|> é  “x” \n\n y", 6: "x" * 9000, 7: " lead and trail "}


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def expected(tokenizer_file):
    library = Tokenizer.from_file(tokenizer_file)
    library.encode_special_tokens = True
    return lambda text: library.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("longest", [2048, 4])
def test_sequences_hold_every_id_once(spark, scratch, tokenizer_file, expected, longest):
    rows = [(i, t, "x", 0) for i, t in TEXTS.items()] + [(1, TEXTS[1], "x", 0), (None, "no id", "x", 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, ids string, part int").repartition(3)
    path = f"{scratch}/sequences"
    packing.write_sequences(docs, path, tokenizer_file, end_id=1, longest=longest)
    found = packing.read_sequences(spark, path).collect()
    assert sorted(r.sequence_id for r in found) == list(range(len(found)))
    lengths = [r.length for r in sorted(found, key=lambda r: r.sequence_id)]
    assert lengths == sorted(lengths) and all(n <= longest and n & (n - 1) == 0 for n in lengths)
    assert all(len(r.ids) == 4 * r.length for r in found)
    for doc_id, copies in {**dict.fromkeys(TEXTS, 1), 1: 2, None: 1}.items():
        pieces = sorted((r.start, bytes(r.ids)) for r in found if r.doc_id == doc_id)
        assert len(pieces[::copies]) * copies == len(pieces)
        ids = np.frombuffer(b"".join(p for _, p in pieces[::copies]), "<u4").tolist()
        assert ids == [*expected("no id" if doc_id is None else TEXTS[doc_id]), 1]
        assert {r.doc_tokens for r in found if r.doc_id == doc_id} == {len(ids)}


def test_no_documents_give_no_sequences(spark, scratch, tokenizer_file):
    packing.write_sequences(spark.createDataFrame([], "doc_id bigint, text string"), f"{scratch}/none", tokenizer_file, end_id=1)
    assert packing.read_sequences(spark, f"{scratch}/none").count() == 0


def test_a_worker_forgets_without_changing_results(tokenizer_file):
    merges = bpe.Merges(segments.read_tokenizer(tokenizer_file))
    words = ["".join(chr(97 + (i * k) % 26) for k in range(1, 12)) for i in range(400)]
    forgetful, lasting = bpe.PieceEncoder(merges), bpe.PieceEncoder(merges)
    forgetful.transducer.memory = 50
    for low in range(0, len(words), 40):
        text = " ".join(words[low : low + 40])
        assert forgetful.encode(text).tolist() == lasting.encode(text).tolist()
        assert len(forgetful.transducer.states) < 1000


def test_invented_words_share_states(tokenizer_file):
    """Words of random syllables, made up for this test: they need far fewer states than they have different beginnings."""
    pick, syllables = random.Random(5), ["th", "er", "an", "in", "cho", "be", "ung", "ció", "é", "ta", "s", "ly", "zu", "r"]
    words = list({" " + "".join(pick.choice(syllables) for _ in range(pick.randint(3, 7))) for _ in range(20_000)})
    vocabulary = segments.read_tokenizer(tokenizer_file)
    transducer = bpe.Transducer(bpe.Merges(vocabulary))
    ids, counts = transducer.encode_all([w.encode() for w in words])
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=vocabulary, special_tokens={})
    assert np.split(ids, np.cumsum(counts)[:-1])[7].tolist() == library.encode_ordinary(words[7])
    assert ids.tolist() == library.encode_ordinary("".join(words))
    assert len(transducer.states) < len({w[:i] for w in words for i in range(len(w))}) / 10


def test_columns_are_encoded_like_single_texts(tokenizer_file, expected):
    class Shared:
        value = segments.read_tokenizer(tokenizer_file)

    texts = [*TEXTS.values(), *(f"a{c}b1{c} {c}.{c}{c}" for c in " \t\n\x0b\x1c\u0085  　é中カ🙂’")]
    found = segments.tokenizer(tokenizer_file, Shared, bpe.SPLIT_PATTERN).encode(pa.array(texts))
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found.to_pylist()] == [expected(t) for t in texts]


def test_encoding_and_decoding_at_once(spark, expected):
    docs = spark.createDataFrame([(i, t, 5) for i, t in TEXTS.items()], "doc_id bigint, text string, ids int")
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    found = {r.doc_id: r.round_trip for r in bpe.round_trip(docs, ranks).collect()}
    for doc_id, text in TEXTS.items():
        assert np.frombuffer(found[doc_id].ids, "<u4").tolist() == expected(text)
        assert (found[doc_id].text, found[doc_id].n_tokens) == (text or "", len(expected(text)))
