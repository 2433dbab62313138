"""Token ids of whole texts, worked out once for each different stretch between single spaces.

A tokenizer that cuts texts at white space before it merges bytes gives a
stretch the same ids wherever it stands. Columns of texts are therefore cut at
such spaces without copying them, and each different stretch reaches the
tokenizer once. Nothing is remembered from one column to the next.
"""

from __future__ import annotations

import json
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from bodyledger.llm.columns import text_slices

#: Bytes of text that are encoded at once, unless a single text is longer.
PORTION_BYTES = 8 << 20

# White space beyond ASCII is written by characters that begin with one of these bytes.
_MAY_BE_WHITE = np.isin(np.arange(256), (0xC2, 0xE1, 0xE2, 0xE3))
_PRINTED = (np.arange(256) > 0x20) & (np.arange(256) < 0x7F)
_BEGINS_SOLID = _PRINTED | ((np.arange(256) >= 0xC3) & ~_MAY_BE_WHITE)


def _solid_before(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the character that ends just before each position is surely no white space."""
    wide = (data[at - 1] >= 0x80) & ~_MAY_BE_WHITE[data[at - 2]] & ~_MAY_BE_WHITE[data[np.maximum(at - 3, 0)]]
    return _PRINTED[data[at - 1]] | wide


def cuts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where stretches begin, and the end: each text, and each space between two characters that are no white space."""
    begins = np.zeros(len(data) + 1, bool)
    begins[bounds] = True
    spaces = np.flatnonzero(data[1:-1] == 0x20) + 1
    begins[spaces[_BEGINS_SOLID[data[spaces + 1]] & _solid_before(data, spaces)]] = True
    return np.flatnonzero(begins)


def _binary(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The values that lie one after the other in ``data``; ``ends`` begins with where the first one starts."""
    return pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(np.ascontiguousarray(ends, np.int64)),
                                                                    pa.py_buffer(np.ascontiguousarray(data))])


def _parts(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a non-empty binary column without nulls, and where its values start and end."""
    _, ends, data = values.buffers()
    return np.frombuffer(data or b"", np.uint8), np.frombuffer(ends, np.int64)[values.offset : values.offset + len(values) + 1]


class TextEncoder:
    """Ids of whole columns of texts, by a function from one text to its ids and the tokens' lengths in bytes."""

    def __init__(self, encode_text: Callable[[str], np.ndarray], tokens: dict[bytes, int]) -> None:
        self.encode_text = encode_text
        self.lengths = np.zeros(max(tokens.values(), default=0) + 1, np.int64)
        for token, i in tokens.items():
            self.lengths[i] = len(token)

    def _stretches(self, stretches: pa.Array) -> pa.Array:
        """The ids of some stretches. Those that begin with a single space and end in no white space are encoded as one text."""
        data, ends = _parts(stretches)
        first, last = ends[:-1], ends[1:]
        joined = last - first > 1
        joined[joined] = (data[first[joined]] == 0x20) & _BEGINS_SOLID[data[first[joined] + 1]] & _solid_before(data, last[joined])
        together, alone = stretches.filter(pa.array(joined)), stretches.filter(pa.array(~joined)).to_pylist()
        ids = [self.encode_text(s.decode("utf-8")) for s in alone]
        borders = np.cumsum([0, *map(len, ids)])
        if len(together):
            text, ends = _parts(together)
            found = self.encode_text(text[ends[0] : ends[-1]].tobytes().decode("utf-8"))
            places = np.searchsorted(np.cumsum(self.lengths[found]), ends[1:] - ends[0]) + 1
            ids, borders = [*ids, found], np.concatenate((borders, borders[-1] + places))
        place = np.where(joined, len(alone) + np.cumsum(joined) - 1, np.cumsum(~joined) - 1)
        return _binary(np.concatenate(ids).astype("<u4").view(np.uint8), 4 * borders).take(pa.array(place))

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids (little-endian unsigned 32-bit integers) of each text; null and empty texts have none."""
        found = []
        for _, data, bounds in text_slices(texts, PORTION_BYTES):
            if not len(data):
                found.append(_binary(data, bounds))
                continue
            begins = cuts(data, bounds)
            stretches = _binary(data, begins).dictionary_encode()
            ids, ends = _parts(self._stretches(stretches.dictionary).take(stretches.indices))
            found.append(_binary(ids, ends[np.searchsorted(begins, bounds)]))
        return pa.concat_arrays(found) if found else pa.array([], pa.large_binary())


def id_counts(ids: pa.Array) -> pa.Array:
    """How many ids each value has."""
    return pc.divide(pc.binary_length(ids).cast(pa.int64()), 4)


def _byte_letters() -> dict[str, int]:
    """The letter by which a byte-level vocabulary writes each byte: itself if printable, else one from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return {chr(b if b in plain else next(others)): b for b in range(256)}


def read_tokenizer(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a byte-level BPE tokenizer's JSON file, read on the driver.

    The ids must rise with the order of the merges, so that they serve as ranks,
    and nothing but the split at words may happen before merging; else ValueError.
    """
    with open(path, encoding="utf-8") as file:
        made = json.load(file)
    vocabulary, before, letters = made["model"]["vocab"], made["pre_tokenizer"], _byte_letters()
    merged = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in made["model"]["merges"]]
    plain = before["type"] == "ByteLevel" and before["use_regex"] and not before["add_prefix_space"]
    if not plain or made["normalizer"] or merged != sorted(merged):
        raise ValueError(f"{path} is no plain byte-level BPE tokenizer")
    special = {token["content"] for token in made["added_tokens"]}
    return {bytes(map(letters.__getitem__, token)): i for token, i in vocabulary.items() if token not in special}


_TOKENIZERS: dict[str, TextEncoder] = {}


def tokenizer(key: str, vocabulary, pattern: str) -> TextEncoder:
    """This worker's encoder for a broadcast vocabulary; special tokens are ordinary text."""
    if key not in _TOKENIZERS:
        _TOKENIZERS.clear()
        encode = tiktoken.Encoding("corpus", pat_str=pattern, mergeable_ranks=vocabulary.value, special_tokens={}).encode_ordinary
        _TOKENIZERS[key] = TextEncoder(lambda text: np.array(encode(text), np.uint32), vocabulary.value)
    return _TOKENIZERS[key]
