"""Byte-level BPE encoding and decoding by a finite-state transducer.

The merge table is compiled into a transducer over bytes. Its states are the
ways in which the bytes read since the last certain token may still be cut into
tokens; a token is emitted as soon as all of them agree on it, so the lookahead
is bounded. States and transitions are made when a text first needs them.
Decoding joins token bytes and turns them into text with an incremental UTF-8
state machine, so it can stop and go on anywhere in a stream of ids.
"""

from __future__ import annotations

import base64
from array import array
from bisect import bisect_left

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType, StringType

from bodyledger.llm.columns import annotate, ranges, struct_of
from bodyledger.llm.segments import TextEncoder, id_counts

#: The pieces of a text that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: States that a worker remembers, about 2 kB each with their moves; a full memory is emptied, results stay the same.
MEMORY = 60_000
#: Pieces that take their steps together, and the bytes from which a piece goes alone.
PORTION, LONG = 20_000, 100
#: The move that ends a piece; others are bytes.
END = 256

#: Above every rank.
NEVER = 1 << 32

ENCODED = struct_of(n_tokens=LongType(), ids=BinaryType())
DECODED = struct_of(text=StringType())
ROUND_TRIP = struct_of(n_tokens=LongType(), ids=BinaryType(), text=StringType())


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a rank file on the driver: base64 text and a number on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class Merges:
    """A rank table compiled once, on the driver: which tokens can't stand side by side."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.halves = {token: self._halves(token) for token in ranks}
        ordered = sorted(ranks)
        #: Where the tokens with a given beginning stand among all tokens in byte order.
        self.spans: dict[bytes, tuple[int, int]] = {}
        for place, token in enumerate(ordered):
            for i in range(1, len(token) + 1):
                self.spans[token[:i]] = (self.spans.get(token[:i], (place,))[0], place + 1)

        # The tokens that begin with a part, those first that use it up last.
        part, until, place = np.array([(ranks[part], until, place) for place, token in enumerate(ordered)
                                       for part, until in self.edge(token, 0)], np.int64).reshape(-1, 3).T
        key = part * 2 * NEVER + NEVER - until
        order = np.argsort(key, kind="stable")
        key, self.places = key[order], place[order].astype(np.int32)

        # All merges by left part and rank; each bars the tokens that begin with its right part and don't use it up earlier.
        merges = sorted((token[:i], rank, ranks[token[i:]]) for token, rank in ranks.items()
                        for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks)
        self.merge_ranks = array("q", [rank for _, rank, _ in merges])
        right = np.array([right for *_, right in merges], np.int64) * 2 * NEVER
        self.barred_from = np.searchsorted(key, right)
        self.n_barred = np.searchsorted(key, right + NEVER - np.array(self.merge_ranks, np.int64), "right") - self.barred_from
        self.merges: dict[bytes, tuple[int, int]] = {}
        for i, (left, *_) in enumerate(merges):
            self.merges[left] = (self.merges.get(left, (i,))[0], i + 1)

    def _halves(self, token: bytes) -> tuple[bytes, bytes] | None:
        """The two tokens whose merge makes this one; None for single bytes."""
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            ranks = [self.ranks.get(left + right, NEVER) for left, right in zip(parts, parts[1:])]
            at = ranks.index(min(ranks))
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return (parts[0], parts[1]) if len(parts) == 2 else None

    def edge(self, token: bytes, side: int) -> list[tuple[bytes, int]]:
        """The parts that stand at one end of a token while it is merged, each with the rank that uses it up."""
        found = [(token, NEVER)]
        while halves := self.halves[token]:
            found.append((halves[side], self.ranks[token]))
            token = halves[side]
        return found

    def open_merges(self, token: int) -> tuple[tuple[int, int], ...]:
        """The merges that parts at a token's right end can make with what follows, as ranges."""
        found = []
        for part, until in self.edge(self.tokens[token], 1):
            low, high = self.merges.get(part, (0, 0))
            high = bisect_left(self.merge_ranks, until, low, high)
            if low < high:
                found.append((low, high))
        return tuple(found)

    def barred(self, merges: tuple[tuple[int, int], ...]) -> array:
        """The places of the tokens that can't follow a token with these open merges.

        Parts beside a border merge if neither is used up earlier within its own token; of equal merges the
        leftmost comes first. If merging keeps the border between each pair of neighbours, it keeps them all.
        """
        hit = np.zeros(len(self.ranks), bool)
        for low, high in merges:
            hit[self.places[ranges(self.barred_from[low:high], self.n_barred[low:high])]] = True
        return array("i", np.flatnonzero(hit).astype(np.int32).tobytes())


class Transducer:
    """Cuts byte strings into the tokens that merging by rank gives.

    A state holds the open ways to cut the bytes since the last certain border:
    the tokens done and the bytes begun. A way is dropped as soon as no token
    that begins so may stand there. Once all ways agree on a border, whatever
    may follow keeps it, so states hold nothing of what lies before.
    """

    def __init__(self, merges: Merges, memory: int = MEMORY) -> None:
        self.merges, self.ranks, self.spans = merges, merges.ranks, merges.spans
        self.memory = memory
        self.after: dict[int, array] = {}
        self.alike: dict[tuple, array] = {}
        self._reset()

    def _reset(self) -> None:
        """Begin with the start state and the move that isn't known."""
        self.moves = np.zeros((1 << 10, END + 1), np.int32)
        self.leads, self.first, self.size = (np.zeros(1 << 12, np.int32) for _ in range(3))
        self.made = 1
        self.emitted = array("I")
        self.numbers: dict[tuple, int] = {}
        self.states: list[tuple] = []
        self._number((((), b""),))

    def _number(self, state: tuple) -> int:
        number = self.numbers.setdefault(state, len(self.states))
        if number == len(self.states):
            self.states.append(state)
            if number == len(self.moves):
                grown = np.zeros((2 * number, END + 1), np.int32)
                grown[:number] = self.moves
                self.moves = grown
        return number

    def _barred(self, token: int) -> array:
        """The places of the tokens that can't follow this one. Tokens with the same open merges share them."""
        if token not in self.after:
            merges = self.merges.open_merges(token)
            if merges not in self.alike:
                self.alike[merges] = self.merges.barred(merges)
            self.after[token] = self.alike[merges]
        return self.after[token]

    def _possible(self, done: tuple[int, ...], low: int, high: int) -> bool:
        """Whether any of the tokens at these places may come next."""
        if not done:
            return True
        barred = self._barred(done[-1])
        at = bisect_left(barred, low)
        return at + high - low > len(barred) or barred[at + high - low - 1] != high - 1

    def _closed(self, ways: tuple) -> tuple[int, ...] | None:
        """The one way that may end here, if any, with the token that its last bytes make."""
        for done, part in ways:
            if part in self.ranks and self._possible(done, self.spans[part][0], self.spans[part][0] + 1):
                return (*done, self.ranks[part])
        return None

    def _move(self, number: int, byte: int) -> None:
        """Work out what a state emits for a byte, or at the end of a piece, and which state comes next."""
        ways = self.states[number]
        closed = self._closed(ways)
        if byte == END:
            out, then = closed or (), 0
        else:
            step = bytes([byte])
            longer = [(done, part + step) for done, part in (ways if closed is None else (*ways, (closed, b"")))]
            longer = [way for way in longer if way[1] in self.spans and self._possible(way[0], *self.spans[way[1]])]
            out = longer[0][0]
            for done, _ in longer[1:]:
                agreed = 0
                while agreed < min(len(out), len(done)) and out[agreed] == done[agreed]:
                    agreed += 1
                out = out[:agreed]
            then = self._number(tuple((done[len(out):], part) for done, part in longer))
        if self.made == len(self.leads):
            self.leads, self.first, self.size = (np.concatenate((a, np.zeros_like(a))) for a in (self.leads, self.first, self.size))
        self.leads[self.made], self.first[self.made], self.size[self.made] = then, len(self.emitted), len(out)
        self.emitted.extend(out)
        self.moves[number, byte] = self.made
        self.made += 1

    def encode(self, piece: bytes) -> list[int]:
        """The tokens of one piece of text."""
        found: list[int] = []
        state = 0
        for byte in [*piece, END]:
            if not self.moves[state, byte]:
                self._move(state, byte)
            move = self.moves[state, byte]
            state = int(self.leads[move])
            if self.size[move]:
                found += self.emitted[self.first[move] : self.first[move] + self.size[move]]
        return found

    def encode_all(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of many pieces, one after the other, and how many each has. All pieces take a step at a time."""
        if len(self.states) > self.memory:
            self._reset()
        data = np.frombuffer(b"".join(pieces) + b" ", np.uint8)
        ends = np.cumsum([0, *map(len, pieces)])
        at, last, piece = ends[:-1], ends[1:], np.arange(len(pieces))
        state, emitting = np.zeros(len(pieces), np.int32), []
        while len(at):
            ended = at == last
            byte = np.where(ended, END, data[at])
            move = self.moves[state, byte]
            if not move.all():
                for key in np.unique(state[move == 0].astype(np.int64) * (END + 1) + byte[move == 0]).tolist():
                    self._move(*divmod(key, END + 1))
                move = self.moves[state, byte]
            emits = self.size[move] > 0
            emitting.append((piece[emits], move[emits]))
            on = ~ended
            at, last, piece, state = at[on] + 1, last[on], piece[on], self.leads[move[on]]
        piece, move = (np.concatenate(column) for column in zip(*emitting))
        counts = np.bincount(piece, self.size[move], len(pieces)).astype(np.int64)
        move = move[np.argsort(piece, kind="stable")]
        # A copy, as an array that others look into can't grow.
        return np.array(self.emitted)[ranges(self.first[move], self.size[move])], counts


class PieceEncoder:
    """Cuts a text into pieces and encodes each different one once."""

    def __init__(self, merges: Merges) -> None:
        self.transducer = Transducer(merges)
        self.split = regex.compile(SPLIT_PATTERN).findall

    def _some(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of some pieces, in any order, with where each piece's begin and how many it has."""
        known = np.array([self.transducer.ranks.get(piece, -1) for piece in pieces])
        sizes = np.array([len(piece) for piece in pieces])
        whole, steps, long = (np.flatnonzero(c) for c in (known >= 0, (known < 0) & (sizes <= LONG), (known < 0) & (sizes > LONG)))
        ids, counts = [known[whole].astype(np.uint32)], [np.ones(len(whole), np.int64)]
        if len(steps):
            found, each = self.transducer.encode_all([pieces[i] for i in steps])
            ids.append(found)
            counts.append(each)
        for i in long:
            ids.append(np.array(self.transducer.encode(pieces[i]), np.uint32))
            counts.append(np.array([len(ids[-1])]))
        order, counts = np.concatenate((whole, steps, long)), np.concatenate(counts)
        firsts = np.zeros_like(counts)
        firsts[order], sizes[order] = np.cumsum(counts) - counts, counts
        return np.concatenate(ids), firsts, sizes

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text."""
        pieces = pa.array(self.split(text), pa.large_string()).dictionary_encode()
        each = pieces.dictionary.cast(pa.large_binary()).to_pylist()
        if not each:
            return np.zeros(0, np.uint32)
        ids, firsts, sizes = zip(*(self._some(each[low : low + PORTION]) for low in range(0, len(each), PORTION)))
        before = np.cumsum([0, *map(len, ids)])
        firsts, sizes = np.concatenate([f + b for f, b in zip(firsts, before)]), np.concatenate(sizes)
        used = pieces.indices.to_numpy()
        return np.concatenate(ids)[ranges(firsts[used], sizes[used])]


_ENCODERS: dict[str, TextEncoder] = {}


def encoder(key: str, merges) -> TextEncoder:
    """This worker's encoder for a broadcast merge table."""
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = TextEncoder(PieceEncoder(merges.value).encode, merges.value.ranks)
    return _ENCODERS[key]


def encode(docs: DataFrame, ranks_path: str, text: str = "text", into: str = "encoding",
           keep: list[str] | None = None) -> DataFrame:
    """``docs`` with a struct column of ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers).

    No special tokens are recognised or added. Null and empty texts have no
    tokens. A column named ``into`` is replaced.
    """
    merges = docs.sparkSession.sparkContext.broadcast(Merges(read_ranks(ranks_path)))

    def read(texts: pa.Array) -> dict[str, pa.Array]:
        ids = encoder(ranks_path, merges).encode(texts)
        return {"n_tokens": id_counts(ids), "ids": ids.cast(pa.binary())}

    return annotate(docs, read, ENCODED, into, text, keep)


class Utf8Stream:
    """Text from pieces of UTF-8 bytes that may end inside a character.

    The state is the bytes of an unfinished character (three at most). Bytes
    that can't belong to any character become U+FFFD.
    """

    def __init__(self) -> None:
        self.waiting = b""

    def feed(self, data: bytes, last: bool = False) -> str:
        data = self.waiting + data
        cut = len(data)
        for back in range(1, min(3, len(data)) + 1):
            lead = data[-back]
            if lead >= 0xC0:
                if not last and back < 2 + (lead >= 0xE0) + (lead >= 0xF0):
                    cut -= back
                break
            if lead < 0x80:
                break
        self.waiting = data[cut:]
        return data[:cut].decode("utf-8", "replace")


def decode_ids(ids: bytes, tokens: list[bytes], step: int = 1 << 16) -> str:
    """The text of a string of ids, read ``step`` ids at a time; unknown ids are skipped."""
    numbers, stream = np.frombuffer(ids, "<u4"), Utf8Stream()
    numbers = numbers[numbers < len(tokens)]
    found = [stream.feed(b"".join(map(tokens.__getitem__, numbers[i : i + step].tolist()))) for i in range(0, len(numbers), step)]
    return "".join([*found, stream.feed(b"", last=True)])


def _tokens_by_id(ranks: dict[bytes, int]) -> list[bytes]:
    tokens = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return tokens


def round_trip(docs: DataFrame, ranks_path: str, text: str = "text", into: str = "round_trip",
               keep: list[str] | None = None) -> DataFrame:
    """``docs`` with a struct column of ``n_tokens``, ``ids`` and the ``text`` that the ids give again.

    It equals ``encode`` and then ``decode``, but one Python process of a task does both.
    """
    merges = docs.sparkSession.sparkContext.broadcast(Merges(read_ranks(ranks_path)))

    def read(texts: pa.Array) -> dict[str, pa.Array]:
        ids, tokens = encoder(ranks_path, merges).encode(texts), _tokens_by_id(merges.value.ranks)
        return {"n_tokens": id_counts(ids), "ids": ids.cast(pa.binary()),
                "text": pa.array((decode_ids(i.as_py(), tokens) for i in ids), pa.string())}

    return annotate(docs, read, ROUND_TRIP, into, text, keep)


def decode(docs: DataFrame, ranks_path: str, ids: str = "ids", into: str = "decoding",
           keep: list[str] | None = None) -> DataFrame:
    """``docs`` with a struct column holding the ``text`` of each row's ids; null ids give an empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(_tokens_by_id(read_ranks(ranks_path)))

    def read(column: pa.Array) -> dict[str, pa.Array]:
        table = shared.value
        return {"text": pa.array([decode_ids(i.as_py() or b"", table) for i in column], pa.string())}

    return annotate(docs, read, DECODED, into, ids, keep, kind="binary")
