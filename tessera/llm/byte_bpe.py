"""Byte-level BPE encoding and decoding of whole columns.

Texts are first cut into words, numbers, runs of signs and white space.  Every code
point belongs to a class, every class stands for a function from the state before
a character to the state after it, and composing functions is associative.  So
the states of all characters come from one blocked scan over arrays, and a table
says where a state and a class make a boundary.  The pieces are then merged by
rank, each distinct piece once.
"""

from __future__ import annotations

import base64
import heapq
import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.rolling import byte_slices
from tessera.llm.shipping import share_code
from tessera.llm.tables import row_and

CACHED_PIECES = 150_000
#: Longer pieces are rare and merged each time, which bounds the memory of the others.
CACHED_LENGTH = 64

# States: what the characters so far have begun.
FRESH, LETTERS, DIGITS, SIGNS, SPACE, BLANKS, ONE_MORE, TWO_MORE = range(8)
# Classes of characters; the last ones depend on what follows.
(LETTER, DIGIT, SIGN, ELISION_1, ELISION_2, BLANK, LAST_SPACE, LAST_BLANK, END) = range(9)
WHITE = 5


def _transitions() -> tuple[np.ndarray, np.ndarray]:
    """By class and state: the next state, and whether a piece begins here."""
    after, begins = np.zeros((9, 8), np.uint8), np.ones((9, 8), bool)
    for kind, state in ((LETTER, LETTERS), (DIGIT, DIGITS), (SIGN, SIGNS)):
        after[kind] = state
        begins[kind, [state, SPACE]] = False
    # The rest of an elision such as 's or 'll; after it, a new piece begins.
    after[LETTER, ONE_MORE], after[LETTER, TWO_MORE] = FRESH, ONE_MORE
    begins[LETTER, [ONE_MORE, TWO_MORE]] = False
    # An apostrophe begins an elision only where it begins a piece.
    after[ELISION_1], after[ELISION_2] = ONE_MORE, TWO_MORE
    for kind in (ELISION_1, ELISION_2):
        after[kind, [SIGNS, SPACE]] = SIGNS
        begins[kind, [SIGNS, SPACE]] = False
    # White space holds together, but its last character before other text stands apart; a space joins what follows.
    after[BLANK], begins[BLANK, BLANKS] = BLANKS, False
    after[LAST_SPACE], after[LAST_BLANK], after[END] = SPACE, FRESH, FRESH
    return after, begins


@lru_cache(maxsize=1)
def _monoid() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All functions that sequences of classes can make: the number of each class's, the states
    that each gives, the number of `first, then second`; and where pieces begin."""
    after, begins = _transitions()
    known = {tuple(range(8)): 0}
    todo = [tuple(range(8))]
    for made in todo:
        for step in after:
            new = tuple(int(step[s]) for s in made)
            if new not in known:
                known[new] = len(known)
                todo.append(new)
    states = np.array(list(known), np.uint8)
    then = np.array([[known[tuple(states[b][states[a]].tolist())] for b in range(len(states))] for a in range(len(states))], np.uint16)
    return np.array([known[tuple(step.tolist())] for step in after], np.uint16), states, then, begins


def _scan(functions: np.ndarray) -> np.ndarray:
    """Composition of all functions up to each place, by blocks side by side."""
    then, n = _monoid()[2], len(functions)
    if n < 64:
        out = functions.copy()
        for k in range(1, n):
            out[k] = then[out[k - 1], out[k]]
        return out
    width = int(n ** 0.5)
    blocks = -(-n // width)
    grid = np.zeros(blocks * width, np.uint16)
    grid[:n] = functions
    grid = np.ascontiguousarray(grid.reshape(blocks, width).T)
    for k in range(1, width):
        grid[k] = then[grid[k - 1], grid[k]]
    before = np.concatenate([[0], _scan(grid[-1])[:-1]]).astype(np.uint16)
    return then[before, grid].T.reshape(-1)[:n]


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """Class of every code point: letter, digit, white space or other sign."""
    kinds = {"L": LETTER, "N": DIGIT}
    out = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], SIGN) for c in range(sys.maxunicode + 1)), np.uint8, sys.maxunicode + 1)
    out[[c for c in range(0x3001) if chr(c).isspace() and not 0x1C <= c <= 0x1F]] = WHITE
    return out


def piece_starts(points: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where pieces begin in an array of code points; `ends` are the places of the marks that close each text."""
    kind = _classes()[points]
    kind[ends] = END
    following = np.append(kind[1:], END)
    last = (kind == WHITE) & (following != WHITE) & (following != END)
    kind[last] = np.where(points[last] == 0x20, LAST_SPACE, LAST_BLANK)
    quotes = np.flatnonzero((points == 0x27) & (kind == SIGN))
    one, two = (np.append(points, [0, 0])[quotes + k] for k in (1, 2))
    kind[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = ELISION_1
    pairs = np.isin(one * 128 + np.minimum(two, 127), [ord(a) * 128 + ord(b) for a, b in ("re", "ve", "ll")])
    kind[quotes[pairs]] = ELISION_2
    functions, states, _, begins = _monoid()
    state = np.append(np.uint8(FRESH), states[_scan(functions[kind])[:-1], FRESH])
    return np.flatnonzero(begins[kind, state] | (kind == END))


def _read_ranks(ranks: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}


class TokenBytes:
    """What each token stands for, side by side in one array."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.sizes = np.array([len(token) for token in tokens])
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.begins = np.cumsum(self.sizes) - self.sizes

    def ends(self, ids: bytes) -> np.ndarray:
        """Where each of some packed tokens ends in its text."""
        return np.cumsum(self.sizes[np.frombuffer(ids, "<u4")])

    def text(self, ids: bytes, ends: np.ndarray) -> bytes:
        """The bytes that packed tokens with known ends stand for."""
        size = np.diff(ends, prepend=0)
        shift = self.begins[np.frombuffer(ids, "<u4")] - (ends - size)
        return self.bytes[np.arange(ends[-1] if len(ends) else 0) + np.repeat(shift, size)].tobytes()


class Vocabulary(dict):
    """Token ids of pieces, packed as little-endian 32-bit integers and merged when first asked for."""

    def __init__(self, ranks: bytes):
        super().__init__()
        self.older: dict[str, bytes] = {}
        self.ranks = _read_ranks(ranks)
        self.tokens = TokenBytes(self.ranks)

    def __missing__(self, piece: str) -> bytes:
        if len(piece) > CACHED_LENGTH:
            return np.array(self.merge(piece.encode("utf-8", "surrogatepass")), "<u4").tobytes()
        if len(self) >= CACHED_PIECES:
            # Pieces that come again within another such number move on; the others go.
            self.older = dict(self)
            self.clear()
        ids = self.older.get(piece)
        if ids is None:
            ids = np.array(self.merge(piece.encode("utf-8", "surrogatepass")), "<u4").tobytes()
        self[piece] = ids
        return ids

    def merge(self, data: bytes) -> list[int]:
        """Join the neighbours of lowest rank, the leftmost first, until no joined pair is a token."""
        if data in self.ranks:
            return [self.ranks[data]]
        return self._merge_short(data) if len(data) < 200 else self._merge_long(data)

    def _merge_short(self, data: bytes) -> list[int]:
        """By a look at all pairs for each one joined."""
        rank, none = self.ranks.get, len(self.tokens.sizes)
        cuts = list(range(len(data) + 1))
        pairs = [rank(data[k:k + 2], none) for k in range(len(data) - 1)]
        while pairs and (lowest := min(pairs)) < none:
            k = pairs.index(lowest)
            del cuts[k + 1], pairs[k]
            if k < len(pairs):
                pairs[k] = rank(data[cuts[k]:cuts[k + 2]], none)
            if k:
                pairs[k - 1] = rank(data[cuts[k - 1]:cuts[k + 1]], none)
        return [self.ranks[data[a:b]] for a, b in zip(cuts, cuts[1:])]

    def _merge_long(self, data: bytes) -> list[int]:
        """By a heap of pairs, for long runs without a break."""
        n = len(data)
        after, before = list(range(1, n + 1)), list(range(-1, n))  # 0 in `after`: joined to the part on its left
        heap: list[tuple[int, int, int]] = []

        def offer(a: int, b: int) -> None:
            rank = self.ranks.get(data[a:b])
            if rank is not None:
                heapq.heappush(heap, (rank, a, b))

        for k in range(n - 1):
            offer(k, k + 2)
        while heap:
            _, a, b = heapq.heappop(heap)
            middle = after[a]
            if not middle or middle >= n or after[middle] != b:
                continue
            after[a], after[middle] = b, 0
            before[b] = a
            if a:
                offer(before[a], b)
            if b < n:
                offer(a, after[b])
        parts, at = [], 0
        while at < n:
            parts.append(self.ranks[data[at:after[at]]])
            at = after[at]
        return parts


@lru_cache(maxsize=2)
def _vocabulary(ranks: bytes) -> Vocabulary:
    return Vocabulary(ranks)


@lru_cache(maxsize=2)
def _token_bytes(ranks: bytes) -> TokenBytes:
    return TokenBytes(_read_ranks(ranks))


def encode_texts(texts: list[str], vocabulary: Vocabulary) -> list[bytes]:
    """Packed token ids of each text."""
    joined = "\0".join([*texts, ""])
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    ends = np.cumsum([len(text) + 1 for text in texts]) - 1
    starts = piece_starts(points, ends)
    closing = np.searchsorted(starts, ends).tolist()
    cuts, out, first = starts.tolist(), [], 0
    for close in closing:
        own = cuts[first:close + 1]
        out.append(b"".join([vocabulary[joined[a:b]] for a, b in zip(own, own[1:])]))
        first = close + 1
    return out


def encode(docs: DataFrame, ranks: bytes, text_col: str = "text", ids_col: str = "token_ids", ends_col: str = "token_ends",
           decoded_col: str | None = None) -> DataFrame:
    """Encode a text column by a byte-level BPE vocabulary, without special tokens.

    `ranks` is the content of a rank file: a token in base64 and its rank per line.
    Adds (or replaces) two binary columns with a packed little-endian 32-bit integer per
    token: its id, and the byte offset in the text where it ends.  Null counts as an
    empty text and has no tokens.  With `decoded_col`, the tokens are decoded at once, as
    :func:`decode` would in a pass of its own.
    """
    share_code(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    added = [ids_col, ends_col, *([decoded_col] if decoded_col else [])]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(shared.value)
        for whole in batches:
            for batch in byte_slices(whole, "text"):
                ids = encode_texts([text or "" for text in batch.column("text").to_pylist()], vocabulary)
                ends = [vocabulary.tokens.ends(x) for x in ids]
                columns = [ids, [x.astype("<u4").tobytes() for x in ends]]
                if decoded_col:
                    columns.append([vocabulary.tokens.text(*x) for x in zip(ids, ends)])
                yield pa.RecordBatch.from_arrays([batch.column("row"), *(pa.array(x, pa.binary()) for x in columns)], names=["row", *added])

    kept = [c for c in docs.columns if c not in added]
    rows = docs.select(F.struct(*(F.col(c) for c in kept)).alias("row"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, row_and(rows, ", ".join(f"`{c}` binary" for c in added))).select("row.*", *added)


def decode(encoded: DataFrame, ranks: bytes, ids_col: str = "token_ids", ends_col: str = "token_ends",
           out_col: str = "decoded") -> DataFrame:
    """Add (or replace) `out_col`, the bytes that the packed tokens of `encode` stand for; null tokens give null."""
    share_code(encoded.sparkSession)
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _token_bytes(shared.value)
        for whole in batches:
            for batch in byte_slices(whole, "ids"):
                out = [None if ids is None or ends is None else tokens.text(ids, np.frombuffer(ends, "<u4").astype(np.int64))
                       for ids, ends in zip(batch.column("ids").to_pylist(), batch.column("ends").to_pylist())]
                yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(out, pa.binary())], names=["row", out_col])

    rows = encoded.select(F.struct(*(F.col(c) for c in encoded.columns if c != out_col)).alias("row"),
                          F.col(ids_col).alias("ids"), F.col(ends_col).alias("ends"))
    return rows.mapInArrow(run, row_and(rows, f"`{out_col}` binary")).select("row.*", out_col)
