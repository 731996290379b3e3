"""Byte-level BPE encoding and decoding on whole batches of texts.

Pre-tokenizing is done without regular expressions.  Every code point gets a
class from a table (letter, number, white space, other); a look at the
neighbours refines white space and apostrophes.  The split rule is then a
small automaton over these classes.  Each class stands for a transition
function (state before -> state after), and since composing functions is
associative, the state before every character follows from a scan that runs
over many blocks of the batch side by side.  A table says for each pair of
state and class whether a new piece starts there.

The pieces go through a cache of merged pairs, so a frequent word is merged
once per worker.  The token ids of a batch are gathered from the cache with
array operations, and the byte offset of every token is kept, so any range of
tokens can be decoded or traced back to its place in the text.

The split rule, as a pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import sys
import unicodedata
from array import array
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from textloom.llm.arrow import lists, map_texts

# White space as Unicode's White_Space property lists it.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Classes of characters.  An apostrophe opens a contraction of one letter
# ('s 't 'm 'd) or two ('re 've 'll).  White space is inner when more white
# space or the end follows, else it is the last before a word.
LETTER, NUMBER, OTHER, SHORT, LONG, INNER, SPACE, BREAK, EDGE = range(9)

# States: what the piece so far is.  DONE means that the next character
# starts a piece whatever it is; PREFIX is a lone space that joins the next
# piece; ONE and TWO are contractions that still miss so many letters.
DONE, IN_LETTERS, IN_NUMBERS, IN_OTHERS, IN_SPACE, PREFIX, ONE, TWO = range(8)

BLOCK = 512  # characters that one lane of the scan handles
CACHED_CHARS = 16_000_000  # text length of cached pieces at which the cache starts anew
SCAN_MERGE = 48  # pieces up to this many bytes are merged by rescanning, longer ones by a heap


def _step(state: int, kind: int) -> tuple[int, bool]:
    """The state after a character of class ``kind``, and whether it starts a piece."""
    if kind == EDGE or kind == BREAK:
        return DONE, True
    if kind == SPACE:
        return PREFIX, True
    if kind == INNER:
        return IN_SPACE, state != IN_SPACE
    if kind == LETTER and state in (ONE, TWO):
        return (DONE if state == ONE else ONE), False
    if kind in (SHORT, LONG) and state not in (IN_OTHERS, PREFIX):
        return (ONE if kind == SHORT else TWO), True
    run = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS}.get(kind, IN_OTHERS)
    return run, state not in (run, PREFIX)


@cache
def _automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Tables of the scan: the function number of each class, the composition of
    two functions, each function's value for each state, and the piece starts
    for each state and class."""
    functions = [tuple(_step(s, k)[0] for s in range(8)) for k in range(9)]
    known = {f: i for i, f in enumerate(dict.fromkeys(functions))}
    todo = list(known)
    for f in todo:
        for g in dict.fromkeys(functions):
            h = tuple(g[s] for s in f)
            if h not in known:
                known[h] = len(known)
                todo.append(h)
    after = np.array(list(known), dtype=np.uint8)
    then = np.array([[known[tuple(g[s] for s in f)] for g in known] for f in known])
    starts = np.array([[_step(s, k)[1] for k in range(9)] for s in range(8)])
    return np.array([known[f] for f in functions]), then.astype(np.uint16), after, starts


@cache
def _class_table() -> np.ndarray:
    table = np.full(sys.maxunicode + 1, OTHER, dtype=np.uint8)
    majors = "".join(unicodedata.category(chr(i))[0] for i in range(sys.maxunicode + 1))
    kinds = np.frombuffer(majors.encode("ascii"), dtype=np.uint8)
    table[kinds == ord("L")] = LETTER
    table[kinds == ord("N")] = NUMBER
    table[[ord(c) for c in WHITE_SPACE]] = INNER
    return table


def _classes(codes: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """The class of every code point; ``edges`` are positions between texts."""
    kinds = _class_table()[codes]
    kinds[edges] = EDGE
    space = np.flatnonzero(kinds == INNER)
    following = kinds[np.minimum(space + 1, len(kinds) - 1)]
    last = (following != INNER) & (following != EDGE)
    kinds[space[last]] = np.where(codes[space[last]] == ord(" "), SPACE, BREAK)
    quote = np.flatnonzero(codes == ord("'"))
    if len(quote):
        one = codes[np.minimum(quote + 1, len(codes) - 1)]
        two = codes[np.minimum(quote + 2, len(codes) - 1)]
        kinds[quote[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
        pairs = [(one == ord(a)) & (two == ord(b)) for a, b in ("re", "ve", "ll")]
        kinds[quote[pairs[0] | pairs[1] | pairs[2]]] = LONG
    return kinds


def _scan(kinds: np.ndarray) -> np.ndarray:
    """The state before every character, starting from DONE."""
    number, then, after, _ = _automaton()
    n = len(kinds)
    lanes = -(-n // BLOCK)
    padded = np.full(lanes * BLOCK, EDGE, dtype=np.uint8)
    padded[:n] = kinds
    steps = number.astype(np.uint16)[padded.reshape(lanes, BLOCK).T]
    size = len(then)
    flat = then.ravel()
    for j in range(1, BLOCK):  # composition runs along each lane, all lanes at once
        steps[j] = flat[steps[j - 1].astype(np.int32) * size + steps[j]]
    entry = np.empty(lanes, dtype=np.uint8)
    state = DONE
    for i, whole in enumerate(steps[-1].tolist()):
        entry[i] = state
        state = after[whole, state]
    before = np.empty((BLOCK, lanes), dtype=np.uint8)
    before[0] = entry
    before[1:] = after[steps[:-1], entry]
    return before.T.ravel()[:n]


def piece_starts(codes: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Positions at which a piece of the split rule starts; every edge is one too."""
    kinds = _classes(codes, edges)
    return np.flatnonzero(_automaton()[3][_scan(kinds), kinds])


def _gather(source: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The slices ``source[start : start + length]`` laid end to end."""
    ends = np.cumsum(length)
    total = int(ends[-1]) if len(ends) else 0
    return source[np.repeat(start - (ends - length), length) + np.arange(total)]


@dataclass
class Encoded:
    """Token ids of a batch.  Text ``i`` has ``ids[bounds[i]:bounds[i + 1]]``;
    ``byte_length`` holds each token's length, so offsets are its running sum."""

    ids: np.ndarray
    bounds: np.ndarray
    byte_length: np.ndarray

    def of(self, i: int) -> np.ndarray:
        return self.ids[self.bounds[i] : self.bounds[i + 1]]

    def byte_offsets(self, i: int) -> np.ndarray:
        """Where each token of text ``i`` starts in the text's UTF-8 bytes."""
        length = self.byte_length[self.bounds[i] : self.bounds[i + 1]]
        return np.cumsum(length) - length


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Merge ranks from the content of a rank file (base64 token and rank per line)."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines()) if token}


class _Pieces(dict):
    """Piece of text -> its number; the tokens of new pieces are appended to ``ids``."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks
        self.ids, self.first, self.chars = array("i"), array("q", [0]), 0

    def __missing__(self, piece: str) -> int:
        self.ids.extend(merge(piece.encode(), self.ranks))
        self.first.append(len(self.ids))
        self.chars += len(piece) + 8
        self[piece] = number = len(self)
        return number


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece: join the neighbouring pair of lowest rank, the
    leftmost first, until no pair is a token."""
    if piece in ranks:
        return [ranks[piece]]
    if len(piece) > SCAN_MERGE:
        return _merge_long(piece, ranks)
    parts = [piece[i : i + 1] for i in range(len(piece))]
    none = len(ranks)
    pairs = [ranks.get(a + b, none) for a, b in zip(parts, parts[1:])]
    while pairs and (lowest := min(pairs)) < none:
        i = pairs.index(lowest)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
        del pairs[i]
        if i:
            pairs[i - 1] = ranks.get(parts[i - 1] + parts[i], none)
        if i < len(pairs):
            pairs[i] = ranks.get(parts[i] + parts[i + 1], none)
    return [ranks[p] for p in parts]


def _merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """:func:`merge` in n log n: pairs wait in a heap, parts form a linked list."""
    n = len(piece)
    end = list(range(1, n + 1))  # part starting at i is piece[i:end[i]]; 0 once joined to its left
    left = list(range(-1, n - 1))
    heap = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(piece[i : i + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        _, i, stop = heapq.heappop(heap)
        middle = end[i]
        if not middle or middle >= n or end[middle] != stop:
            continue  # one of the two parts has changed since
        end[i], end[middle] = stop, 0
        if stop < n:
            left[stop] = i
            if (r := ranks.get(piece[i : end[stop]])) is not None:
                heapq.heappush(heap, (r, i, end[stop]))
        if (before := left[i]) >= 0 and (r := ranks.get(piece[before:stop])) is not None:
            heapq.heappush(heap, (r, before, stop))
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i : end[i]]])
        i = end[i]
    return ids


class BytePairCoder:
    """Encodes and decodes with one vocabulary of merge ranks.

    Special tokens are not known: their strings are ordinary text.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.token_bytes = np.array([len(t) for t in self.tokens], dtype=np.int32)
        self._pieces = _Pieces(ranks)

    def encode(self, texts: Sequence[str]) -> Encoded:
        """Token ids of whole texts; an empty text has none."""
        if self._pieces.chars > CACHED_CHARS:
            self._pieces = _Pieces(self.ranks)
        pieces = self._pieces
        joined = "\n".join(texts) + "\n"
        edges = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1) - 1
        starts = piece_starts(np.frombuffer(joined.encode("utf-32-le"), dtype=np.uint32), edges)
        stops = np.append(starts[1:], len(joined))
        words = ~np.isin(starts, edges, assume_unique=True)
        starts, stops = starts[words], stops[words]
        slices = map(joined.__getitem__, map(slice, starts.tolist(), stops.tolist()))
        number = np.fromiter(map(pieces.__getitem__, slices), np.int64, len(starts))
        first = np.array(pieces.first)
        length = first[number + 1] - first[number]
        ids = _gather(np.array(pieces.ids), first[number], length)
        tokens_before = np.concatenate([[0], np.cumsum(length)])
        bounds = tokens_before[np.searchsorted(starts, np.concatenate([[0], edges]))]
        return Encoded(ids, bounds, self.token_bytes[ids])

    def decode_bytes(self, ids: np.ndarray) -> bytes:
        """The bytes that a sequence of token ids stands for."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))

    def decode(self, ids: np.ndarray) -> str:
        """The text of a token sequence; a range that cuts a character in two
        shows U+FFFD there."""
        return self.decode_bytes(ids).decode("utf-8", errors="replace")


_CODERS: dict[str, BytePairCoder] = {}


@dataclass
class Vocabulary:
    """A rank file for use in tasks: each worker builds its coder once."""

    digest: str
    content: Broadcast

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Vocabulary:
        with open(path, "rb") as file:
            data = file.read()
        return cls(hashlib.sha256(data).hexdigest(), spark.sparkContext.broadcast(data))

    def coder(self) -> BytePairCoder:
        if self.digest not in _CODERS:
            _CODERS[self.digest] = BytePairCoder(read_ranks(self.content.value))
        return _CODERS[self.digest]


def encode_documents(docs: DataFrame, vocabulary: Vocabulary, key: str = "doc_id", text: str = "text", decoded: bool = False) -> DataFrame:
    """(key, ids, offsets): each whole text's token ids, and where each token
    starts in the text's UTF-8 bytes.  A null or empty text has no tokens.

    ``decoded`` adds ``bytes``, what the ids decode to, in the same pass: a
    check of the round trip without moving the ids again.
    """

    def work(texts: list[str]) -> list[pa.Array]:
        coder = vocabulary.coder()
        made = coder.encode(texts)
        total = np.cumsum(made.byte_length, dtype=np.int64) - made.byte_length
        first = np.append(total, 0)[made.bounds[:-1]]
        offsets = total - np.repeat(first, np.diff(made.bounds))
        columns = [lists(made.ids, made.bounds), lists(offsets.astype(np.int32), made.bounds)]
        return [*columns, pa.array([coder.decode_bytes(made.of(i)) for i in range(len(texts))], pa.binary())] if decoded else columns

    return map_texts(docs, work, "ids array<int>, offsets array<int>" + ", bytes binary" * decoded, key, text)


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary, ids: str = "ids", out: str = "bytes") -> DataFrame:
    """Every column of ``encoded`` and the bytes that its token ids stand for.

    A null list of ids gives null.  A column named ``out`` is replaced.
    """
    kept = encoded.drop(out)
    schema = T.StructType([*kept.schema, T.StructField(out, T.BinaryType())])
    arrow, at = to_arrow_schema(schema), kept.columns.index(ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = vocabulary.coder()
        for batch in batches:
            rows = batch.column(at)
            values, ends = rows.values.to_numpy(zero_copy_only=False), rows.offsets.to_numpy()
            made = [coder.decode_bytes(values[a:b]) if ok else None for a, b, ok in zip(ends, ends[1:], rows.is_valid().to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(made, pa.binary())], schema=arrow)

    return kept.mapInArrow(run, schema)
