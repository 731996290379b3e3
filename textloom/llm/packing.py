"""Packing tokenized documents into training sequences of a fixed length.

A document longer than the window first fills whole windows.  What is left of
each document is packed by a plan: lengths are rounded up to a few sizes, all
combinations of up to four sizes that fill a window are listed, and
non-negative least squares finds how often to use each combination so that
together they use up the histogram of lengths.  The counts are rounded down.
Left-over pieces are then laid end to end into the gaps of the planned
sequences, and after those into new ones, and cut where a sequence is full.

So most documents stay whole, and no token of padding is needed: the last,
partly filled sequence is split into sequences whose lengths are powers of
two, which trainers take without padding.

Every task packs its own documents in groups of a few million tokens.  It
needs no shuffle and nothing from other tasks, and its memory does not grow
with the table.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from textloom.llm.arrow import chunks
from textloom.llm.bpe import WHITE_SPACE, read_ranks

SIZES = 32  # sizes to which lengths are rounded up
DEPTH = 4  # most pieces in a planned sequence
GROUP_TOKENS = 4_000_000  # tokens that a task packs together
TASK_SEQUENCES = 1 << 40  # sequence ids that each task has for itself

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The library's pattern search runs out of stack on longer runs of white space.
LONG_RUN = 50_000
_LONG_RUNS = re.compile(f"[{WHITE_SPACE}]{{{LONG_RUN},}}")

_ENCODINGS: dict[str, tiktoken.Encoding] = {}


@dataclass
class Tokenizer:
    """A byte-level BPE vocabulary for use in tasks; special tokens are ordinary text."""

    digest: str
    content: Broadcast

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Tokenizer:
        with open(path, "rb") as file:
            data = file.read()
        return cls(hashlib.sha256(data).hexdigest(), spark.sparkContext.broadcast(data))

    def encode(self, text: str) -> np.ndarray:
        if self.digest not in _ENCODINGS:
            ranks = read_ranks(self.content.value)
            _ENCODINGS[self.digest] = tiktoken.Encoding(self.digest, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        known = _ENCODINGS[self.digest]
        ids, at = [], 0
        for run in _LONG_RUNS.finditer(text) if len(text) >= LONG_RUN else ():
            # The split rule makes one piece of a run, but for the last character before a word.
            end = run.end() - (run.end() < len(text))
            ids += [known.encode_to_numpy(text[at : run.start()], disallowed_special=()), known._encode_single_piece(text[run.start() : end])]
            at = end
        return np.concatenate([*ids, known.encode_to_numpy(text[at:], disallowed_special=())]).astype(np.uint32)


@cache
def combinations_of(sizes: int = SIZES, depth: int = DEPTH) -> np.ndarray:
    """How often each size 1..sizes occurs in every combination that sums to ``sizes``."""

    def parts(total: int, most: int, left: int) -> Iterator[list[int]]:
        if total == 0:
            yield []
        elif left:
            for first in range(min(total, most), 0, -1):
                for rest in parts(total - first, first, left - 1):
                    yield [first, *rest]

    return np.array([np.bincount(p, minlength=sizes + 1)[1:] for p in parts(sizes, sizes, depth)]).T


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The x >= 0 that brings ``a @ x`` closest to ``b``, by the active-set
    method of Lawson and Hanson."""
    x = np.zeros(a.shape[1])
    used = np.zeros(a.shape[1], dtype=bool)
    small = 1e-9 * max(1.0, float(np.abs(a.T @ b).max()))
    for _ in range(3 * a.shape[1]):
        gain = np.where(used, -np.inf, a.T @ (b - a @ x))
        if gain.max() <= small:
            break
        used[np.argmax(gain)] = True
        while True:
            trial = np.zeros_like(x)
            trial[used] = np.linalg.lstsq(a[:, used], b, rcond=None)[0]
            below = used & (trial <= 0)
            if not below.any():
                break
            step = (x[below] / np.maximum(x[below] - trial[below], 1e-300)).min()
            x += step * (trial - x)
            used &= x > 1e-12
            x[~used] = 0
        x = trial
    return x


def plan(lengths: np.ndarray, window: int) -> tuple[np.ndarray, int]:
    """A sequence number for every piece shorter than the window, -1 for left-over
    ones, and the number of planned sequences."""
    size = -(-lengths * SIZES // window)  # rounded up, so a combination never overflows
    histogram = np.bincount(size, minlength=SIZES + 1)[1:].astype(float)
    ways = combinations_of()
    times = nonnegative_least_squares(ways.astype(float), histogram)
    share = np.divide(histogram, ways @ times, out=np.ones(SIZES), where=ways @ times > histogram)
    least = np.where(ways > 0, share[:, None], 1.0).min(axis=0)
    times = np.floor(times * least + 1e-9).astype(np.int64)  # never more pieces than there are
    sequences = np.repeat(np.arange(len(times)), times)
    number = np.full(len(lengths), -1)
    order = np.argsort(size, kind="stable")
    first = np.searchsorted(size[order], np.arange(1, SIZES + 1))
    for s in range(SIZES):
        slots = np.repeat(np.arange(len(sequences)), ways[s, sequences])
        number[order[first[s] : first[s] + len(slots)]] = slots
    return number, len(sequences)


def _powers_of_two(length: int) -> list[int]:
    return [1 << b for b in range(length.bit_length() - 1, -1, -1) if length >> b & 1]


def arrange(lengths: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Places for documents of the given lengths, as arrays with an entry per
    piece: document, start in it, length, sequence and offset in the sequence."""
    whole = lengths // window
    doc = np.repeat(np.arange(len(lengths)), whole)
    turn = np.arange(len(doc)) - np.repeat(np.cumsum(whole) - whole, whole)
    pieces = [(doc, turn * window, np.full(len(doc), window), np.arange(len(doc)), np.zeros(len(doc), np.int64))]
    used = len(doc)

    rest = np.flatnonzero(lengths % window)
    if not len(rest):
        return pieces[0]
    tail = lengths[rest] % window
    number, planned = plan(tail, window)
    filled = np.bincount(number[number >= 0], weights=tail[number >= 0], minlength=planned).astype(np.int64)
    # Give up planned sequences from the end until the left-over tokens fill all gaps.
    loose = int(tail[number < 0].sum())
    given_up = np.append(np.cumsum(filled[::-1])[::-1], 0)
    gaps_before = np.concatenate([[0], np.cumsum(window - filled)])
    planned = int(np.flatnonzero(loose + given_up >= gaps_before)[-1])
    number[number >= planned] = -1

    kept = np.flatnonzero(number >= 0)
    kept = kept[np.argsort(number[kept], kind="stable")]
    ends = np.cumsum(tail[kept])
    opened = np.concatenate([[0], np.cumsum(filled[:planned])])[number[kept]]
    pieces.append((rest[kept], whole[rest[kept]] * window, tail[kept], used + number[kept], ends - tail[kept] - opened))

    # The left-over pieces as one run of tokens, over the gaps and then new sequences.
    left = np.flatnonzero(number < 0)
    ends = np.cumsum(tail[left])
    total = int(ends[-1]) if len(left) else 0
    after_gaps = total - int(gaps_before[planned])
    room = np.concatenate([window - filled[:planned], np.full(after_gaps // window, window), _powers_of_two(after_gaps % window)]).astype(np.int64)
    begun = np.concatenate([filled[:planned], np.zeros(len(room) - planned, np.int64)])
    borders = np.cumsum(room)
    cuts = np.union1d(ends, borders[room > 0])
    start = np.concatenate([[0], cuts[:-1]]).astype(np.int64)[: len(cuts)]
    owner, place = np.searchsorted(ends, start, side="right"), np.searchsorted(borders, start, side="right")
    inside = start - (ends - tail[left])[owner]
    pieces.append((rest[left][owner], whole[rest[left]][owner] * window + inside, cuts - start, used + place, begun[place] + start - (borders - room)[place]))
    return tuple(np.concatenate(c) for c in zip(*pieces))


def pack_documents(docs: DataFrame, tokenizer: Tokenizer, window: int = 2048, end_id: int = 1, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenize whole texts, add ``end_id`` to each and pack them.

    Returns a row per piece: key, start (tokens of the document before it),
    tokens (its ids as little-endian unsigned 32-bit numbers), doc_tokens,
    sequence_id and offset in that sequence.  Every token lies in exactly one
    piece.  Sequence ids are unique but not consecutive.  A null or empty text
    consists of ``end_id`` alone.
    """
    fields = T.StructType.fromDDL("start long, tokens binary, doc_tokens long, sequence_id long, offset long")
    schema = T.StructType([docs.schema[key], *fields])
    arrow = to_arrow_schema(schema)

    def packed(ids: list, keys: list[pa.Array], first_sequence: int) -> tuple[pa.RecordBatch, int]:
        lengths = np.array([len(i) for i in ids])
        doc, start, length, sequence, offset = arrange(lengths, window)
        tokens = [ids[d][s : s + n].tobytes() for d, s, n in zip(doc.tolist(), start.tolist(), length.tolist())]
        columns = [
            pa.concat_arrays(keys).take(pa.array(doc)), pa.array(start), pa.array(tokens, pa.binary()),
            pa.array(lengths[doc]), pa.array(sequence + first_sequence), pa.array(offset),
        ]
        return pa.RecordBatch.from_arrays(columns, schema=arrow), first_sequence + int(sequence.max()) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, keys, tokens = [], [], 0
        sequence = TaskContext.get().partitionId() * TASK_SEQUENCES
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for a, b in chunks(texts):
                new = [np.append(tokenizer.encode(t), end_id).astype("<u4") for t in texts[a:b]]
                ids += new
                keys.append(batch.column(0).slice(a, b - a))
                tokens += sum(map(len, new))
                if tokens >= GROUP_TOKENS:
                    done, sequence = packed(ids, keys, sequence)
                    yield done
                    ids, keys, tokens = [], [], 0
        if ids:
            yield packed(ids, keys, sequence)[0]

    return docs.select(key, F.coalesce(F.col(text), F.lit(""))).mapInArrow(run, schema)
