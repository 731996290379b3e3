"""Phrases that occur more often than their parts suggest.

Texts are parsed into chunks first.  A chunk ends where a hash of the last
three words says so, and the next chunk begins with these three words, so
copied text falls into the same chunks wherever it stands.  Each distinct
chunk is stored once with its frequency, and n-grams are counted inside
distinct chunks only, times that frequency.  An n-gram of up to four words
that begins in the three shared words belongs to the chunk after, so every
occurrence counts exactly once.

Phrases are first counted by hash in a table of fixed size.  A phrase can only be
frequent if its place in the table is, and if its parts are, so rare phrases are
left out before any of them is written out or shuffled.  The table may let a
rare phrase through, never hold back a frequent one; what remains is counted
exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textloom.llm.staging import staged
from textloom.operators.counts import top_k

LONGEST = 4  # words in a phrase
SHARED = LONGEST - 1  # words that neighbouring chunks share
CHUNK_WORDS = 16  # mean length of chunks in long pieces
BATCH_BYTES = 4 << 20
TABLE_BITS = 28  # the table has 2**28 places ...
PART_BITS = 18  # ... in parts of 2**18, each added up by one task

# What each byte of a text is: part of a word, a gap between words, or an end
# of a piece, which no phrase crosses.
WORD, GAP, END = range(3)
KINDS = np.full(256, WORD, np.uint8)
KINDS[[0x20, 0x09]] = GAP
KINDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = END

_ODD = np.uint64(0x9E3779B97F4A7C15)
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A hash of two hashes in order."""
    h = (a * _ODD) ^ (b + (a >> np.uint64(29)))
    return (h ^ (h >> np.uint64(32))) * _ODD


def _bytes(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and where each text starts and the last one ends."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def _hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each word, made from its length and its first and last eight bytes."""
    eight = np.ndarray(len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,))
    lengths = ends - starts
    kept = _FIRST_BYTES[np.minimum(lengths, 8)]
    return _mixed((eight[starts] & kept) + lengths.astype(np.uint64), eight[np.maximum(ends - 8, starts)] & kept)


def _strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.StringArray:
    """The given ranges of bytes as strings."""
    borders = np.append(0, np.cumsum(ends - starts))
    places = np.arange(borders[-1]) + np.repeat(starts - borders[:-1], ends - starts)
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(borders.astype(np.int32)), pa.py_buffer(data[places]))


def _evened(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with about :data:`BATCH_BYTES` of text each."""
    held, size = [], 0
    for batch in batches:
        sizes = np.cumsum(pc.binary_length(batch.column(column)).to_numpy(zero_copy_only=False))
        cuts = np.flatnonzero(np.diff(sizes // BATCH_BYTES, prepend=0))
        for a, b in zip([0, *cuts], [*cuts, len(sizes)]):
            if a < b:
                held.append(batch.slice(a, b - a))
                size += int(sizes[b - 1] - (sizes[a - 1] if a else 0))
                if size >= BATCH_BYTES:
                    yield pa.concat_batches(held)
                    held, size = [], 0
    if held:
        yield pa.concat_batches(held)


def chunks_of(texts: pa.StringArray) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """The chunks of a list of lower-cased texts: the text's number, the chunk's
    words joined by spaces, and how many of them begin n-grams of this chunk."""
    data, offsets = _bytes(pc.binary_join_element_wise(texts, "", "\n"))  # so every word has a byte after it
    kind = KINDS[data]
    inside = kind == WORD
    before = np.append(False, inside)[:-1]
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(before & ~inside)
    if not len(starts):
        return np.zeros(0, np.int64), pa.array([], pa.string()), np.zeros(0, np.int64)

    # A new piece begins with the first word after an end.
    opens = np.flatnonzero(np.diff(np.cumsum(kind == END, dtype=np.int32)[starts], prepend=-1))
    closes = np.append(opens[1:], len(starts))

    h = _hashes(data, starts, ends)
    window = np.zeros(len(h), np.uint64)
    window[2:] = _mixed(_mixed(h[:-2], h[1:-1]), h[2:])
    cut = np.flatnonzero(window % np.uint64(CHUNK_WORDS) == 0)
    piece = np.searchsorted(opens, cut, side="right") - 1
    cut = cut[(cut - opens[piece] >= SHARED) & (closes[piece] - cut > 1)]

    begin = np.sort(np.concatenate([opens, cut - SHARED + 1]))
    own = np.diff(np.append(begin, len(starts)))
    closed = np.zeros(len(starts) + 1, bool)
    closed[closes] = True
    last = begin + np.where(closed[begin + own], own, own + SHARED) - 1

    # The words with one space after each.
    spaced = np.where(inside, data, np.uint8(0x20))[inside | before]
    stops = np.cumsum(ends - starts + 1) - 1
    return np.searchsorted(offsets, starts[begin], side="right") - 1, _strings(spaced, stops[begin] - (ends - starts)[begin], stops[last]), own


def parse(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """The dictionary: each distinct chunk of each language with its frequency."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _evened(batches, 1):
            number, chunk, own = chunks_of(pc.ascii_lower(batch.column(1)))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(number)), chunk, pa.array(own, pa.int32())], ["lang", "chunk", "own"])

    texts = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    found = texts.mapInArrow(run, "lang string, chunk string, own int")
    return found.groupBy("lang", "chunk", "own").agg(F.count(F.lit(1)).alias("times"))


class Phrases:
    """The phrases in a batch of dictionary rows, by the number of their first word."""

    def __init__(self, batch: pa.RecordBatch, table: np.ndarray | None, known: int):
        """``table`` has the phrases of up to ``known`` words that may be frequent."""
        self.data, borders = _bytes(batch.column(1))
        first = np.append(False, self.data == 0x20)
        first[borders[:-1]] = True
        self.starts = np.flatnonzero(first[:-1])
        opens = np.searchsorted(self.starts, borders)
        self.ends = np.append(self.starts[1:] - 1, len(self.data))
        self.ends[opens[1:-1] - 1] += 1  # no space between two chunks
        length = np.diff(opens)
        self.chunk = np.repeat(np.arange(len(length)), length)
        number = np.arange(len(self.starts))
        own = number < np.repeat(opens[:-1] + batch.column(2).to_numpy(), length)
        self.room = np.where(own, np.repeat(opens[1:], length) - number, 0)
        self.times = batch.column(3).to_numpy()

        self.langs = batch.column(0).dictionary_encode()
        data, borders = _bytes(self.langs.dictionary)
        self.hashes = [_hashes(data, borders[:-1], borders[1:])[self.langs.indices.to_numpy()][self.chunk]]
        self.words = _hashes(self.data, self.starts, self.ends)
        self.frequent = [None]
        for n in range(1, known + 1):
            place = self.places(n)
            self.frequent.append(table[place >> 3] >> (place & 7).astype(np.uint8) & 1 == 1)

    def places(self, words: int) -> np.ndarray:
        """The place in the table of the phrase of so many words that begins with each word."""
        for n in range(len(self.hashes), words + 1):
            self.hashes.append(_mixed(self.hashes[-1], np.append(self.words[n - 1 :], np.zeros(n - 1, np.uint64))[: len(self.words)]))
        return (self.hashes[words] >> np.uint64(64 - TABLE_BITS)).astype(np.int64)

    def of(self, words: int) -> np.ndarray:
        """Where phrases of so many words begin that may be frequent, as far as known."""
        part = min(words, len(self.frequent) - 1)
        at = np.flatnonzero(self.room >= words)
        for first in range(words - part + 1 if part else 0):
            at = at[self.frequent[part][at + first]]
        return at


def add_frequent(dictionary: DataFrame, words: int, least: int, table: np.ndarray) -> None:
    """Set the bit of each place in ``table`` where phrases of so many words add up to
    ``least``.  It must have all shorter phrases that may be frequent."""
    known = dictionary.sparkSession.sparkContext.broadcast(table) if words > 1 else None

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _evened(batches, 1):
            found = Phrases(batch, known and known.value, words - 1)
            at = found.of(words)
            both = np.sort(found.places(words)[at] << 32 | np.minimum(found.times, least)[found.chunk[at]])
            borders = np.searchsorted(both, np.arange((1 << TABLE_BITS - PART_BITS) + 1) << 32 + PART_BITS)
            parts = np.flatnonzero(np.diff(borders))
            if len(parts):
                offsets = pa.py_buffer((np.append(borders[parts], len(both)) * 8).astype(np.int32))
                yield pa.RecordBatch.from_arrays([pa.array(parts, pa.int32()), pa.Array.from_buffers(pa.binary(), len(parts), [None, offsets, pa.py_buffer(both)])], ["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << PART_BITS, np.int64)
        for batch in batches:
            for counts in batch.column(1):
                both = np.frombuffer(counts.as_buffer(), np.int64)
                np.add.at(total, both >> 32 & len(total) - 1, both & 0xFFFFFFFF)
        yield pa.RecordBatch.from_arrays([batch.column(0)[:1], pa.array([np.packbits(total >= least, bitorder="little").tobytes()])], ["part", "bits"])

    counts = dictionary.select("lang", "chunk", "own", "times").mapInArrow(count, "part int, counts binary")
    for row in counts.groupBy("part").applyInArrow(add, "part int, bits binary").collect():
        at = row.part * len(row.bits)
        table[at : at + len(row.bits)] |= np.frombuffer(row.bits, np.uint8)
    if known:
        known.destroy(blocking=True)  # the next pass sends its own, so nodes keep one table at a time


def frequent_phrases(dictionary: DataFrame, least: int, known: int = 3) -> DataFrame:
    """``lang``, ``phrase``, its number of ``words`` and its count ``n`` for all
    phrases of up to four words with a count of at least ``least``.  Those of up to
    ``known`` words are counted by hash first."""
    table = np.zeros(1 << TABLE_BITS - 3, np.uint8)
    for words in range(1, known + 1):
        add_frequent(dictionary, words, least, table)
    sent = dictionary.sparkSession.sparkContext.broadcast(table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _evened(batches, 1):
            found = Phrases(batch, sent.value, known)
            for words in range(1, LONGEST + 1):
                at = found.of(words)
                chunk = found.chunk[at]
                phrase = _strings(found.data, found.starts[at], found.ends[at + words - 1])
                rows = pa.table([found.langs.indices.take(pa.array(chunk)), phrase, pa.array(found.times[chunk])], ["lang", "phrase", "n"])
                added = rows.group_by(["lang", "phrase"], use_threads=False).aggregate([("n", "sum")]).combine_chunks()
                for part in added.to_batches():
                    yield pa.RecordBatch.from_arrays([found.langs.dictionary.take(part["lang"]), part["phrase"], part["n_sum"]], ["lang", "phrase", "n"])

    counted = dictionary.select("lang", "chunk", "own", "times").mapInArrow(run, "lang string, phrase string, n long")
    kept = counted.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    return staged(kept.select("lang", "phrase", F.size(F.split("phrase", " ")).alias("words"), "n"), "phrases")


def score(frequent: DataFrame, scale: int = 2_000_000) -> DataFrame:
    """Each phrase of two or more words with its weakest cut: ``l`` and ``r`` are the
    counts of the words before and after it, score is ``scale * a / (l + r)``,
    rounded down.  Of equal cuts the first counts."""
    phrases = frequent.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"))
    cuts = phrases.withColumn("cut", F.explode(F.expr("sequence(1, words - 1)")))
    sides = cuts.select("*", F.expr("substring_index(phrase, ' ', cut)").alias("before"), F.expr("substring_index(phrase, ' ', cut - words)").alias("after"))
    left = frequent.select("lang", F.col("phrase").alias("before"), F.col("n").alias("l"))
    right = frequent.select("lang", F.col("phrase").alias("after"), F.col("n").alias("r"))
    rated = sides.join(left, ["lang", "before"]).join(right, ["lang", "after"])
    exact = F.expr(f"cast(a as decimal(28,0)) * {scale} div (cast(l as decimal(20,0)) + r)")
    weakest = rated.groupBy("lang", "phrase", "words", "a").agg(F.min(F.struct(exact.alias("score"), "cut", "l", "r")).alias("w"))
    return weakest.select("lang", "phrase", "words", "a", "w.l", "w.r", "w.score")


def without_fragments(scored: DataFrame, frequent: DataFrame, percent: int = 80) -> DataFrame:
    """Phrases that do not mostly occur inside one longer phrase."""
    inner = F.expr(
        "flatten(transform(sequence(2, words - 1), n -> transform(sequence(1, words - n + 1),"
        " i -> array_join(slice(split(phrase, ' '), i, n), ' '))))"
    )
    parts = frequent.where("words > 2").select("lang", F.explode(inner).alias("phrase"), "n")
    around = parts.groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    return scored.join(around, ["lang", "phrase"], "left").where(F.expr(f"longer is null or 100 * longer < {percent} * a")).drop("longer")


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n and score.

    Texts are lower-cased (A-Z only) and cut at ``.,;:!?`` and line ends; phrases
    have two to four words and occur at least ``least`` times.  a counts the
    phrase, l and r the two sides of its weakest cut, n all words of the
    language.  Ties go to the more frequent phrase, then by the phrase itself.
    A null language is ``und``; null and empty texts hold no words.
    """
    dictionary = staged(parse(docs, text, lang), "phrases")
    frequent = frequent_phrases(dictionary, least)
    totals = dictionary.groupBy("lang").agg(F.sum(F.col("own") * F.col("times")).alias("n"))
    best = top_k(without_fragments(score(frequent), frequent), ["lang"], top, [F.desc("score"), F.desc("a"), F.asc("phrase")], "phrase")
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
