"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; a bit is set if more than half the document's
shingle hashes have it.  Documents are linked if their fingerprints differ in
a few bits at most, and linked documents form groups.

Fingerprints are compared exactly, with exclusive-or and bit counts over tiles
of arrays.  Within a block the fingerprints are sorted by how many bits they
have set, so tiles whose counts lie further apart than the radius are skipped.
To keep the number of tiles in proportion to the data, the 64 bits are cut
into ``radius + 2`` bands: two fingerprints within the radius agree on at
least two whole bands, so only fingerprints that share such a pair of bands
are laid into the same tiles.  A pair of bands that very many fingerprints
share is dealt over several tasks, each comparing two blocks of it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textloom.llm.arrow import map_texts
from textloom.llm.components import components
from textloom.llm.staging import staged

HASH_SEED = 42
BLOCK_ROWS = 4096  # fingerprints of one block; a task holds two blocks at a time
TILE = 256
COUNTED_AT_ONCE = 1 << 16  # shingle hashes unpacked to bits together

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))  # A-Z to a-z, other bytes as they are


def fingerprint(text: str, shingle_words: int) -> int:
    """The fingerprint of one text as an unsigned number; zero without words.

    Words are separated by the six ASCII white-space characters, A-Z counts
    as a-z.  A text with fewer words than a shingle is one shingle.
    """
    words = text.encode().translate(LOWER).split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), HASH_SEED) for run in runs], dtype=">u8")
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), COUNTED_AT_ONCE):
        part = hashes[i : i + COUNTED_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, fingerprint) of every whole text, as a signed 64-bit number."""

    def work(texts: list[str]) -> list[np.ndarray]:
        return [np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64).view(np.int64)]

    return map_texts(docs, work, "fingerprint long", key, text)


def _join_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give the ends of every link the smallest label that they reach."""
    while len(a):
        least = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], least)
        np.minimum.at(label, label[b], least)
        np.copyto(label, label[label])
        apart = label[a] != label[b]
        a, b = a[apart], b[apart]


def tile_links(prints: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint the index of a representative of its linked group."""
    ones = np.bitwise_count(prints)
    order = np.argsort(ones, kind="stable")
    prints, ones = prints[order], ones[order].astype(np.int64)
    label = np.arange(len(prints))
    for i in range(0, len(prints), TILE):
        for j in range(i, len(prints), TILE):
            if ones[j] - ones[min(i + TILE, len(prints)) - 1] > radius:
                break  # this tile and all further ones differ too much in set bits
            differ = np.bitwise_count(prints[i : i + TILE, None] ^ prints[None, j : j + TILE])
            a, b = np.nonzero(differ <= radius)
            apart = label[a + i] != label[b + j]
            _join_labels(label, a[apart] + i, b[apart] + j)
    while (label != label[label]).any():
        label = label[label]
    group = np.empty_like(label)
    group[order] = order[label]
    return group


def _band_masks(radius: int) -> list[int]:
    """Masks of every two of ``radius + 2`` bands of the 64 bits, as signed numbers."""
    cuts = np.linspace(0, 64, radius + 3).astype(int)
    bands = [(1 << b) - (1 << a) for a, b in pairwise(cuts.tolist())]
    return [m - (1 << 64) if m >> 63 else m for m in (a | b for a, b in combinations(bands, 2))]


def _linked(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links of each run of rows with the same block pair; a run may span batches."""
    held: list[np.ndarray] = []

    def links(rows: np.ndarray) -> pa.RecordBatch:
        a, b = [], []
        edges = np.flatnonzero(np.diff(rows[0])) + 1
        for start, stop in pairwise([0, *edges.tolist(), rows.shape[1]]):
            if stop - start > 1:
                node = rows[2, start:stop]
                group = tile_links(rows[1, start:stop].view(np.uint64), radius)
                a.append(node)
                b.append(node[group])
        a, b = (np.concatenate(x) if x else np.empty(0, np.int64) for x in (a, b))
        return pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], names=["a", "b"])

    for batch in batches:
        if batch.num_rows:
            rows = np.stack([c.to_numpy() for c in batch.columns])
            if held and held[-1][0, -1] != rows[0, 0]:
                yield links(np.concatenate(held, axis=1))
                held = []
            last = int(np.searchsorted(rows[0], rows[0, -1]))
            if last:
                yield links(np.concatenate([*held, rows[:, :last]], axis=1))
                held = []
            held.append(rows[:, last:])
    if held:
        yield links(np.concatenate(held, axis=1))


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """(a, b): links that connect all ``prints`` (fingerprint, node) within the radius.

    Each task returns a link from every fingerprint to a representative of its
    group, never all pairs.
    """
    keys = [
        F.struct(F.lit(i).alias("band"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("bits"))
        for i, mask in enumerate(_band_masks(radius))
    ]
    rows = prints.select("fingerprint", "node", F.explode(F.array(*keys)).alias("k")).select("fingerprint", "node", "k.band", "k.bits")
    shared = staged(rows.groupBy("band", "bits").agg(F.count("*").alias("n")).where("n > 1"), "simhash")
    blocks = F.ceil(F.col("n") / BLOCK_ROWS).cast("int")
    mine = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    dealt = (
        rows.join(shared, ["band", "bits"])
        .withColumn("blocks", blocks)
        .withColumn("mine", mine)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(F.xxhash64("band", "bits", F.least("mine", "other"), F.greatest("mine", "other")).alias("pair"), "fingerprint", "node")
    )
    ordered = dealt.repartition("pair").sortWithinPartitions("pair")
    return ordered.mapInArrow(lambda batches: _linked(batches, radius), "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 2, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, fingerprint, component_id) of every document.

    ``component_id`` is the smallest key that a document reaches over links of
    at most ``radius`` differing bits, its own included.  Keys are whole
    numbers; rows that share a key count as one document.  Texts without words
    have fingerprint zero and are linked like any other.
    """
    printed = staged(fingerprints(docs, shingle_words, key, text), "simhash")
    unique = staged(printed.groupBy("fingerprint").agg(F.min(key).cast("long").alias("node"), F.count("*").alias("copies")), "simhash")
    roots = components(near_links(unique.where("node is not null").select("fingerprint", "node"), radius))
    # Only fingerprints of several documents or with links need a lookup.
    groups = unique.join(roots, "node", "left").where("copies > 1 or root is not null")
    groups = staged(groups.select("fingerprint", F.coalesce("root", "node").alias("root")), "simhash")
    return printed.join(groups, "fingerprint", "left").select(
        key, "fingerprint", F.coalesce("root", key).cast("long").alias("component_id")
    )
