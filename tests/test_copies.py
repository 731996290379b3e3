"""Copied files: chunks whose borders follow the content, and similar sets."""

import os
import random
import re
import zlib
from collections import Counter

from pyspark.sql import functions as F

from textloom.operators.chunks import content_chunks
from textloom.operators.similar import overlapping_pairs
from textloom.plans import copies


def plain_chunks(text):
    out, start, pieces = [], 0, re.findall(r"[^ \n]*[ \n]|[^ \n]+", text or "")
    for i in range(len(pieces)):
        if i == len(pieces) - 1 or zlib.crc32("".join(pieces[max(i - 3, 0) : i + 1]).encode()) % 32 == 0:
            out.append("".join(pieces[start : i + 1]))
            start = i + 1
    return out


def test_chunk_store_matches_plain_cutting_and_rebuilds_files(spark, data_root):
    for folder in ("sf0.01", "odd"):
        data = os.path.join(data_root, folder)
        files = copies.waiting_files(spark, data).select("folder", "file_name", "content").collect()
        cut = [plain_chunks(f.content) for f in files]
        uses, holders = Counter(c for f in cut for c in f), Counter(c for f in cut for c in set(f))
        lists, chunks = copies.chunk_store(spark, data)
        assert {r.chunk: (r.n_uses, r.n_files) for r in chunks.collect()} == {c: (n, holders[c]) for c, n in uses.items()}
        rebuilt = {(r.folder, r.file_name): r.content for r in copies.rebuilt_files(lists, chunks).collect()}
        assert rebuilt == {(f.folder, f.file_name): f.content for f in files if f.content}


def test_a_new_word_changes_only_the_chunks_around_it(spark):
    rnd = random.Random(1)
    words = [f"w{rnd.randrange(5000)}é" for _ in range(200_000)]  # over a megabyte in one row
    texts = [" ".join(words), " ".join(words[:90_000] + ["new"] + words[90_000:])]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    found = [set(), set()]
    for r in content_chunks(df, "text", ["id"]).collect():
        found[r.id].add(r.chunk)
    assert len(found[0]) > 4000 and len(found[0] ^ found[1]) <= 10


def test_similar_sets_match_all_pairs(spark):
    rnd = random.Random(2)
    sets = [set(rnd.sample(range(12), rnd.randrange(0, 9))) for _ in range(120)] + [{1, 2}] * 20 + [{99} | set(range(i)) for i in range(30)]
    rows = [(i % 2, f"{i:03}", [str(x).encode() for x in s]) for i, s in enumerate(sets)]
    df = spark.createDataFrame(rows, "g int, name string, items array<binary>")
    got = sorted(map(tuple, overlapping_pairs(df, ["g"], "name", "items").collect()))
    want = [
        (i % 2, f"{i:03}", f"{j:03}", len(a & b), len(a & b) / len(a | b))
        for i, a in enumerate(sets) for j, b in enumerate(sets) if i < j and i % 2 == j % 2 and 2 * len(a & b) > len(a | b)
    ]
    assert got == sorted(want)
    assert overlapping_pairs(df.where(F.lit(False)), ["g"], "name", "items").count() == 0
