"""Readers and writers round-tripped through real files in a fresh folder."""

import glob
import os

from textloom.operators.counts import word_count
from textloom.sources.textfiles import  scan_text, scan_text_dir, scan_wordlist


def _write(root, rel, text, newline=""):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline=newline) as f:
        f.write(text)


def _read_lines(folder):
    out = []
    for p in glob.glob(os.path.join(folder, "**", "part-*"), recursive=True):
        with open(p, encoding="utf-8", newline="") as f:
            out += f.read().split("\n")[:-1]
    return sorted(out)


def test_missing_folder_raises(spark, scratch):
    import pytest

    with pytest.raises(FileNotFoundError):
        scan_text_dir(spark, os.path.join(scratch, "nope"))


def test_large_file_without_newlines_keeps_words_whole(spark, scratch):
    # Made-up corpus: one long line of words, no final newline.
    words = [f"w{i % 37}" for i in range(20000)]
    _write(scratch, "big.txt", " ".join(words))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = scan_text(spark, os.path.join(scratch, "big.txt"), sep=" ")
        assert df.rdd.getNumPartitions() > 1
        counts = {r.word: r["count"] for r in word_count(df).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    from collections import Counter

    assert counts == dict(Counter(words))


def test_wordlist_numbering_across_splits(spark, scratch):
    entries = [f"word{i}" for i in range(3000)]
    _write(scratch, "long.txt", "\n".join(entries) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        path = os.path.join(scratch, "long.txt")
        assert spark.read.text(path).rdd.getNumPartitions() > 1
        df = scan_wordlist(spark, path)
        got = sorted((r.line_no, r.line) for r in df.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == [(i + 1, w) for i, w in enumerate(entries)]
