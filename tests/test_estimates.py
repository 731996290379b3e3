"""Queries without check SQL, checked against brute force in Python."""

import os
from collections import Counter

import pandas as pd
import pytest

from brute_force import tokens
from textloom.plans import folders


def current_read_files(data):
    tf = pd.read_parquet(os.path.join(data, "text_files.parquet")).drop_duplicates("file_id")
    tf = tf.sort_values(["modified_at", "file_id"]).groupby(["folder", "rel_path"]).tail(1)
    ok = ~tf.rel_path.str.contains("/") & tf.file_name.str.endswith(".txt") & tf.readable.astype(bool)
    return tf[ok]


def shard_rows(data):
    sl = pd.read_parquet(os.path.join(data, "shard_lines.parquet"))
    names = {f"english_part_{i}.txt": i for i in range(4)}
    sl = sl[sl.file_name.isin(names)]
    return sl.assign(shard_id=sl.file_name.map(names))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lowercase_word_count(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    want = Counter(t.lower() for text in current_read_files(data).content for t in tokens(text))
    got = {r.word: r["count"] for r in folders.lowercase_word_count(spark, data).collect()}
    assert got == dict(want)
