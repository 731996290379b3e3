"""Merging partial indexes, all at once and by small additions."""

import random
from collections import defaultdict

from textloom.operators.index import merge_indexes
from textloom.sinks.segments import IndexSegments

INDEX = "word string, files array<string>"


def test_additions_merge_without_a_shuffle(spark, scratch):
    rnd = random.Random(6)
    stored, want = IndexSegments(spark, scratch + "/it's an index", buckets=3), defaultdict(set)
    assert stored.read().count() == 0
    for n in range(1, 11):
        rows = [(f"w{rnd.randrange(20)}", [rnd.choice(["b.txt", "a.txt", "é.txt", None]) for _ in range(rnd.randrange(3))]) for _ in range(9)]
        stored.add(spark.createDataFrame(rows, INDEX))
        for word, files in rows:
            want[word] |= {f for f in files if f}
        assert stored.segments() == ([(1, 8)] if n >= 8 else []) + [(i, i) for i in range(9 if n >= 8 else 1, n + 1)]
    merged = stored.read()
    assert {r.word: r.files for r in merged.collect()} == {w: sorted(f) for w, f in want.items() if f}
    assert "Exchange" not in merged._jdf.queryExecution().executedPlan().toString()


def test_missing_names_give_no_rows(spark):
    rows = spark.createDataFrame([("x", [None]), ("y", [None, "b", "a", "b"]), ("z", []), ("z", None)], INDEX)
    assert [tuple(r) for r in merge_indexes(rows, rows).collect()] == [("y", ["a", "b"])]
