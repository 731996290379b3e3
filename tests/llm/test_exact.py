"""Exact duplicates against a dictionary of normalized texts."""

import re

import numpy as np

from textloom.llm import exact, fuse


def test_groups_equal_a_dictionary(spark, make_docs):
    texts = ["a b", "a  b", "a\t\nb", None, "", " ", "a b ", "x\xa0y", "x y", "long " * 40_000, "long " * 40_000] + [f"t{i % 30}" for i in range(90)]
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(re.sub("[ \t-\r]+", " ", t or ""), []).append(i)
    found = {r.doc_id: (r.keep_id, r.group_size) for r in exact.exact_duplicates(make_docs(texts)).collect()}
    assert found == {i: (min(g), len(g)) for g in groups.values() for i in g}
    assert exact.exact_duplicates(make_docs(texts).limit(0)).count() == 0


def test_batch_meets_snapshot(spark, make_docs):
    old, new = make_docs(["a", "b", "b"]), make_docs(["b", "c", "c", "d"], first=10)
    snapshot = exact.Snapshot.of(exact.grouped(exact.digests(old)))
    merged = exact.merge_batch(exact.grouped(exact.digests(new)), snapshot, old.unionAll(new))
    assert sorted((r["first"], r.copies, r.seen, r.stored) for r in merged.collect()) == [(10, 1, 1, 2), (11, 2, None, None), (13, 1, None, None)]


def test_a_batch_that_is_large_for_its_snapshot_is_screened_in_parts(spark, make_docs, monkeypatch):
    monkeypatch.setattr(exact, "KEYS_PER_TASK", 50)
    texts = [f"t{i % 400}" for i in range(600)]
    docs = make_docs(["t7"], first=-(10**9)).unionAll(make_docs(texts))  # one far-off id makes up the whole snapshot
    found = {r.doc_id: (r.keep_id, r.group_size) for r in exact.exact_duplicates(docs).collect()}
    expected = {i: (i % 400, 2 if i % 400 < 200 else 1) for i in range(600)}
    assert found == expected | {i: (-(10**9), 3) for i in (7, 407, -(10**9))}


def test_filter_never_misses_and_rarely_errs():
    random = np.random.default_rng(3)
    for n in (0, 1, 2, 7, 300, 20_000):
        keys = random.integers(0, 1 << 63, n).astype(np.uint64)
        made = fuse.build(np.concatenate([keys, keys]))
        assert fuse.perhaps(made, keys).all()
        strangers = random.integers(0, 1 << 63, 20_000).astype(np.uint64)
        assert fuse.perhaps(made, strangers).mean() < 0.01
    assert len(made) < 1.3 * n
