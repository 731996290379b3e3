"""Fingerprints and groups against plain loops over all pairs."""

import random

import numpy as np
import xxhash

from textloom.llm import simhash
from textloom.llm.components import components


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    words = [w for w in words.translate({i: " " for i in range(9, 14)}).split(" ") if w]
    runs = [words[i : i + 3] for i in range(len(words) - 2)] or ([words] if words else [])
    hashes = [xxhash.xxh64(" ".join(r), seed=42).intdigest() for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, radius):
    root = list(range(len(prints)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= radius:
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return [find(i) for i in range(len(prints))]


def test_groups_equal_all_pairs(spark, make_docs):
    rnd = random.Random(4)
    long = [rnd.choice(["red", "Blue", "grün", "x\xa0y", "fox"]) + str(rnd.randrange(60)) for _ in range(900)]
    near = [" ".join(long[:i] + ["changed"] + long[i:]) for i in range(0, 900, 30)]
    texts = [None, "", " \n", "One", "one", "one two", "a b c", "A  B\tC", *near, " ".join(long), " ".join(long), *(f"{i} {i * 7} some other text" for i in range(40))]
    want = [plain_fingerprint(t or "") for t in texts]
    rows = {r.doc_id: r for r in simhash.near_duplicates(make_docs(texts)).collect()}
    assert [rows[i].fingerprint % (1 << 64) for i in range(len(texts))] == want
    assert [rows[i].component_id for i in range(len(texts))] == plain_groups(want, 2)
    assert simhash.near_duplicates(make_docs(texts).limit(0)).count() == 0


def test_crowded_bands_are_dealt_over_blocks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK_ROWS", 16)
    rnd = random.Random(1)
    prints = sorted({rnd.getrandbits(48) << 16 if i % 3 == 0 else (1 << rnd.randrange(64)) | (1 << rnd.randrange(64)) for i in range(300)})
    signed = np.array(prints, dtype=np.uint64).view(np.int64).tolist()
    df = spark.createDataFrame(list(zip(signed, range(len(prints)))), "fingerprint long, node long")
    root = dict(components(simhash.near_links(df, 2)).collect())
    assert [root.get(i, i) for i in range(len(prints))] == plain_groups(prints, 2)


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (7, 7), (None, 3)]
    found = dict(components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {**{i: 0 for i in range(1, 61)}, 101: 100}
