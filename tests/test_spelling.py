"""Words one letter apart, against all pairs."""

import os
import random

from textloom.operators.spelling import one_letter_apart
from textloom.plans import folders, search


def one_change(a, b):
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    i = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def test_pairs_match_all_pairs(spark):
    rnd = random.Random(7)
    words = {"".join(rnd.choice("abé𝒳") for _ in range(rnd.randrange(1, 5))) for _ in range(150)}
    for n in (30, 31, 32, 33, 34, 200):
        base = "".join(rnd.choice("abcdé") for _ in range(n))
        for _ in range(8):
            i = rnd.randrange(n)
            words |= {base, base[:i] + base[i + 1 :], base[:i] + "x" + base[i:], base[:i] + "y" + base[i + 1 :]}
    words = sorted(words)
    left, right = words[::2], words[1::2]
    found = one_letter_apart(spark.createDataFrame([(w,) for w in left], "word string"), spark.createDataFrame([(w,) for w in right], "word string"))
    want = {(a, b) for a in left for b in right if one_change(a, b)}
    assert sorted(map(tuple, found.collect())) == sorted(want) and len(want) > 100


def test_suggestions_for_unlisted_words(spark, data_root):
    data = os.path.join(data_root, "odd")
    counts = {}
    for r in folders.unlisted_words(spark, data).collect():
        counts[r.word] = counts.get(r.word, 0) + r["count"]
    listed = [r.word for r in folders.listed_words(spark, data).collect()]
    by_length = {}
    for w in listed:
        by_length.setdefault(len(w), []).append(w)
    some = sorted(counts)[::40]  # all pairs take too long in plain Python
    want = {(w, s, counts[w]) for w in some for n in (-1, 0, 1) for s in by_length.get(len(w) + n, []) if one_change(w, s)}
    got = [tuple(r) for r in search.spelling_suggestions(spark, data).collect()]
    assert len(got) == len(set(got)) and {r for r in got if r[0] in set(some)} == want
