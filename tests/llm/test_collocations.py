"""Phrases against plain counting in Python."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from textloom.llm import collocations as module
from textloom.llm.collocations import SHARED, TABLE_BITS, Phrases, add_frequent, chunks_of, collocations, frequent_phrases, parse

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def pieces(text):
    return [w for p in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)) if (w := re.findall(r"[^\x20\x09]+", p))]


def plain(docs, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in docs:
        for w in pieces(text):
            totals[lang or "und"] += len(w)
            for n in range(1, 5):
                counts[lang or "und"].update(tuple(w[i : i + n]) for i in range(len(w) - n + 1))
    rows = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        longer = Counter()
        for p, a in candidates.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    longer[p[i : i + n]] = max(longer[p[i : i + n]], a)
        kept = []
        for p, a in candidates.items():
            if 100 * longer[p] < 80 * a:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                kept.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(kept)[:top], 1):
            rows.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(rows)


@pytest.fixture()
def texts():
    rnd = random.Random(5)
    words = ["The", "cat", "sat", "NEW", "york", "É", "état", "\x00x", " ", "mat"] + [f"w{i}" for i in range(60)]

    def passage(n):
        return "".join(rnd.choice(words[: rnd.choice([4, 10, 70])]) + rnd.choice([" ", " ", " ", "  ", "\t", " ", ", ", "\n", " . "]) for _ in range(n))

    copied = passage(400) + " ".join(rnd.choice(words[:8]) for _ in range(3000))
    made = [(passage(rnd.randrange(200)), rnd.choice(["en", "en", "fr", None, "und"])) for _ in range(150)]
    return made + [(copied + f" end {i}", "en") for i in range(40)] + [(None, "en"), ("", None), (" ,.\n", "xx"), ("one", "xx")]


@pytest.mark.parametrize("top", [7, 2000])
def test_phrases_match_plain_counting(spark, texts, top):
    docs = spark.createDataFrame([(i, t, l, "x", 1) for i, (t, l) in enumerate(texts)], "doc_id long, text string, lang string, chunk string, n int")
    got = sorted(map(tuple, collocations(docs.repartition(5), least=30, top=top).collect()))
    assert got == plain(texts, 30, top) and len(got) > 10
    assert collocations(docs.limit(0)).count() == 0


def test_chunks_cover_every_word_once_and_repeat_in_copies(spark, texts):
    lowered = [(t or "").translate(LOWER) for t, _ in texts]
    number, chunk, own = chunks_of(pa.array(lowered))
    found = defaultdict(list)
    for i, c, n in zip(number.tolist(), chunk.to_pylist(), own.tolist()):
        found[i] += c.split(" ")[:n]
        assert len(c.split(" ")) in (n, n + SHARED)
    assert all(found[i] == sum(pieces(t), []) for i, t in enumerate(lowered))
    copies = [set(np.array(chunk.to_pylist(), object)[number == i]) for i in (150, 151)]
    assert len(copies[0]) > 100 and len(copies[0] ^ copies[1]) == 2
    assert parse(spark.createDataFrame(texts, "text string, lang string")).agg({"times": "max"}).first()[0] >= 40


def test_only_frequent_phrases_reach_the_exact_count(spark):
    alike = ["beginning-a-endings", "beginning-b-endings"]  # share a place in the table, yet must count apart
    texts = [(f"{alike[i % 3 == 0]} red fox rare{i} once{i}", "en") for i in range(90)]
    docs = spark.createDataFrame(texts, "text string, lang string")
    table = np.zeros(1 << TABLE_BITS - 3, np.uint8)
    for words, places in (1, 3), (2, 5):
        add_frequent(parse(docs), words, 30, table)
        assert np.unpackbits(table).sum() == places
    assert sorted(map(tuple, collocations(docs, least=30).collect())) == plain(texts, 30, 2000)


def test_rare_phrases_of_frequent_pairs_are_left_out(spark, monkeypatch):
    texts = [(f"new york a{i}. b{i} york city. c{i} d{i}", "en") for i in range(40)] + [("new york city", "en")] * 3
    tables = []

    def spied(dictionary, words, least, table):
        add_frequent(dictionary, words, least, table)
        tables.append(table)

    monkeypatch.setattr(module, "add_frequent", spied)
    dictionary = parse(spark.createDataFrame(texts, "text string, lang string"))
    frequent = {r.phrase: r.n for r in frequent_phrases(dictionary, 30).collect()}
    assert frequent == {"new": 43, "york": 83, "city": 43, "new york": 43, "york city": 43}
    found = Phrases(dictionary.toArrow().combine_chunks().to_batches()[0], tables[-1], len(tables))
    assert len(found.of(2)) and not len(found.of(3))
