"""Packed pieces put together again, against the tokenizers library."""

import os
import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from textloom.llm import packing


def test_every_token_lies_in_one_full_sequence(spark, make_docs, tokenizer_dir):
    rnd = random.Random(2)
    texts = [None, "", "same text", "same text", "it's <|endoftext|> 'quoted'\n\n  end "] + [
        " ".join(rnd.choice(["red", "grün", "extraordinary", "42"]) for _ in range(rnd.randrange(600))) for _ in range(60)
    ]
    texts.append("very long " * 5000)
    tokenizer = packing.Tokenizer.load(spark, os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"))
    rows = packing.pack_documents(make_docs(texts), tokenizer, window=256).collect()
    known = Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    known.encode_special_tokens = True
    docs, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r.tokens, "<u4").tolist()
        docs[r.doc_id].append((r.start, ids, r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, len(ids)))
    for i, text in enumerate(texts):
        want, got = [*known.encode(text or "", add_special_tokens=False).ids, 1], []
        for start, ids, n in sorted(docs[i]):
            assert start == len(got) and ids and n == len(want)
            got += ids
        assert got == want
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at == 256 or at & (at - 1) == 0
    assert packing.pack_documents(make_docs(texts).limit(0), tokenizer).count() == 0


def test_long_runs_of_white_space(spark, tokenizer_dir):
    tokenizer = packing.Tokenizer.load(spark, os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"))
    known = Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    n = packing.LONG_RUN
    for text in ("a" + " " * n + "b", " " * n, "a \n" + "\n" * n + "\nb", "x" + "\t " * n + "é" + "\u3000" * n + " y", " " * (n - 1) + "1"):
        assert tokenizer.encode(text).tolist() == known.encode(text, add_special_tokens=False).ids
    assert len(tokenizer.encode("a" + " " * 5_000_000 + "b")) == 5_000_001


def test_least_squares_meets_its_conditions():
    random = np.random.default_rng(0)
    for _ in range(30):
        a, b = random.random((8, 20)), random.random(8) * 10
        x = packing.nonnegative_least_squares(a, b)
        gradient = a.T @ (a @ x - b)
        assert (x >= 0).all() and (gradient > -1e-6).all() and np.abs(gradient[x > 1e-9]).max(initial=0) < 1e-6


def test_plan_leaves_few_pieces_over():
    lengths = np.random.default_rng(1).integers(1, 2048, 5000)
    number, planned = packing.plan(lengths, 2048)
    assert (number < 0).mean() < 0.05
    assert np.bincount(number[number >= 0], weights=lengths[number >= 0], minlength=planned).max() <= 2048
