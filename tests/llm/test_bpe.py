"""Token ids against the tiktoken library, and back to bytes."""

import base64
import os
import random

import pytest
import tiktoken

from textloom.llm import bpe
from textloom.llm.packing import SPLIT_PATTERN

ODD = ["", " ", "'", "''s", "it's we'll I'd 'tis 's", "a" * 3000, "'" * 200, " " * 500 + "x", "ab " * 300, "x\n\n 'll", "日本 語é1²٣"]


@pytest.fixture(scope="module")
def path(tokenizer_dir):
    return os.path.join(tokenizer_dir, "byte_bpe_multi_50k.tiktoken")


def test_ids_equal_tiktoken_and_decode(path):
    with open(path, "rb") as file:
        ranks = bpe.read_ranks(file.read())
    known = tiktoken.Encoding("known", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rnd = random.Random(5)
    letters = "ab's'tredlvm  \n\t\x0b\xa0　é1²٣.,!-_'\"日本\U0001f600́\x1c\x85"
    texts = ODD + ["".join(rnd.choice(letters) for _ in range(rnd.randrange(40))) for _ in range(3000)]
    coder = bpe.BytePairCoder(ranks)
    made = coder.encode(texts)
    for i, text in enumerate(texts):
        assert made.of(i).tolist() == known.encode_ordinary(text), text
        assert coder.decode_bytes(made.of(i)) == text.encode()


def test_rank_file_is_base64():
    assert bpe.read_ranks(base64.b64encode(b"ab") + b" 3\n") == {b"ab": 3}


def test_documents_round_trip_with_offsets(spark, make_docs, path):
    words = bpe.Vocabulary.load(spark, path)
    texts = [*ODD, None, "same", "same"]
    rows = bpe.encode_documents(make_docs(texts), words, decoded=True).collect()
    for row in rows:
        data = (texts[row.doc_id] or "").encode()
        assert row.bytes == data and len(row.ids) == len(row.offsets)
        token = dict(enumerate(words.coder().tokens))
        assert all(data[at:].startswith(token[i]) for i, at in zip(row.ids, row.offsets))
    assert len(rows) == len(texts)
    again = bpe.decode_documents(spark.createDataFrame(rows), words, out="back").collect()
    assert all(r.back == r.bytes for r in again)
    assert bpe.encode_documents(make_docs(texts).limit(0), words).count() == 0
