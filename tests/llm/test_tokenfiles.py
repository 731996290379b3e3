"""Token files against the tokenizers library, and what a reader fetches from them."""

import glob
import os
import random
import tempfile
import zlib

import numpy as np
import pyarrow.parquet as pq
from tokenizers import Tokenizer

from textloom.llm import tokenfiles
from textloom.llm.packing import Tokenizer as Ranks


def test_files_hold_every_id_in_key_order(spark, make_docs, tokenizer_dir):
    rnd = random.Random(4)
    texts = [None, "", "same", "same", "it's <|endoftext|> \n\n  é", "long text " * 30_000] + [
        " ".join(rnd.choice(["red", "grün", "extraordinary", "42"]) for _ in range(rnd.randrange(300))) for _ in range(300)
    ]
    docs = make_docs(texts).repartition(7)
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/tokens"
    tokenfiles.write_token_files(docs, Ranks.load(spark, os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken")), path)
    known = Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    known.encode_special_tokens = True
    want, start = {}, 0
    for i, text in enumerate(texts):
        ids = [*known.encode(text or "", add_special_tokens=False).ids, 2]
        want[i] = (start, len(ids), ids)
        start += len(ids)
    rows = tokenfiles.read_token_files(spark, path)
    assert {r.doc_id: (r.start, r.n_tokens, r.ids) for r in rows.collect()} == want
    sums = {r.doc_id: r.ids_crc32 for r in tokenfiles.with_checksum(rows).collect()}
    assert sums == {i: zlib.crc32(np.array(ids, "<u4").tobytes()) for i, (_, _, ids) in want.items()}

    keys = []
    for name in sorted(glob.glob(path + "/*.parquet")):
        file = pq.ParquetFile(name)
        keys += file.read(["doc_id"]).column(0).to_pylist()
        group = file.metadata.row_group(0)
        columns = {group.column(i).path_in_schema: group.column(i) for i in range(group.num_columns)}
        assert "RLE_DICTIONARY" in columns["ids.list.element"].encodings
        assert "DELTA_BINARY_PACKED" in columns["doc_id"].encodings
        assert all(c.has_offset_index and c.has_column_index for c in columns.values())
    assert keys == sorted(want)


def test_no_documents(spark, make_docs, tokenizer_dir):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/tokens"
    tokenfiles.write_token_files(make_docs(["x"]).limit(0), Ranks.load(spark, os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken")), path)
    assert tokenfiles.with_checksum(tokenfiles.read_token_files(spark, path)).count() == 0
