"""The corpus pipeline on made-up tables: every stage's decisions show in its result."""

import random

import corpus_pipeline
import numpy as np
from test_toxicity import made_up


def test_stages_drop_hide_and_pack(spark, make_docs, scratch):
    texts, labels = made_up(300, 7)
    rnd = random.Random(1)
    clean = [t for t, y in zip(texts, labels) if not y]
    long = " ".join(rnd.choice(clean).split()[0] + str(i) for i in range(2000))
    key = "0123456789abcdef" * 3  # made up, as is the password below
    extra = [clean[0], clean[0] + " ", None, "", long, long + " end", f"some words password=notreallyone {key} and more words"]
    docs = make_docs(texts + extra)
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(list(enumerate(labels)), "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")

    kept, steps = spark.read.parquet(f"{scratch}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, kept, scratch).write.parquet(f"{scratch}/{name}")
        kept = spark.read.parquet(f"{scratch}/{name}")
        steps[name] = kept
        if name != "packing":
            assert kept.columns == docs.columns
    ids = {name: {r.doc_id for r in df.select("doc_id").collect()} for name, df in steps.items()}
    toxic = {i for i, y in enumerate(labels) if y}
    assert len(ids["toxicity"] & toxic) <= 0.1 * len(toxic) and len(ids["toxicity"] - toxic) >= 0.95 * (len(texts + extra) - len(toxic))
    copies, near = ids["exact de-duplication"], ids["near de-duplication"]
    assert 302 in copies and 303 not in copies and 300 not in copies
    assert 304 in near and 305 not in near
    hidden = {r.doc_id: r for r in steps["secrets"].where("doc_id = 306").collect()}[306]
    assert hidden.text == "some words [secret] [secret] and more words" and hidden.n_chars == len(hidden.text)
    assert ids["packing"] == ids["secrets"] == near
    tokens = sum(len(np.frombuffer(r.tokens, "<u4")) for r in steps["packing"].collect())
    assert tokens == steps["packing"].select("doc_id", "doc_tokens").distinct().groupBy().sum("doc_tokens").first()[0]
