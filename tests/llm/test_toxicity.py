"""Held-out accuracy of toxicity scores on made-up texts."""

import random

from pyspark.sql import functions as F

from textloom.llm import toxicity

BAD = ["blarghead", "snotface", "dumbclot"]  # insults made up for the test


def made_up(n, seed):
    rnd = random.Random(seed)
    parts = ["lo", "ri", "ten", "mas", "qua", "vel", "sun", "dor"]
    texts, labels = [], []
    for i in range(n):
        words = ["".join(rnd.choice(parts) for _ in range(rnd.randrange(1, 4))) for _ in range(rnd.randrange(20, 300))]
        if toxic := i % 5 == 0:
            for _ in range(1 + len(words) // 60):
                words[rnd.randrange(len(words))] = rnd.choice(BAD)
        texts.append(" ".join(words))
        labels.append(int(toxic))
    return texts, labels


def test_scores_on_held_out_texts_and_misspellings():
    model = toxicity.train(*made_up(600, 1))
    texts, labels = made_up(300, 2)
    right = [(s >= toxicity.REJECT_AT) == bool(y) for s, y in zip(model.scores(texts), labels)]
    assert sum(right) / len(right) > 0.95
    wrong, plain = model.scores(["lori blargheadd tenmas vel", "lori quavel tenmas vel"])
    assert wrong > plain


def test_documents_with_nulls_and_few_labels(spark, make_docs):
    texts, labels = made_up(200, 3)
    docs = make_docs([*texts, None, "", "word " * 50_000])
    known = spark.createDataFrame([(i, y) for i, y in enumerate(labels)] + [(5000, 1), (200, None)], "doc_id long, toxic int")
    model = toxicity.train_on(docs, known, F.col("doc_id") < 150)
    scores = {r.doc_id: r.score for r in toxicity.score_documents(docs, model).collect()}
    assert len(scores) == 203 and all(0 <= s <= 1 for s in scores.values()) and scores[200] < 0.5
    kept = toxicity.without_toxic(docs, model)
    assert {r.doc_id for r in kept.collect()} == {i for i, s in scores.items() if s < toxicity.REJECT_AT}
    untrained = toxicity.train_on(docs, known.limit(0), F.lit(True))
    assert toxicity.score_documents(docs, untrained).where("score < 0.7").count() == 203
