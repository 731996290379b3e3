"""Toxicity scores from subword bags.

A word is a bag of its character n-grams, each with a trained vector.  The
vectors of a bag are averaged, and a linear softmax over the two classes turns
the average into a score.  Vectors and softmax weights are trained together.  A
misspelt word that was never seen shares most n-grams with the word it
distorts, so it scores nearly the same.

One insult in a long document would vanish in the average over all its words, so
a document scores as its worst word, wherever that stands.  Training starts from
the average over whole documents, then learns from the worst word of each.
"""

from __future__ import annotations

from array import array
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textloom.llm.arrow import map_texts

VECTOR = 8
KNOWN_FROM = 25  # n-grams that fewer training documents hold have no vector
COUNT_SLOTS = 1 << 22
GRAMS = (3, 4, 5)
WHOLE_TURNS, WORD_TURNS = 12, 40
RATE = 0.3
TRAINING_DOCS = 5000  # labelled documents that a model is trained on, at most
CACHED_WORDS = 500_000
EDGES = ".,;:!?\"'()[]{}<>*%&$#|-_"  # stripped from both ends of a word
REJECT_AT = 0.7


def words_of(text: str) -> list[str]:
    """The distinct words of a text by first occurrence, so that repeating a
    harmless word adds nothing; an empty word if there are none."""
    return list(dict.fromkeys(w.strip(EDGES) for w in text.lower().split())) or [""]


def grams_of(word: str) -> list[str]:
    """The word itself and its character n-grams, with marks at both ends."""
    marked = f"<{word}>"
    return list(dict.fromkeys([marked, *(marked[i : i + n] for n in GRAMS for i in range(len(marked) - n + 1))]))


class _WordScores(dict):
    def __init__(self, gram_scores: dict[str, float]):
        super().__init__()
        self.gram_scores = gram_scores

    def __missing__(self, word: str) -> float:
        if len(self) >= CACHED_WORDS:
            self.clear()
        grams = grams_of(word)
        self[word] = score = sum(self.gram_scores.get(g, 0.0) for g in grams) / len(grams)
        return score


@dataclass
class Model:
    """``gram_scores`` holds each n-gram vector times the softmax weights, so a
    word's part in the score is one number.  ``slope`` and ``limit`` map the
    raw score to 0..1 so that ``limit`` becomes :data:`REJECT_AT`."""

    gram_scores: dict[str, float]
    slope: float = 1.0
    limit: float = 0.0
    _words: _WordScores | None = field(default=None, repr=False)

    def __getstate__(self) -> dict:
        return {**self.__dict__, "_words": None}

    def raw(self, texts: Sequence[str]) -> np.ndarray:
        if self._words is None:
            self._words = _WordScores(self.gram_scores)
        return np.array([max(map(self._words.__getitem__, words_of(text))) for text in texts], dtype=np.float64)

    def scores(self, texts: Sequence[str]) -> np.ndarray:
        """Scores from 0 to 1; a text without words scores 0."""
        shift = np.log(REJECT_AT / (1 - REJECT_AT))
        scores = 1 / (1 + np.exp(-np.clip(self.slope * (self.raw(texts) - self.limit) + shift, -50, 50)))
        return np.where([not t or t.isspace() for t in texts], 0.0, scores)


class _Adam:
    """Adam steps for one array."""

    def __init__(self, value: np.ndarray):
        self.value, self.mean, self.square, self.turn = value, np.zeros_like(value), np.zeros_like(value), 0

    def step(self, gradient: np.ndarray, rate: float) -> None:
        self.turn += 1
        self.mean += 0.1 * (gradient - self.mean)
        self.square += 0.01 * (gradient**2 - self.square)
        self.value -= rate * (self.mean / (1 - 0.9**self.turn)) / (np.sqrt(self.square / (1 - 0.99**self.turn)) + 1e-8)


def train(texts: Sequence[str], toxic: Sequence[int], seed: int = 0, known_from: int = KNOWN_FROM) -> Model:
    """Train on labelled texts; every fifth one only sets the threshold.

    Without texts of both classes nothing can be learned, and every text
    scores the share of toxic ones.  A word without known n-grams has a raw score
    of zero.  If a model of few texts rejects even that, toxic words are among the
    unknown ones, and it is trained again with rarer n-grams.
    """
    held = np.arange(len(texts)) % 5 == 4
    labels = np.asarray(toxic, dtype=np.float64)
    if len(set(labels[~held])) < 2:
        share = float(np.clip(labels.mean() if len(labels) else 0.0, 0.01, 0.99))
        return Model({}, 1.0, float(np.log(REJECT_AT / (1 - REJECT_AT)) - np.log(share / (1 - share))))

    number: dict[str, int] = {}
    docs = [array("i", [number.setdefault(w, len(number)) for w in words_of(t)]) for t, h in zip(texts, held) if not h]
    word = np.concatenate(docs)
    bags = _Bags(list(number), np.bincount(word), known_from)
    n_words = np.array([len(d) for d in docs])
    doc_start = np.cumsum(n_words) - n_words
    owner_doc = np.repeat(np.arange(len(docs)), n_words)
    y = labels[~held]

    random = np.random.default_rng(seed)
    vectors = _Adam(random.normal(0, 0.1, (len(bags.grams), VECTOR)).astype(np.float32))
    weights = _Adam(random.normal(0, 1, (VECTOR, 2)).astype(np.float32))
    bias = _Adam(np.log([1 - y.mean(), y.mean()]).astype(np.float32))
    for turn in range(WHOLE_TURNS + WORD_TURNS):
        if turn < WHOLE_TURNS:
            begin, length = doc_start, n_words
        else:
            toward = bags.means(vectors.value @ (weights.value[:, 1] - weights.value[:, 0]))
            begin, length = np.lexsort((toward[word], owner_doc))[doc_start + n_words - 1], np.ones_like(n_words)
        turns_start = np.cumsum(length) - length
        used, place = np.unique(word[np.repeat(begin - turns_start, length) + np.arange(length.sum())], return_inverse=True)
        gram, n_known, n_grams = bags.of(used)
        owner = np.repeat(np.arange(len(used), dtype=np.int32), n_known)
        word_vectors = np.stack([np.bincount(owner, v[gram], len(used)) for v in vectors.value.T], axis=1) / n_grams[:, None]
        mean = np.add.reduceat(word_vectors[place], turns_start, axis=0) / length[:, None]
        logits = mean @ weights.value + bias.value
        chance = np.exp(logits - logits.max(axis=1, keepdims=True))
        chance /= chance.sum(axis=1, keepdims=True)
        error = (chance - np.stack([1 - y, y], axis=1)) / len(y)
        # A class pulls on a word by its share in the text, and on the word's n-grams alike.
        pull = [np.bincount(place, np.repeat(e / length, length), len(used)) / n_grams for e in error.T]
        by_gram = np.stack([np.bincount(gram, p[owner], len(bags.grams)) for p in pull], axis=1)
        steps = (by_gram @ weights.value.T, mean.T @ error, error.sum(axis=0))
        for part, gradient in zip((vectors, weights, bias), steps):
            part.step(gradient.astype(np.float32), RATE if part is vectors else 0.3 * RATE)

    scores = vectors.value @ (weights.value[:, 1] - weights.value[:, 0])
    model = Model(dict(zip(bags.grams, scores.tolist())))
    check = held if len(set(labels[held])) == 2 else ~held
    _calibrate(model, model.raw([t for t, c in zip(texts, check) if c]), labels[check])
    if model.limit <= 0 and known_from > 1 and known_from * TRAINING_DOCS > KNOWN_FROM * len(texts):
        return train(texts, toxic, seed, known_from // 2)
    return model


class _Bags:
    """The known n-grams of every training word, laid end to end."""

    def __init__(self, words: list[str], n_docs: np.ndarray, known_from: int):
        # Most n-grams are rare.  A first count by hash finds those that may be
        # frequent enough, so only few are ever held as strings.
        slots = array("i", bytes(4 * COUNT_SLOTS))
        for w, n in zip(words, n_docs.tolist()):
            for g in grams_of(w):
                slots[crc32(g.encode()) % COUNT_SLOTS] += n
        held_by: Counter[str] = Counter()
        for w, n in zip(words, n_docs.tolist()):
            for g in grams_of(w):
                if slots[crc32(g.encode()) % COUNT_SLOTS] >= known_from:
                    held_by[g] += n
        self.grams = [g for g, n in held_by.items() if n >= known_from] or [""]
        number = {g: i for i, g in enumerate(self.grams)}
        gram, n_known, n_grams = array("i"), array("i"), array("i")
        for w in words:
            found = grams_of(w)
            known = [number[g] for g in found if g in number]
            gram.extend(known)
            n_known.append(len(known))
            n_grams.append(len(found))
        self.gram, self.n_known, self.n_grams = (np.array(a, dtype=np.int32) for a in (gram, n_known, n_grams))
        self.start = np.cumsum(self.n_known, dtype=np.int64) - self.n_known
        self.owner = np.repeat(np.arange(len(words), dtype=np.int32), self.n_known)

    def means(self, gram_scores: np.ndarray) -> np.ndarray:
        """Each word's mean score."""
        return np.bincount(self.owner, gram_scores[self.gram], len(self.n_grams)) / self.n_grams

    def of(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """N-grams of the given words, how many are known, and how many there are."""
        n = self.n_known[words]
        at = np.repeat((self.start[words] - (np.cumsum(n) - n)).astype(np.int32), n)
        at += np.arange(len(at), dtype=np.int32)
        return self.gram[at], n, self.n_grams[words]


def _calibrate(model: Model, raw: np.ndarray, y: np.ndarray) -> None:
    """Set the limit to the middle of the gap with the best F1, and the slope so
    that the typical distance to it means certainty."""
    order = np.argsort(-raw, kind="stable")
    ranked, hits = raw[order], np.cumsum(y[order])
    f1 = 2 * hits / (np.arange(1, len(y) + 1) + y.sum())
    best = int(np.argmax(f1))
    model.limit = float(ranked[best] + ranked[min(best + 1, len(y) - 1)]) / 2
    model.slope = float(4 / max(1e-6, np.median(np.abs(raw - model.limit))))


def train_on(docs: DataFrame, labels: DataFrame, allowed: Column, limit: int = TRAINING_DOCS) -> Model:
    """Train on at most ``limit`` documents (doc_id, text) with a label (doc_id, toxic).

    ``allowed`` is a condition on ``doc_id``.  The sample is drawn by a hash of
    the id over all labels; only its texts come to one place.
    """
    chosen = labels.where(allowed & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(limit)
    # At most ``limit`` ids and labels: safe to send to every task.
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id").collect()
    rows.sort(key=lambda r: (crc32(str(r.doc_id).encode()), r.doc_id))
    return train([r.text for r in rows], [r.toxic for r in rows])


def score_documents(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, score) of every whole text, 0 to 1; from :data:`REJECT_AT` on a text
    counts as toxic.  Null and empty texts score 0."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(docs, lambda texts: [shared.value.scores(texts)], "score double", key, text)


def without_toxic(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores below :data:`REJECT_AT`."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.scores(texts.tolist()))

    return docs.where(score(F.coalesce(F.col(text), F.lit(""))) < REJECT_AT)
