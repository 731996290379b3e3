"""Credentials in texts: three sure patterns, and a small network for the rest.

The patterns find assignments to names such as ``password``, access key ids
and long hexadecimal runs; what they find always counts.  Every other long run
of key-like characters is a candidate, long plain words too.  A character
convolutional network reads each candidate's start and end with the text around
it.  It is trained on labelled findings: by default those of the patterns
against all other candidates.  Keys appear again with characters drawn anew from
several alphabets, in blank context or in that of other candidates, so that the
network also learns what a key looks like.
Its threshold is the highest that still finds a set share of held-back findings.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from string import ascii_letters, ascii_lowercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from textloom.llm.arrow import chunks, map_texts

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ASSIGN_NAMES = ("passw", "secret", "token", "api")  # a text without these has no assignment
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
RUN = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
KINDS = ("assign", "access", "hex", "learned")

# Characters that the network sees before a candidate, from its start, up to its end, and after it.
BEFORE, HEAD, TAIL, AFTER = 24, 24, 16, 16
ALPHABETS = (ascii_letters + digits, ascii_letters, ascii_lowercase)  # of keys drawn for training
VECTOR, WIDTH, FILTERS = 8, 5, 24
TURNS, RATE = 40, 0.02
TRAINING_FINDINGS = 1500  # of each class, at most
RECALL = 0.98  # share of known findings that the threshold must keep

Span = tuple[int, int, int]  # start, end, index of the kind


def pattern_spans(text: str) -> tuple[list[Span], list[tuple[int, int]]]:
    """What the patterns find, by start and kind, and the candidates beside it."""
    spans = []
    lower = text.lower()
    if any(name in lower for name in ASSIGN_NAMES):
        spans += [(*m.span(), 0) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    runs = [m.span() for m in RUN.finditer(text)]
    for start, end in runs:  # the other two patterns only match inside such runs
        spans += [(*m.span(), 1) for m in ACCESS.finditer(text, start, end) if len(m[0]) >= 16]
        spans += [(*m.span(), 2) for m in HEX.finditer(text, start, end) if len(m[0]) >= 32]
    spans.sort(key=lambda s: (s[0], s[2]))
    free, furthest, i = [], 0, 0  # both lists are in order, so one walk finds the runs that no span touches
    for start, end in runs:
        while i < len(spans) and spans[i][0] < end:
            furthest = max(furthest, spans[i][1])
            i += 1
        if furthest <= start:
            free.append((start, end))
    return spans, free


def window(text: str, start: int, end: int) -> str:
    """A candidate as the network sees it; of a long one the middle is left out."""
    before, head = text[max(0, start - BEFORE) : start], text[start : min(end, start + HEAD)]
    tail, after = text[max(start + HEAD, end - TAIL) : end], text[end : end + AFTER]
    return before.rjust(BEFORE, "\0") + head.ljust(HEAD, "\0") + tail.rjust(TAIL, "\0") + after.ljust(AFTER, "\0")


def _codes(windows: Sequence[str]) -> np.ndarray:
    """Characters as 0..127, all beyond ASCII as 127."""
    codes = np.frombuffer("".join(windows).encode("utf-32-le"), dtype=np.uint32)
    return np.minimum(codes, 127).astype(np.int64).reshape(len(windows), BEFORE + HEAD + TAIL + AFTER)


@dataclass
class Network:
    """Character vectors, one convolution with the maximum over all places, and
    a logistic output.  ``slope`` and ``shift`` calibrate the output."""

    vectors: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    slope: float = 1.0
    shift: float = 0.0
    threshold: float = 0.5

    def _forward(self, codes: np.ndarray) -> tuple[np.ndarray, ...]:
        places = np.lib.stride_tricks.sliding_window_view(codes, WIDTH, axis=1)
        seen = self.vectors[places].reshape(*places.shape[:2], WIDTH * VECTOR)
        found = seen @ self.filters + self.filter_bias
        best = found.argmax(axis=1)
        peak = np.maximum(np.take_along_axis(found, best[:, None], axis=1)[:, 0], 0)
        return places, seen, best, peak, peak @ self.weights + self.bias

    def scores(self, windows: Sequence[str]) -> np.ndarray:
        """Calibrated chance of each window's candidate to be a credential."""
        raw = [self._forward(_codes(windows[i : i + 512]))[-1] for i in range(0, len(windows), 512)]
        return 1 / (1 + np.exp(-np.clip(self.slope * np.concatenate([*raw, np.empty(0)]) + self.shift, -50, 50)))


def train(windows: Sequence[str], labels: Sequence[int], seed: int = 0) -> Network | None:
    """Train on labelled windows; every fourth one calibrates and sets the threshold.

    None if a class is missing: then only the patterns can find anything.
    """
    y = np.asarray(labels, dtype=np.float64)
    held = np.arange(len(y)) % 4 == 3
    if len(set(y[~held])) < 2:
        return None
    random = np.random.default_rng(seed)
    scale = (WIDTH * VECTOR) ** -0.5
    net = Network(
        vectors=random.normal(0, 1, (128, VECTOR)),
        filters=random.normal(0, scale, (WIDTH * VECTOR, FILTERS)),
        filter_bias=np.zeros(FILTERS),
        weights=random.normal(0, 0.2, FILTERS),
        bias=np.zeros(1),
    )
    codes = _codes(windows)
    fit = np.flatnonzero(~held)
    parts = ("vectors", "filters", "filter_bias", "weights", "bias")
    squares = {p: np.zeros_like(getattr(net, p)) for p in parts}
    balance = np.where(y == 1, 0.5 / max(1, y[fit].sum()), 0.5 / max(1, (1 - y[fit]).sum())) * len(fit)
    for _ in range(TURNS):
        for rows in np.array_split(random.permutation(fit), max(1, len(fit) // 64)):
            places, seen, best, peak, raw = net._forward(codes[rows])
            error = (1 / (1 + np.exp(-np.clip(raw, -50, 50))) - y[rows]) * balance[rows] / len(rows)
            to_peak = error[:, None] * net.weights * (peak > 0)
            at = np.arange(len(rows))[:, None]
            inputs = seen[at, best]  # rows x filters x inputs
            to_input = (to_peak[:, :, None] * net.filters.T).reshape(-1, VECTOR)
            by_char = np.stack([np.bincount(places[at, best].ravel(), v, 128) for v in to_input.T], axis=1)
            gradients = (by_char, np.einsum("rf,rfi->if", to_peak, inputs), to_peak.sum(axis=0), peak.T @ error, error.sum(keepdims=True))
            for part, gradient in zip(parts, gradients):
                squares[part] += 0.05 * (gradient**2 - squares[part])
                getattr(net, part)[...] -= RATE * gradient / (np.sqrt(squares[part]) + 1e-6)
    check = np.flatnonzero(held) if len(set(y[held])) == 2 else fit
    raw = net._forward(codes[check])[-1]
    _calibrate(net, raw, y[check])
    known = np.sort(net.scores([windows[i] for i in check[y[check] == 1]]))
    net.threshold = float(known[int((1 - RECALL) * len(known))])
    return net


def _calibrate(net: Network, raw: np.ndarray, y: np.ndarray) -> None:
    """Fit slope and shift by logistic regression on softened labels."""
    target = np.where(y == 1, (y.sum() + 1) / (y.sum() + 2), 1 / ((1 - y).sum() + 2))
    spread = max(1e-6, float(raw.std()))
    x, a, b = (raw - raw.mean()) / spread, 1.0, 0.0
    for _ in range(300):
        error = 1 / (1 + np.exp(-np.clip(a * x + b, -50, 50))) - target
        a, b = a - (error * x).mean(), b - error.mean()
    net.slope, net.shift = a / spread, b - a * float(raw.mean()) / spread


def _alone(seen: str) -> str:
    """A window with blank context."""
    return "\0" * BEFORE + seen[BEFORE:-AFTER] + "\0" * AFTER


def _redrawn(seen: str, signs: str, around: str, random: np.random.Generator) -> str:
    """A key's window with random ``signs`` as its characters and the context of
    the window ``around``; every other one is cut to a short key."""
    key = "".join(c if c == "\0" else random.choice(list(signs)) for c in seen[BEFORE:-AFTER])
    end = random.integers(16, HEAD + 1) if random.random() < 0.5 else len(key)
    return around[:BEFORE] + key[:end].ljust(len(key), "\0") + around[-AFTER:]


def labelled_findings(docs: DataFrame, limit: int = TRAINING_FINDINGS, key: str = "doc_id", text: str = "text") -> tuple[list[str], list[int]]:
    """Windows and labels to train on: the patterns' findings and other
    candidates, at most ``limit`` of each, drawn by hash over all documents.

    A window that many documents share counts once.
    """

    def work(texts: list[str]) -> list[pa.Array]:
        known, other = [], []
        for t in texts:
            spans, free = pattern_spans(t)
            # An assignment's value starts after its name; the other kinds start with the key.
            values = {m.span(2) for m in ASSIGN.finditer(t) if len(m[2]) >= 8} if any(k == 0 for *_, k in spans) else set()
            known.append([window(t, a, b) for a, b in sorted(values | {(a, b) for a, b, k in spans if k})])
            other.append([window(t, a, b) for a, b in free])
        return [pa.array(known, pa.list_(pa.string())), pa.array(other, pa.list_(pa.string()))]

    found = map_texts(docs, work, "known array<string>, other array<string>", key, text)
    rows = []
    for label, column in ((1, "known"), (0, "other")):
        drawn = found.select(F.explode(column).alias("window")).distinct().orderBy(F.xxhash64("window"), "window").limit(limit)
        rows += [(r.window, label) for r in drawn.collect()]
    random = np.random.default_rng(0)
    others = [w for w, label in rows if not label]
    # Keys without a name before them stand in blank context or in that of any other candidate.
    contexts = [_alone(w) if i % 2 else w for i, w in enumerate(others)] or [_alone(w) for w, _ in rows]
    mixed = rows + [(_alone(w), 0) for w in others]
    mixed += [(_redrawn(w, signs, contexts[random.integers(len(contexts))], random), 1) for w, label in rows if label for signs in ALPHABETS]
    order = random.permutation(len(mixed))
    return [mixed[i][0] for i in order], [mixed[i][1] for i in order]


def all_spans(texts: Sequence[str], net: Network | None) -> list[list[Span]]:
    """Spans of every text by start, then kind: the patterns' and the network's."""
    found = [pattern_spans(t) for t in texts]
    candidates = [(i, a, b) for i, (_, free) in enumerate(found) for a, b in free]
    spans = [s for s, _ in found]
    if net and candidates:
        scores = net.scores([window(texts[i], a, b) for i, a, b in candidates])
        for (i, a, b), score in zip(candidates, scores):
            if score >= net.threshold:
                spans[i].append((a, b, 3))
    return [sorted(s, key=lambda x: (x[0], x[2])) for s in spans]


def find_secrets(docs: DataFrame, net: Network | None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, findings) of every whole text; a finding is (kind, start, end) in
    code points, end exclusive.  A null or empty text has none."""

    def work(texts: list[str]) -> list[list]:
        return [[[{"kind": KINDS[k], "start": a, "end": b} for a, b, k in spans] for spans in all_spans(texts, net)]]

    return map_texts(docs, work, "findings array<struct<kind:string,start:int,end:int>>", key, text)


def redact(docs: DataFrame, net: Network | None, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """``docs`` with every finding in ``text`` replaced by ``mark``; overlapping
    findings get one mark.  Nulls and all other columns stay as they are."""
    schema, at = to_arrow_schema(docs.schema), docs.columns.index(text)

    def clean(value: str, spans: list[Span]) -> str:
        parts, done = [], 0
        for start, end, _ in spans:
            if start >= done:
                parts += [value[done:start], mark]
            done = max(done, end)
        return "".join([*parts, value[done:]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(at).to_pylist()
            texts = [v or "" for v in values]
            for a, b in chunks(texts):
                cleaned = [v if v is None else clean(v, s) for v, s in zip(values[a:b], all_spans(texts[a:b], net))]
                columns = [c.slice(a, b - a) for c in batch.columns]
                columns[at] = pa.array(cleaned, schema.field(at).type)
                yield pa.RecordBatch.from_arrays(columns, schema=schema)

    return docs.mapInArrow(run, docs.schema)
