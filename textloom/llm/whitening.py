"""Whitening of embedding vectors: rotated to their principal axes and scaled
to unit variance.

Vectors are laid on a grid (each entry times 256, rounded down), so that equal
and nearly equal ones fall together.  Each distinct grid vector is stored once
with its number of copies.  Everything else works on that table: exact sums,
a weighted covariance of the centred vectors, and the whitened form of each
distinct vector, which is then joined back to the rows it stands for.  A
weight is either the number of copies or one, so that a vector copied a
million times need not shape the axes.

Tasks reduce their vectors to one matrix with a row and a column for each
dimension; only such matrices are added up, and the sum alone reaches the
driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from textloom.llm.staging import staged

GRID = 256
SHARE = 1000  # a vector with more than this part of all rows counts as frequent: at most so many exist
SPREAD = 64  # parts over which the rows of a frequent vector are dealt
LEAST_VARIANCE = 1e-12  # of the total; an axis with less has no spread to scale


@dataclass
class Axes:
    """The principal axes of all grid vectors of one length."""

    n: int
    sums: list[int]
    scaled: np.ndarray  # a column for each axis, divided by its standard deviation
    explained: list[float]
    identity_error: float = 0.0

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])


def by_length(vectors: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and matrix of the vectors of each length but zero."""
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == length)
        yield rows, vectors.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).reshape(len(rows), length)


def _exact_sums(table: DataFrame) -> dict[int, tuple[int, list[int]]]:
    """Total weight and weighted sum of each dimension, by vector length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, np.ndarray] = {}
        for batch in batches:
            weights = batch.column(1).to_numpy()
            for rows, x in by_length(batch.column(0)):
                w = weights[rows]
                # Two halves of 32 bits each cannot overflow while they are added up.
                parts = np.vstack([w @ (x >> 32), w @ (x & 0xFFFFFFFF), np.full(x.shape[1], w.sum())]).astype(object)
                found[x.shape[1]] = found.get(x.shape[1], 0) + parts
        for length, (high, low, n) in found.items():
            sums = pa.array([[Decimal(int(h * 2**32 + s)) for h, s in zip(high, low)]], pa.list_(pa.decimal128(38, 0)))
            yield pa.RecordBatch.from_arrays([pa.array([length], pa.int32()), pa.array([int(n[0])]), sums], ["length", "n", "sums"])

    partial = table.select("x", "weight").mapInArrow(run, "length int, n long, sums array<decimal(38,0)>")
    entries = partial.select("length", "n", F.posexplode("sums").alias("at", "s")).groupBy("length", "at").agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    found: dict[int, tuple[int, list[int]]] = {}
    for row in entries.orderBy("length", "at").collect():
        found.setdefault(row.length, (row.n, []))[1].append(int(row.s))
    return found


def _covariance(table: DataFrame, column: str, centre: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """Weighted covariance of a vector column, by vector length.

    Vectors are centred before they are multiplied.  A constant 1 beside them
    gives the total weight and what is left of the mean in the same product.
    """

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, np.ndarray] = {}
        for batch in batches:
            weights = batch.column(1).to_numpy().astype(float)
            for rows, x in by_length(batch.column(0)):
                c = np.hstack([x - centre[x.shape[1]], np.ones((len(x), 1))])
                found[x.shape[1]] = found.get(x.shape[1], 0) + (c * weights[rows, None]).T @ c
        for length, matrix in found.items():
            yield _matrix_rows(np.full(length + 1, length), np.arange(length + 1), matrix)

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for length, at, values in zip(*(c.to_pylist() for c in batch.columns)):
                found[length, at] = found.get((length, at), 0) + np.frombuffer(values)
        for (length, at), values in found.items():
            yield _matrix_rows([length], [at], values[None])

    schema = "length int, at int, values binary"
    partial = table.select(column, "weight").mapInArrow(products, schema)
    found: dict[int, np.ndarray] = {}
    for row in partial.repartition("length", "at").mapInArrow(added, schema).collect():
        found.setdefault(row.length, np.zeros((row.length + 1, row.length + 1)))[row.at] = np.frombuffer(row["values"])
    return {d: m[:d, :d] / m[d, d] - np.outer(m[d, :d], m[d, :d]) / m[d, d] ** 2 for d, m in found.items()}


def _matrix_rows(lengths, places, matrix: np.ndarray) -> pa.RecordBatch:
    columns = [pa.array(lengths, pa.int32()), pa.array(places, pa.int32()), pa.array([v.tobytes() for v in matrix], pa.binary())]
    return pa.RecordBatch.from_arrays(columns, ["length", "at", "values"])


def principal_axes(n: int, sums: list[int], covariance: np.ndarray, components: int) -> Axes:
    """The axes of greatest variance first; the largest entry of each is positive."""
    variances, vectors = np.linalg.eigh(covariance)
    variances, vectors = variances[::-1][:components], vectors[:, ::-1][:, :components]
    vectors = vectors * np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(vectors.shape[1])])
    total = float(np.trace(covariance))
    spread = np.where(variances > LEAST_VARIANCE * total, variances, np.nan)
    return Axes(n, sums, vectors / np.sqrt(spread), (np.nan_to_num(spread) / total if total > 0 else 0 * variances).tolist())


def squared_deviations(x: np.ndarray, n: int, sums: list[int]) -> list[Decimal | None]:
    """The exact sum of ``(n * x - sums) ** 2`` for each row, null from 10**38 on."""
    largest = n * max(int(x.max()), -int(x.min())) + max(map(abs, sums))
    kind = np.int64 if largest**2 * x.shape[1] < 2**63 else object
    found = ((x.astype(kind) * n - np.array(sums, kind)) ** 2).sum(axis=1)
    return [Decimal(v) if v < 10**38 else None for v in found.tolist()]


def _whitened(table: DataFrame, axes: dict[int, Axes]) -> DataFrame:
    """``digest``, ``copies``, ``weight`` and ``length`` of each distinct vector, its
    deviation and its whitened form."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, x in by_length(batch.column(0)):
                a = axes[x.shape[1]]
                white = pa.array(list((x - a.mean) @ a.scaled), pa.list_(pa.float64()))
                made = [pa.array(np.full(len(x), x.shape[1], np.int32)), pa.array(squared_deviations(x, a.n, a.sums), pa.decimal128(38, 0)), white]
                kept = [batch.column(i).take(pa.array(rows)) for i in (1, 2, 3)]
                yield pa.RecordBatch.from_arrays([*kept, *made], ["digest", "copies", "weight", "length", "deviation", "white"])

    columns = "digest binary, copies long, weight long, length int, deviation decimal(38,0), white array<double>"
    return table.select("x", "digest", "copies", "weight").mapInArrow(run, columns)


def _joined(rows: DataFrame, distinct: DataFrame) -> DataFrame:
    """``distinct`` joined back to ``rows`` by digest.  The few frequent vectors
    are repeated, and their rows dealt over the repeats."""
    total = distinct.agg(F.sum("copies")).first()[0] or 0
    frequent = F.col("copies") * SHARE > total
    hot = distinct.where(frequent).select("digest", F.lit(True).alias("hot"))
    part = F.when(F.col("hot"), F.pmod(F.xxhash64("row_key"), F.lit(SPREAD)).cast("int")).otherwise(0)
    dealt = rows.join(F.broadcast(hot), "digest", "left").withColumn("part", part).drop("hot")
    parts = F.when(frequent, F.sequence(F.lit(0), F.lit(SPREAD - 1))).otherwise(F.array(F.lit(0)))
    return dealt.join(distinct.withColumn("part", F.explode(parts)), ["digest", "part"])


def whiten(
    vectors: DataFrame, components: int = 4, by_copies: bool = False, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """A row for each vector and component: ``key``, component (from 1, by falling
    variance), n, deviation, whitened, explained and identity_error.

    n is the total weight of the fit: the distinct grid vectors, or with
    ``by_copies`` all rows.  deviation is the exact sum over the dimensions of
    ``(n * x - S) ** 2``, S being the weighted sum of the grid vectors x.
    explained is the component's part of the total variance.  identity_error
    tells how far the covariance of the whitened fit is from the identity.

    Vectors that are null or hold null or non-finite entries are left out.
    Vectors of different lengths are fitted apart; empty ones have no
    components.  Where a component has no variance, whitened is null.
    """
    entry_ok = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))
    given = vectors.select(F.col(key).alias("row_key"), F.col(vector).cast("array<double>").alias("v"))
    usable = given.where(F.col("v").isNotNull() & F.forall("v", entry_ok))
    on_grid = usable.select("row_key", F.transform("v", lambda v: F.floor(v * GRID).cast("long")).alias("x"))
    digest = F.unhex(F.sha2(F.array_join(F.col("x").cast("array<string>"), ","), 256)).alias("digest")

    copies = on_grid.groupBy("x").agg(F.count(F.lit(1)).alias("copies"))
    table = staged(copies.select("x", digest, "copies", (F.col("copies") if by_copies else F.lit(1).cast("long")).alias("weight")), "whitening")
    sums = _exact_sums(table)
    centres = {d: np.array([s / n for s in total]) for d, (n, total) in sums.items()}
    spread = _covariance(table, "x", centres)
    axes = {d: principal_axes(n, total, spread[d], components) for d, (n, total) in sums.items()}

    distinct = staged(_whitened(table, axes), "whitening")
    origin = {a.scaled.shape[1]: np.zeros(a.scaled.shape[1]) for a in axes.values()}
    for d, a in axes.items():
        real = ~np.isnan(a.scaled[0])
        if real.any():
            white = _covariance(distinct.where(F.col("length") == d), "white", origin)[a.scaled.shape[1]]
            a.identity_error = float(np.abs(white - np.eye(len(white)))[np.ix_(real, real)].max())

    def of_fit(value: Callable[[Axes], object], kind: str) -> Column:
        known = F.lit(None)
        for d, a in axes.items():
            known = F.when(F.col("length") == d, F.lit(value(a))).otherwise(known)
        return known.cast(kind)

    rows = _joined(on_grid.select("row_key", digest), distinct)
    return rows.select(
        F.col("row_key").alias(key),
        F.posexplode("white").alias("place", "value"),
        of_fit(lambda a: a.n, "long").alias("n"),
        "deviation",
        of_fit(lambda a: a.identity_error, "double").alias("identity_error"),
        of_fit(lambda a: a.explained, "array<double>").alias("parts"),
    ).select(
        key,
        (F.col("place") + 1).alias("component"),
        "n",
        "deviation",
        F.nanvl("value", F.lit(None)).alias("whitened"),
        F.col("parts")[F.col("place")].alias("explained"),
        "identity_error",
    )
