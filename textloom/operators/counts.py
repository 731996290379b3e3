"""Exact keyed counts: word and line frequencies, merging, top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textloom.operators.tokens import tokenize


def word_count(df: DataFrame, text_col: str = "text", by: Sequence[str] = ()) -> DataFrame:
    """Occurrences of each token, optionally per ``by`` group: (by..., word, count).

    Plan: scan, generate tokens, partial hash aggregation per task, one
    exchange on the key, final hash aggregation.  A very frequent word is
    folded map-side, so it reaches the exchange once per task.
    """
    toks = tokenize(df, text_col, keep=by, with_pos=False)
    return toks.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("count"))


def value_count(df: DataFrame, value_col: str, by: Sequence[str] = (), count_col: str = "count") -> DataFrame:
    """Occurrences of each value of ``value_col`` per ``by`` group."""
    return df.groupBy(*by, value_col).agg(F.count(F.lit(1)).alias(count_col))


def distinct_count(counts: DataFrame, by: Sequence[str] = (), name: str = "distinct_words") -> DataFrame:
    """Number of keys of a count table, per ``by`` group (one row when ``by`` is empty)."""
    return counts.groupBy(*by).agg(F.count(F.lit(1)).alias(name))


def merge_counts(*counts: DataFrame, key: str = "word") -> DataFrame:
    """Add count tables by key.  Associative and commutative, so any grouping
    of partial tables gives the same result."""
    union = counts[0].select(key, "count")
    for other in counts[1:]:
        union = union.unionByName(other.select(key, "count"))
    return union.groupBy(key).agg(F.sum("count").cast("long").alias("count"))


def top_k(
    df: DataFrame,
    by: Sequence[str],
    k: int,
    order: Sequence[Column],
    key: str,
    salt_buckets: int = 64,
) -> DataFrame:
    """The first ``k`` rows of each ``by`` group under ``order``, with ``rank`` 1..k.

    Each group is first split by a hash of ``key`` into ``salt_buckets`` parts
    that keep their own top ``k``, so no task ever sorts a whole hot group;
    the true top ``k`` is always among those candidates.
    ``order`` must be a total order (break ties on ``key``) for ranks to be
    deterministic.
    """
    salt = F.pmod(F.xxhash64(F.col(key)), F.lit(salt_buckets))
    w1 = Window.partitionBy(*by, salt).orderBy(*order)
    cand = df.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k).drop("_r")
    w2 = Window.partitionBy(*by).orderBy(*order)
    return cand.withColumn("rank", F.row_number().over(w2)).where(F.col("rank") <= k)
