"""Words one letter apart, without comparing all pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHORT = 32  # letters up to which all shortened forms of a word are listed


def _keys(word: Column) -> Column:
    """Values of which two words share at least one if a letter was inserted,
    dropped or replaced.

    Two such words have a form with one letter less in common, or one is that
    form of the other.  Long words would have too many long forms, so their
    halves serve instead: a single change leaves one half as it was.  Words of
    exactly :data:`SHORT` letters have both kinds, to meet both neighbours.
    """
    n = F.length(word)
    shortened = F.transform(F.sequence(F.lit(1), n), lambda i: F.concat(F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, n)))

    def halves(m: Column) -> Column:
        half = F.floor(m / 2).cast("int")
        first = F.concat(F.lit("\t<"), m.cast("string"), F.lit(" "), F.substring(word, F.lit(1), half))
        last = F.concat(F.lit("\t>"), m.cast("string"), F.lit(" "), F.substring(word, n - (m - half) + 1, m - half))
        return F.array(first, last)

    none = F.array().cast("array<string>")
    forms = F.when(n <= SHORT, F.concat(F.array(word), shortened)).otherwise(none)
    return F.array_distinct(F.concat(forms, F.when(n >= SHORT, F.concat(halves(n - 1), halves(n))).otherwise(none)))


def one_letter_apart(words: DataFrame, known: DataFrame) -> DataFrame:
    """(word, suggestion): each of the distinct non-empty ``words`` with every one of
    ``known`` (both with a column ``word``) that a single change turns it into."""
    left = words.select("word", F.explode(_keys(F.col("word"))).alias("key"))
    right = known.select(F.col("word").alias("suggestion"), F.explode(_keys(F.col("word"))).alias("key"))
    met = left.join(right, "key").where(F.levenshtein("word", "suggestion", 1) == 1)
    return met.select("word", "suggestion").distinct()
