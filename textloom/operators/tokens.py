"""Splitting text into tokens and lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textloom.functions.text import split_lines, tokens


def tokenize(df: DataFrame, text_col: str = "text", keep: Sequence[str] = (), with_pos: bool = True) -> DataFrame:
    """One row per token: the ``keep`` columns, ``pos`` (0-based) and ``word``.

    Tokens are maximal runs of bytes other than the six ASCII separators;
    nothing is lower-cased or trimmed, so ``Cat``, ``cat`` and ``cat,`` stay
    apart.  Null, empty or blank text gives no rows.
    """
    if with_pos:
        gen = F.posexplode(tokens(text_col)).alias("pos", "word")
        return df.select(*keep, gen).withColumn("pos", F.col("pos").cast("long"))
    return df.select(*keep, F.explode(tokens(text_col)).alias("word"))


def lines(df: DataFrame, text_col: str = "text", keep: Sequence[str] = (), with_no: bool = True) -> DataFrame:
    """One row per LF-terminated line: the ``keep`` columns, ``line_no`` (1-based) and ``line``.

    CR bytes, blank lines and an unterminated last line are kept; the empty
    piece after a final LF is not a line.
    """
    if with_no:
        gen = F.posexplode(split_lines(text_col)).alias("line_no", "line")
        return df.select(*keep, gen).withColumn("line_no", F.col("line_no").cast("long") + 1)
    return df.select(*keep, F.explode(split_lines(text_col)).alias("line"))
