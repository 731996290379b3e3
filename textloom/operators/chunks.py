"""Cutting text into blocks of about ``block_bytes`` without splitting a word.

The rule: split the text into pieces that each end just after a space or
LF, plus an unterminated tail.  A piece ending at 1-based byte ``e`` joins
group ``(e - 1) div block_bytes``; each non-empty group is one chunk and the
tail is always a chunk of its own.  Tabs and CR are not cut points, and a
chunk may exceed ``block_bytes`` when a word does.  Chunks concatenate back
to the text, so no word is ever split between two chunks.

Implementation, per row and linear in the text length, with no shuffle:
view the UTF-8 bytes as one character per byte, cut the view into windows of
``block_bytes`` characters with one regular expression, put a marker after
the last cut point of each window that has one, join and split on the
marker.  The marker (U+E000) is above U+00FF, so it can never occur in the
byte view.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textloom.functions.text import PIECE_PATTERN, as_byte_text, from_byte_text

MARK = "\ue000"


def _mark_last_cut(window: Column) -> Column:
    """``window`` with MARK inserted after its last space or LF, if any.

    One pass: the pattern only matches at a cut point followed by cut-free
    text up to the very end (``\\z``, not ``$``, which would also match
    before a final LF).
    """
    return F.regexp_replace(window, F.lit("([ \n])([^ \n]*)\\z"), F.lit("$1" + MARK + "$2"))


def chunk_array(text: Column, block_bytes: int) -> Column:
    """Array of the chunks of ``text`` (UTF-8 strings), in order."""
    if block_bytes < 1:
        raise ValueError("block_bytes must be positive")
    view = as_byte_text(text)
    windows = F.regexp_extract_all(view, F.lit(f"(?s).{{1,{block_bytes}}}"), 0)
    joined = F.array_join(F.transform(windows, _mark_last_cut), "")
    parts = F.split(joined, MARK, -1)
    kept = F.filter(parts, lambda p: p != "")
    return F.transform(kept, from_byte_text)


def chunk_text(df: DataFrame, id_col: str, text_col: str, block_bytes: int) -> DataFrame:
    """(id, chunk_no, chunk): the chunks of each row's text, numbered from 1.

    Empty or null text gives no chunks.
    """
    gen = F.posexplode(chunk_array(F.col(text_col), block_bytes)).alias("chunk_no", "chunk")
    return df.select(id_col, gen).withColumn("chunk_no", F.col("chunk_no").cast("long") + 1)


def chunk_volume(chunks: DataFrame, block_bytes: int, chunk_col: str = "chunk") -> DataFrame:
    """One row: chunk count, exact UTF-8 bytes and the block-count estimate.

    ``est_mib`` is chunks times ``block_bytes``, floored to whole MiB, which
    is how a block reader estimates the volume it handed out.
    """
    agg = chunks.agg(
        F.count(F.lit(1)).alias("n_chunks"),
        F.coalesce(F.sum(F.octet_length(chunk_col)), F.lit(0)).cast("long").alias("n_bytes"),
    )
    return agg.withColumn("est_mib", F.floor(F.col("n_chunks") * block_bytes / F.lit(1048576)).cast("long"))


def content_chunks(
    df: DataFrame, text_col: str, keep: Sequence[str], trigger_pieces: int = 4, mean_pieces: int = 32
) -> DataFrame:
    """(keep..., chunk_no, chunk): chunks whose borders depend on the text around them alone.

    Pieces end just after a space or LF.  A chunk ends where the checksum of the
    last ``trigger_pieces`` pieces is divisible by ``mean_pieces``.  So a changed
    word moves only the borders next to it, and copied text gives equal chunks
    wherever it stands.  The chunks in order are the text.
    """
    # Arrays that a lambda refers to are columns of their own, so they are made once a row.
    split = df.select(*keep, F.regexp_extract_all(text_col, F.lit(PIECE_PATTERN), 0).alias("_p")).where(F.size("_p") > 0)

    def ends_chunk(end: Column) -> Column:
        first = F.greatest(end - trigger_pieces + 1, F.lit(1))
        last_pieces = F.array_join(F.slice("_p", first, end - first + 1), "")
        return (end == F.size("_p")) | (F.crc32(F.encode(last_pieces, "UTF-8")) % mean_pieces == 0)

    def chunk(end: Column, i: Column) -> Column:
        before = F.coalesce(F.get("_ends", i - 1), F.lit(0))
        return F.array_join(F.slice("_p", before + 1, end - before), "")

    cut = split.withColumn("_ends", F.filter(F.sequence(F.lit(1), F.size("_p")), ends_chunk))
    return cut.select(*keep, F.posexplode(F.transform("_ends", chunk)).alias("chunk_no", "chunk"))
