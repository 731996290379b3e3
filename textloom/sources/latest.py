"""Keeping the newest row per key without moving the payload.

Input tables carry repeated deliveries and exact copies of large rows
(whole files, 16 KiB blocks).  The newest row of each key is chosen on narrow
columns only, and rows are told apart by their physical position in the stored
files (``_metadata.file_path`` and ``_metadata.row_index``), exact copies
included.  What remains is a list of row positions to leave out of each data
file.  Lists are packed to two bytes a row and sent to the tasks that read the
file, which skip these rows as they read.

The lists of one scan never exceed :data:`LIST_BYTES`.  If they would, the data
files are dealt into groups, and each group is scanned with its own lists.  So
the payload is never shuffled, however many rows repeat.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textloom.session import stored

FILE, ROW = "_file", "_row"
RANGE_BITS = 12  # 4,096 neighbouring rows of a data file share one list of skipped ones
LIST_BYTES = 64 << 20
ENTRY_BYTES = 250  # of one list, besides its positions
FEW_ROWS = 200_000  # about 40 MB of narrow rows


def _with_position(df: DataFrame) -> DataFrame | None:
    try:
        return df.withColumns({FILE: F.col("_metadata.file_path"), ROW: F.col("_metadata.row_index")})
    except AnalysisException:
        return None


def sent_if_few(rows: DataFrame) -> DataFrame:
    """Narrow ``rows`` for a join with large ones: sent to every task if a count
    finds at most :data:`FEW_ROWS` of them, else left to a shuffled join."""
    return F.broadcast(rows) if rows.limit(FEW_ROWS + 1).count() <= FEW_ROWS else rows


def _range() -> Column:
    return F.shiftright(ROW, RANGE_BITS)


def _offset() -> Column:
    return F.col(ROW).bitwiseAND((1 << RANGE_BITS) - 1).cast("smallint")


def skip_lists(old: DataFrame) -> DataFrame:
    """(file, range, skipped): the row positions to leave out, as offsets in their range."""
    return old.groupBy(FILE, _range().alias("_range")).agg(F.collect_list(_offset()).alias("_skipped"))


def _grouped(df: DataFrame, lists: DataFrame, list_bytes: int) -> tuple[DataFrame, int]:
    """The lists, and how many groups of data files keep those of each within
    ``list_bytes``.  Lists that may be long are stored before they are measured."""
    if df.count() * (ENTRY_BYTES + 2) <= list_bytes:  # even if every row were skipped
        return lists, 1
    lists = stored(lists, "skipped")
    size = lists.agg(F.sum(ENTRY_BYTES + 2 * F.size("_skipped"))).first()[0] or 0
    return lists, -(-2 * size // list_bytes) if size > list_bytes else 1


def rows_not_listed(tagged: DataFrame, lists: DataFrame, groups: int = 1) -> DataFrame:
    """Rows of a scan whose position is on no list.

    Files are dealt by a hash of their path, a condition that Spark applies to
    the file listing, so no file is opened by more than one group.
    """

    def part(df: DataFrame, i: int) -> DataFrame:
        return df if groups == 1 else df.where(F.pmod(F.xxhash64(FILE), F.lit(groups)) == i)

    def kept(i: int) -> DataFrame:
        rows = part(tagged, i).withColumn("_range", _range())
        listed = F.coalesce(F.array_contains("_skipped", _offset()), F.lit(False))
        return rows.join(F.broadcast(part(lists, i)), [FILE, "_range"], "left").where(~listed).drop(FILE, ROW, "_range", "_skipped")

    return reduce(DataFrame.unionByName, [kept(i) for i in range(groups)])


def latest_rows(df: DataFrame, key: Sequence[str], order: Sequence[str] = (), list_bytes: int = LIST_BYTES) -> DataFrame:
    """One row per ``key``: the greatest by ``order`` (exact copies fold).

    ``df`` should be a file scan (optionally with projections and filters),
    so that each row has a physical position.  Other DataFrames fall back to
    a plain aggregation of the narrow winner followed by ``distinct``.
    """
    tagged = _with_position(df)
    if tagged is None:
        if not order:
            return df.distinct()
        win = df.groupBy(*key).agg(F.max(F.struct(*order)).alias("_v"))
        cond = [F.col(f"_v.{c}").alias(c) for c in order]
        win = win.select(*key, *cond)
        return df.join(win, [*key, *order], "left_semi").distinct()
    newest = tagged.groupBy(*key).agg(F.max(F.struct(*order, FILE, ROW)).alias("_v"), F.count(F.lit(1)).alias("_n"))
    repeated = newest.where("_n > 1").select(*key, F.struct(f"_v.{FILE}", f"_v.{ROW}").alias("_newest"))
    old = tagged.select(*key, FILE, ROW).join(repeated, list(key)).where(F.struct(FILE, ROW) != F.col("_newest"))
    return rows_not_listed(tagged, *_grouped(df, skip_lists(old), list_bytes))
