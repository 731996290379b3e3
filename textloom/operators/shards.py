"""Line analytics over numbered shards: which shards hold each line.

A shard set is a folder of files ``<prefix><i>.txt`` for ``i`` in ``0..n-1``;
the shard id comes from the file name only, never from how Spark happened to
split or pack the files.  Every operator here starts from the distinct
(folder, shard, line) triples, so a line repeated millions of times folds in
the map-side partial aggregation before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


MASK_BITS = 63  # shards that a signed 64-bit mask can tell apart


def shard_id_of(file_name: str | Column, prefix: str, n: int) -> Column:
    """The shard id encoded in ``file_name`` (``<prefix><i>.txt``, ``i`` decimal
    without leading zeros, ``0 <= i < n``), or null for any other name.

    What stands between prefix and suffix is read as a number, and the name
    rebuilt from that number must be the given one, character by character.
    """
    name = F.col(file_name) if isinstance(file_name, str) else file_name
    sid = F.substring(name, F.lit(len(prefix) + 1), F.length(name) - len(prefix) - 4).try_cast("int")
    same = name == F.concat(F.lit(prefix), sid.cast("string"), F.lit(".txt"))
    return F.when(same & (sid >= 0) & (sid < n), sid)


def shard_ids(n: int) -> Column:
    """The literal array ``[0, 1, ..., n-1]`` of expected shard ids."""
    return F.array(*[F.lit(i) for i in range(n)])


def distinct_shard_lines(shard_rows: DataFrame, by: Sequence[str] = ("shard_dir",)) -> DataFrame:
    """Distinct (by..., shard_id, line): repeated lines removed within each shard."""
    return shard_rows.select(*by, "shard_id", "line").distinct()


def line_index(distinct_rows: DataFrame, by: Sequence[str] = ("shard_dir",)) -> DataFrame:
    """(by..., line, shards): ascending ids of the shards holding each line."""
    return distinct_rows.groupBy(*by, "line").agg(F.sort_array(F.collect_list("shard_id")).alias("shards"))


def line_masks(rows: DataFrame, by: Sequence[str] = ("shard_dir",)) -> DataFrame:
    """(by..., line, mask): bit ``i`` of ``mask`` is set when shard ``i`` holds the line.

    One hash aggregation keyed by (folder, line) with a fixed-width ``bit_or``
    buffer.  OR is idempotent, so repeated lines need no separate
    de-duplication, and a line holding a large share of all rows is folded
    to one row per task before the shuffle.  A shard id above 62 does not fit
    the mask and fails the job; use :func:`line_index` for larger sets.
    """
    fits = F.when(F.col("shard_id").between(0, MASK_BITS - 1), shard_bit("shard_id")).otherwise(
        F.raise_error(F.concat(F.lit("shard id outside 0..62: "), F.col("shard_id").cast("string"))).cast("long")
    )
    return rows.groupBy(*by, "line").agg(F.bit_or(fits).alias("mask"))


def mask_ids(mask_col: str, n: int) -> Column:
    """Ascending shard ids whose bits are set in ``mask_col``."""
    ids = ", ".join(str(i) for i in range(n))
    return F.expr(f"filter(array({ids}), i -> (shiftright({mask_col}, i) & 1) = 1)")


def mask_counts(masks: DataFrame, by: Sequence[str] = ("shard_dir",)) -> DataFrame:
    """(by..., mask, n): lines per distinct shard set; at most 2^n rows per folder."""
    return masks.groupBy(*by, "mask").agg(F.count(F.lit(1)).alias("n"))


def shard_bit(shard_col: str) -> Column:
    """``1 << shard_col`` as a long; the shift count is a column, so use SQL."""
    return F.expr(f"shiftleft(CAST(1 AS BIGINT), {shard_col})")


def per_group_grid(groups: DataFrame, values: Column, name: str) -> DataFrame:
    """Every group row paired with each value of a small literal array.

    Used to report every expected shard (or shard pair) of every folder,
    including the empty ones, by left-joining actual figures onto it.
    """
    return groups.select("*", F.explode(values).alias(name))
