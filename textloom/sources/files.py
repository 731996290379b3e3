"""Stored file versions: the current version of each path and the files a
folder job reads.

An input folder is recorded as one row per file version seen in it.  A path
may have several versions, versions may arrive late (after a newer one) and
rows may repeat.  The current version of a path is the one with the latest
modification time, ties going to the larger ``file_id``; arrival order never
matters.  A folder job reads the current version of each direct ``.txt``
child that could be read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textloom.sources.latest import latest_rows

PATH_KEY = ["folder", "rel_path"]


def is_direct_txt() -> Column:
    """True for a direct child (no ``/`` in its path) whose name ends in exactly ``.txt``.

    The test is case-sensitive: ``UP.TXT`` and ``notes.txt.bak`` are skipped.
    Hidden names (a leading ``_`` or ``.``) are accepted.
    """
    return ~F.col("rel_path").contains("/") & F.col("file_name").endswith(".txt")


def current_versions(text_files: DataFrame) -> DataFrame:
    """One row per (folder, rel_path): every column of its current version.

    The winner of each path is chosen on the narrow key columns (a partial
    aggregation folds a path with many versions or copies before the shuffle);
    the other versions are left out where their contents are read.  See
    :func:`textloom.sources.latest.latest_rows`.
    """
    return latest_rows(text_files, PATH_KEY, ["modified_at", "file_id"])


def read_files(text_files: DataFrame) -> DataFrame:
    """The current version of every path a folder job reads.

    The path test is the same for every version of a path, so it is applied
    before choosing versions (and reaches the Parquet scan); readability
    belongs to a version, so it is tested on the current one: an older
    readable version never stands in for an unreadable current one.
    """
    return current_versions(text_files.where(is_direct_txt())).where(F.col("readable"))


def skip_reason() -> Column:
    """Why a folder job does not read a current path, or null if it does."""
    return (
        F.when(F.col("rel_path").contains("/"), F.lit("nested"))
        .when(~F.col("file_name").endswith(".txt"), F.lit("not_txt"))
        .when(~F.col("readable"), F.lit("unreadable"))
    )
