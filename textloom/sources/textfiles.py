"""Reading plain-text files: large corpora, folders of documents, line files,
numbered shards and word lists.

Every reader is a lazy ``spark.read.text`` with the options that give the
exact line and file semantics below; none reads a whole file into one row,
so any file size splits across tasks.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.operators.scan import running_sum
from textloom.operators.shards import shard_id_of


def _qualified(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        raise FileNotFoundError(path)
    return fs.makeQualified(p).toString().rstrip("/")


def scan_text(spark: SparkSession, path: str, sep: str = "\n") -> DataFrame:
    """(text): one large file read split by split without cutting a word.

    For a file with no line breaks pass ``sep=" "``: records then end at
    spaces, which are token separators, so tokens stay whole and the
    unterminated last word is kept.
    """
    _qualified(spark, path)
    return spark.read.text(path, lineSep=sep).withColumnRenamed("value", "text")


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """(line): one record per LF-terminated line; CR bytes, blank lines and an
    unterminated last line are kept."""
    _qualified(spark, path)
    return spark.read.text(path, lineSep="\n").withColumnRenamed("value", "line")


def _decoded(field: str) -> Column:
    # Names and paths in _metadata are percent-encoded; '+' must survive decoding.
    return F.url_decode(F.replace(F.col(f"_metadata.{field}"), F.lit("+"), F.lit("%2B")))


def scan_text_dir(spark: SparkSession, folder: str, suffix: str = ".txt") -> DataFrame:
    """(file_name, text): the lines of each direct child of ``folder`` whose name
    ends in exactly ``suffix``, tagged with the file's base name.

    Sub-folders are never entered, even one named like ``d.txt`` or
    ``k=1`` (recursive listing is on only so that such names do not start
    partition discovery; rows below ``folder`` are then filtered out).
    Spark skips names starting with ``_`` or ``.``.  A missing folder raises.
    """
    root = _qualified(spark, folder)
    df = spark.read.text(folder, lineSep="\n", pathGlobFilter=f"*{suffix}", recursiveFileLookup=True)
    parent = F.regexp_replace(_decoded("file_path"), "/[^/]*$", "")
    direct = F.regexp_replace(parent, "^file:/+", "file:/") == F.lit(re.sub("^file:/+", "file:/", root))
    named = df.where(direct).select(_decoded("file_name").alias("file_name"), F.col("value").alias("text"))
    return named.where(F.col("file_name").endswith(suffix))


def scan_shards(spark: SparkSession, folder: str, prefix: str, n: int = 4) -> DataFrame:
    """(shard_id, line): lines of ``<prefix><i>.txt`` for ``i`` in ``0..n-1``.

    The id comes from the file name; other files and a missing shard add
    nothing (see :func:`textloom.operators.shards.shard_id_of`).
    """
    files = scan_text_dir(spark, folder)
    sid = shard_id_of("file_name", prefix, n)
    return files.select(sid.alias("shard_id"), F.col("text").alias("line")).where(F.col("shard_id").isNotNull())


def scan_wordlist(spark: SparkSession, path: str) -> DataFrame:
    """(file_name, line_no, line): a UTF-8 word list in which LF, CRLF and CR
    all end a line, numbered 1.. in file order.

    Numbering never puts a whole file into one task: rows are counted per
    input split, splits get offsets from their start byte, and rows are
    numbered within their split.
    """
    _qualified(spark, path)
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("_path"),
        _decoded("file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_seq"),
        F.col("value").alias("line"),
    )
    numbered = running_sum(raw, ["_path"], "_seq", F.lit(1), "line_no", bucket=F.col("_start"))
    return numbered.select("file_name", F.col("line_no").cast("long"), "line")
