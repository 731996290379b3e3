"""Jobs over ``inbox_files``: copied and edited files that wait to be indexed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.functions.text import split_lines
from textloom.operators.chunks import content_chunks
from textloom.operators.similar import overlapping_pairs
from textloom.plans.sql_parts import CURRENT_FILES, LINES_OF_CONTENT
from textloom.session import stored
from textloom.sources.files import read_files
from textloom.sources.tables import read_table, spread


def waiting_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current version of every waiting file that a folder job will read."""
    inbox = read_table(spark, data_dir, "inbox_files")
    return spread(read_files(inbox), inbox)


def folder_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of files of a folder with more than half of their distinct lines in common."""
    digests = F.transform(F.array_distinct(split_lines("content")), lambda line: F.unhex(F.sha2(line, 256)))
    pairs = overlapping_pairs(waiting_files(spark, data_dir).select("folder", "file_name", digests.alias("lines")), ["folder"], "file_name", "lines")
    return pairs.select("folder", F.col("a").alias("file_a"), F.col("b").alias("file_b"), F.col("shared").alias("shared_lines"), "similarity")


FOLDER_NEAR_COPIES_SQL = f"""
WITH {CURRENT_FILES.replace("text_files", "inbox_files")},
l AS (SELECT folder, file_name, list_distinct({LINES_OF_CONTENT}) AS lines FROM rd),
p AS (SELECT a.folder, a.file_name AS file_a, b.file_name AS file_b, len(list_intersect(a.lines, b.lines)) AS shared_lines,
             len(a.lines) + len(b.lines) AS n
      FROM l a JOIN l b ON a.folder = b.folder AND a.file_name < b.file_name)
SELECT folder, file_a, file_b, shared_lines, shared_lines / (n - shared_lines) AS similarity FROM p WHERE 3 * shared_lines > n
"""


def shared_chunk_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct chunk of all waiting files once, with its uses.

    The list of chunks of every file is stored by digest and order under the
    checkpoint folder; :func:`rebuilt_files` puts files together from it.
    """
    return chunk_store(spark, data_dir)[1]


def chunk_store(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The stored chunk lists (folder, file_name, chunk_no, digest) and the
    distinct chunks (chunk, n_uses, n_files)."""
    cut = content_chunks(waiting_files(spark, data_dir), "content", ["folder", "file_name"])
    lists = stored(cut.select("folder", "file_name", "chunk_no", F.sha2("chunk", 256).alias("digest")), "chunk_lists")
    in_file = cut.groupBy("chunk", "folder", "file_name").agg(F.count(F.lit(1)).alias("n"))
    uses = in_file.groupBy("chunk").agg(F.sum("n").alias("n_uses"), F.count(F.lit(1)).alias("n_files"))
    return lists, uses


def rebuilt_files(lists: DataFrame, chunks: DataFrame) -> DataFrame:
    """(folder, file_name, content): every file with text, from its chunk list."""
    found = lists.join(chunks.select("chunk", F.sha2("chunk", 256).alias("digest")), "digest")
    parts = found.groupBy("folder", "file_name").agg(F.sort_array(F.collect_list(F.struct("chunk_no", "chunk"))).alias("parts"))
    return parts.select("folder", "file_name", F.array_join(F.col("parts").getField("chunk"), "").alias("content"))
