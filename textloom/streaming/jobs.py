"""Streaming jobs: word counts, indexes, merges and totals kept up to date as
input rows arrive.

Every job has a ``start_*`` function that wires a streaming DataFrame to its
state tables in ``state_dir`` and a ``*_result`` function that reads the
current result.  Results after all input has been consumed equal the batch
jobs of the same name.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from textloom.functions.text import from_byte_text
from textloom.operators.blocks import block_parts, complete_edge_tokens
from textloom.operators.counts import merge_counts, word_count
from textloom.operators.index import postings
from textloom.operators.prepare import square
from textloom.operators.shards import line_masks, mask_ids, shard_id_of
from textloom.session import stored
from textloom.sources.files import is_direct_txt
from textloom.sources.latest import sent_if_few
from textloom.streaming.runner import run_batches
from textloom.streaming.store import ChangeLog


# ---------------------------------------------------------------- square totals

SQUARE_TOTALS = "batch_no int, n_values bigint, sum_squares decimal(38,0)"


def _log(spark: SparkSession, state_dir: str, name: str, schema: str, keys: list[str], whole: str | None = None) -> ChangeLog:
    return ChangeLog(spark, os.path.join(state_dir, name), schema, keys, whole)


def start_square_batch_totals(tasks: DataFrame, state_dir: str, until_done: bool = True) -> StreamingQuery:
    """Running count and exact sum of squares per task batch.

    A stateful streaming aggregation keeps one running total per batch in
    the state store; each micro-batch appends only the totals it changed to
    the result log.
    """
    spark = tasks.sparkSession
    out = _log(spark, state_dir, "totals", SQUARE_TOTALS, ["batch_no"])
    agg = tasks.groupBy("batch_no").agg(
        F.count("value").alias("n_values"),
        F.coalesce(F.sum(square("value").cast("decimal(38,0)")), F.lit(0)).cast("decimal(38,0)").alias("sum_squares"),
    )
    return run_batches(agg, lambda batch, epoch: out.write(batch, epoch), state_dir, "update", until_done)


def square_batch_totals_result(spark: SparkSession, state_dir: str) -> DataFrame:
    return _log(spark, state_dir, "totals", SQUARE_TOTALS, ["batch_no"]).read()


# ---------------------------------------------------------------- count batches

DELIVERED_COUNTS = "row_id bigint, batch_id bigint, delivery_no int, word string, n bigint"


def start_count_batch_merge(rows: DataFrame, state_dir: str, until_done: bool = True) -> StreamingQuery:
    """Partial word counts as they are delivered, each row once.

    A micro-batch appends its own rows to a change log keyed by ``row_id``;
    which delivery of a batch counts is settled when the result is read.
    """
    out = _log(rows.sparkSession, state_dir, "counts", DELIVERED_COUNTS, ["row_id"])
    columns = [c.split()[0] for c in DELIVERED_COUNTS.split(", ")]
    return run_batches(rows.select(*columns), lambda batch, epoch: out.write(batch.distinct(), epoch), state_dir, "append", until_done)


def count_batch_merge_result(spark: SparkSession, state_dir: str) -> DataFrame:
    """(word, count) over all batches, each by its latest delivery so far."""
    rows = _log(spark, state_dir, "counts", DELIVERED_COUNTS, ["row_id"]).read()
    latest = rows.groupBy("batch_id").agg(F.max("delivery_no").alias("delivery_no"))
    return merge_counts(rows.join(latest, ["batch_id", "delivery_no"], "left_semi").select("word", F.col("n").alias("count")))


# ---------------------------------------------------------------- set-union indexes

MERGED_INDEX = "word string, files array<string>"
SHARD_INDEX = "shard_dir string, line string, shards array<int>"


def start_index_batch_merge(index_rows: DataFrame, state_dir: str, until_done: bool = True) -> StreamingQuery:
    """Merged partial inverted indexes (word -> sorted files), kept by upsert.

    Streaming de-duplication drops (word, file) pairs already seen, so
    re-deliveries and repeats add nothing; a stateful aggregation then holds
    each word's file set, and every micro-batch appends only the words whose
    sets grew.
    """
    spark = index_rows.sparkSession
    out = _log(spark, state_dir, "index", MERGED_INDEX, ["word"])
    named = index_rows.select("word", F.explode("files").alias("file_name")).where("file_name is not null")
    pairs = named.dropDuplicates(["word", "file_name"])
    sets = pairs.groupBy("word").agg(F.sort_array(F.collect_list("file_name")).alias("files"))
    return run_batches(sets, lambda batch, epoch: out.write(batch, epoch), state_dir, "update", until_done)


def index_batch_merge_result(spark: SparkSession, state_dir: str) -> DataFrame:
    return _log(spark, state_dir, "index", MERGED_INDEX, ["word"]).read()


def start_shard_line_index(
    shard_lines: DataFrame, state_dir: str, prefix: str = "english_part_", n: int = 4, until_done: bool = True
) -> StreamingQuery:
    """Line-to-shards index of every shard folder, kept by upsert.

    A stateful aggregation ORs each line's shard bits (idempotent, so
    repeated lines need no de-duplication state); every micro-batch appends
    only the lines whose shard sets changed.
    """
    spark = shard_lines.sparkSession
    out = _log(spark, state_dir, "index", SHARD_INDEX, ["shard_dir", "line"])
    sid = shard_id_of("file_name", prefix, n)
    rows = shard_lines.select("shard_dir", "line", sid.alias("shard_id")).where(F.col("shard_id").isNotNull())
    masks = line_masks(rows).select("shard_dir", "line", mask_ids("mask", n).alias("shards"))
    return run_batches(masks, lambda batch, epoch: out.write(batch, epoch), state_dir, "update", until_done)


def shard_line_index_result(spark: SparkSession, state_dir: str) -> DataFrame:
    return _log(spark, state_dir, "index", SHARD_INDEX, ["shard_dir", "line"]).read()


# ---------------------------------------------------------------- ingest volume per hour

HOURS = "window_start timestamp, n_versions bigint, n_unreadable bigint, n_bytes bigint"


def start_hourly_ingest_volume(files: DataFrame, state_dir: str, until_done: bool = True) -> StreamingQuery:
    """File versions, unreadable versions and bytes ingested per UTC hour.

    Copies fold through streaming de-duplication on ``file_id``; the hourly
    totals are a stateful aggregation without a watermark, so a version that
    arrives late still counts in its own hour.  An hour is published once a
    row of a later one has been read, and again when a late row changes it;
    until then its row waits in a log of its own.
    """
    spark = files.sparkSession
    out = _log(spark, state_dir, "hours", HOURS, ["window_start"])
    open_hour = _log(spark, state_dir, "open_hour", HOURS, ["window_start"])
    agg = (
        files.select("file_id", "ingested_at", "readable", "size_bytes")
        .dropDuplicates(["file_id"])
        .groupBy(F.window("ingested_at", "1 hour").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("n_versions"),
            F.sum(F.when(~F.col("readable"), 1).otherwise(0)).cast("long").alias("n_unreadable"),
            F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("long").alias("n_bytes"),
        )
        .select(F.col("w.start").alias("window_start"), "n_versions", "n_unreadable", "n_bytes")
    )

    def handle(batch: DataFrame, epoch: int) -> None:
        # At most one hour is open; fetching it frees its log for writing.
        waiting = spark.createDataFrame(open_hour.read().collect(), batch.schema)
        rows = batch.unionByName(waiting.join(batch.select("window_start"), "window_start", "left_anti"))
        newest = rows.agg(F.max("window_start")).first()[0]
        complete = rows.where(F.col("window_start") < F.lit(newest))
        out.write(complete, epoch)
        open_hour.write(rows.where(F.col("window_start") == F.lit(newest)), epoch, deleted=complete)

    return run_batches(agg, handle, state_dir, "update", until_done)


def hourly_ingest_volume_result(spark: SparkSession, state_dir: str, ended: bool = True) -> DataFrame:
    """The published hours; once the input has ended, the last one too."""
    done = _log(spark, state_dir, "hours", HOURS, ["window_start"]).read()
    last = _log(spark, state_dir, "open_hour", HOURS, ["window_start"]).read()
    return done.unionByName(last.join(done, "window_start", "left_anti")) if ended else done


# ---------------------------------------------------------------- folder word counts and index

VERSIONS = "folder string, rel_path string, file_id bigint, modified_us bigint, is_read boolean, file_name string"
TERMS = "file_id bigint, word string, count bigint"


def _first_copies(batch: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` of a micro-batch, chosen without moving the payload."""
    numbered = batch.withColumn("_at", F.monotonically_increasing_id())
    first = numbered.groupBy(key).agg(F.min("_at").alias("_at")).select("_at")
    return numbered.join(sent_if_few(first), "_at", "left_semi").drop("_at")


def start_folder_jobs(files: DataFrame, state_dir: str, until_done: bool = True) -> StreamingQuery:
    """Word counts of every file version, counted once when the version arrives.

    A micro-batch tokenizes only its own files and appends two things: a narrow
    row per version and the version's word counts.  Folder counts and the
    folder index add up the current versions when they are read, so an edit, a
    late older version or a copy never rewrites or retracts anything.
    """
    spark = files.sparkSession
    versions = _log(spark, state_dir, "versions", VERSIONS, ["folder", "rel_path", "file_id"])
    terms = _log(spark, state_dir, "terms", TERMS, ["file_id", "word"])

    def handle(batch: DataFrame, epoch: int) -> None:
        versions.write(batch.drop("content").distinct(), epoch)
        terms.write(word_count(_first_copies(batch.where("is_read"), "file_id"), "content", by=["file_id"]), epoch)

    modified = F.unix_micros(F.col("modified_at").cast("timestamp")).alias("modified_us")
    read = (is_direct_txt() & F.col("readable")).alias("is_read")
    rows = files.select("folder", "rel_path", "file_id", modified, read, "file_name", "content")
    return run_batches(rows, handle, state_dir, "append", until_done)


def _current_terms(spark: SparkSession, state_dir: str) -> DataFrame:
    """(folder, file_name, word, count) of the current version of every read file."""
    versions = _log(spark, state_dir, "versions", VERSIONS, ["folder", "rel_path", "file_id"]).read()
    newest = versions.groupBy("folder", "rel_path").agg(F.max(F.struct("modified_us", "file_id", "is_read", "file_name")).alias("v"))
    current = newest.where("v.is_read").select("folder", "v.file_name", "v.file_id")
    return _log(spark, state_dir, "terms", TERMS, ["file_id", "word"]).read().join(current, "file_id").drop("file_id")


def folder_word_count_result(spark: SparkSession, state_dir: str) -> DataFrame:
    return _current_terms(spark, state_dir).groupBy("folder", "word").agg(F.sum("count").cast("long").alias("count"))


def folder_index_result(spark: SparkSession, state_dir: str) -> DataFrame:
    return postings(_current_terms(spark, state_dir), "file_name", by=["folder"])


# ---------------------------------------------------------------- block-delivered files

EDGES = (
    "file_name string, block_no bigint, block_id bigint, received_us bigint, has_sep boolean, head string, tail string"
)
BLOCK_WORDS = "block_id bigint, word string, count bigint"


def start_block_word_count(blocks: DataFrame, state_dir: str, until_done: bool = True) -> StreamingQuery:
    """Word counts of large files whose blocks arrive in any order.

    A micro-batch splits only its own blocks and appends the counts of the
    words wholly inside each block, and the fragments at its edges.
    """
    spark = blocks.sparkSession
    edges = _log(spark, state_dir, "edges", EDGES, ["file_name", "block_no", "block_id"])
    words = _log(spark, state_dir, "words", BLOCK_WORDS, ["block_id", "word"], whole="block_id")

    def handle(batch: DataFrame, epoch: int) -> None:
        parts = block_parts(_first_copies(batch, "block_id"))
        received = F.unix_micros(F.col("received_at").cast("timestamp")).alias("received_us")
        edges.write(parts.select("file_name", "block_no", "block_id", received, "has_sep", "head", "tail"), epoch)
        inner = parts.select("block_id", F.explode("pieces").alias("piece")).groupBy("block_id", "piece").agg(F.count("*").alias("count"))
        words.write(inner.select("block_id", from_byte_text("piece").alias("word"), "count"), epoch)

    return run_batches(blocks, handle, state_dir, "append", until_done)


def block_word_count_result(spark: SparkSession, state_dir: str) -> DataFrame:
    """(file_name, word, count) over the latest delivery of every block so far.

    Words at block edges are joined here, whichever half came first; a word at
    a gap is held back until the missing block has arrived.
    """
    edges = _log(spark, state_dir, "edges", EDGES, ["file_name", "block_no", "block_id"]).read()
    newest = edges.groupBy("file_name", "block_no").agg(F.max(F.struct("received_us", "block_id", "has_sep", "head", "tail")).alias("v"))
    current = stored(newest.select("file_name", "block_no", "v.*"), "current_blocks")
    words = _log(spark, state_dir, "words", BLOCK_WORDS, ["block_id", "word"], whole="block_id").read()
    inner = words.join(current.select("block_id", "file_name"), "block_id").select("file_name", "word", "count")
    total = inner.unionByName(complete_edge_tokens(current))
    return total.groupBy("file_name", "word").agg(F.sum("count").cast("long").alias("count"))
