"""Streaming jobs run over the stored tables.

Each function streams one input table from ``data_dir`` (every file of the
table that has arrived), runs the streaming job until all of it is
consumed, and returns the job's result table, which equals the batch job of
the same purpose.  State and checkpoints go to a fresh folder under
``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textloom.session import new_run_dir
from textloom.streaming import jobs
from textloom.streaming.runner import stream_table


def streaming_square_batch_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-batch counts and sums of squares, kept up to date as tasks stream in."""
    state = new_run_dir(spark, "square_batch_totals")
    jobs.start_square_batch_totals(stream_table(spark, data_dir, "square_tasks"), state)
    return jobs.square_batch_totals_result(spark, state)


def streaming_count_batch_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running merged word counts, re-delivered batches replacing earlier ones."""
    state = new_run_dir(spark, "count_batch_merge")
    jobs.start_count_batch_merge(stream_table(spark, data_dir, "count_batches"), state)
    return jobs.count_batch_merge_result(spark, state)


def streaming_index_batch_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged partial indexes, upserted as deliveries stream in."""
    state = new_run_dir(spark, "index_batch_merge")
    jobs.start_index_batch_merge(stream_table(spark, data_dir, "index_batches"), state)
    return jobs.index_batch_merge_result(spark, state)


def streaming_shard_line_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line-to-shards index of every shard folder, upserted as lines stream in."""
    state = new_run_dir(spark, "shard_line_index")
    jobs.start_shard_line_index(stream_table(spark, data_dir, "shard_lines"), state)
    return jobs.shard_line_index_result(spark, state)


def hourly_ingest_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """File versions and bytes ingested per hour, over versions read as a stream."""
    state = new_run_dir(spark, "hourly_ingest_volume")
    jobs.start_hourly_ingest_volume(stream_table(spark, data_dir, "text_files"), state)
    return jobs.hourly_ingest_volume_result(spark, state)


def streaming_folder_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-folder word counts kept current as file versions stream in."""
    state = new_run_dir(spark, "folder_word_count")
    jobs.start_folder_jobs(stream_table(spark, data_dir, "text_files"), state)
    return jobs.folder_word_count_result(spark, state)


def streaming_folder_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-folder inverted index kept current by upsert as file versions stream in."""
    state = new_run_dir(spark, "folder_index")
    jobs.start_folder_jobs(stream_table(spark, data_dir, "text_files"), state)
    return jobs.folder_index_result(spark, state)


def streaming_block_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts of block-delivered files, kept current as blocks stream in."""
    state = new_run_dir(spark, "block_word_count")
    jobs.start_block_word_count(stream_table(spark, data_dir, "file_blocks"), state)
    return jobs.block_word_count_result(spark, state)


HOURLY_INGEST_VOLUME_SQL = """
SELECT date_trunc('hour', ingested_at) AS window_start, count(*)::BIGINT AS n_versions,
       count(*) FILTER (WHERE NOT readable)::BIGINT AS n_unreadable, coalesce(sum(size_bytes), 0)::BIGINT AS n_bytes
FROM (SELECT DISTINCT file_id, ingested_at, readable, size_bytes FROM text_files) GROUP BY 1
"""
