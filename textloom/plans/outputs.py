"""Jobs that write their results: text reports, stored tables and upserts.

Each function computes one of the results in this package and writes it
under ``out_dir`` (or into the table at ``table_root``); every write is a
distributed Spark write, overwriting what the target held.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

from textloom.plans import batches, blocks, folders, shards, wordlists
from textloom.sinks.segments import IndexSegments
from textloom.sinks.tables import replace_table, save_table, upsert_table
from textloom.sinks.text import write_corpus, write_lines


def write_word_count_outputs(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Word-count job over block-delivered files: one ``word: count`` text
    output per file, each file's vocabulary size, and the blocks, bytes and
    MiB read."""
    write_lines(blocks.word_count_text_lines(spark, data_dir), os.path.join(out_dir, "counts"), by=["file_name"])
    save_table(blocks.blocked_file_vocabulary(spark, data_dir), os.path.join(out_dir, "vocabulary"))
    save_table(blocks.blocked_file_volume(spark, data_dir), os.path.join(out_dir, "volume"))


def write_folder_index_outputs(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Inverted-index job: ``word: [a.txt b.txt ]`` text per folder, and the
    quarantine report of skipped paths kept apart from the index inputs."""
    write_lines(folders.index_text_lines(spark, data_dir), os.path.join(out_dir, "index"), by=["folder"])
    save_table(folders.skipped_files_report(spark, data_dir), os.path.join(out_dir, "skipped"))


def write_shard_index_outputs(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Line-index job: ``line 0 3 `` text per shard folder, distinct lines per
    shard, and the missing-shard and stray-file report."""
    write_lines(
        shards.line_index_text_lines(spark, data_dir).withColumnRenamed("out_line", "line"),
        os.path.join(out_dir, "index"),
        by=["shard_dir"],
    )
    save_table(shards.shard_cardinality(spark, data_dir), os.path.join(out_dir, "cardinality"))
    issues = shards.shard_set_validation(spark, data_dir)
    shards.log_missing_shards(issues)
    save_table(issues, os.path.join(out_dir, "shard_issues"))


def write_line_count_outputs(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Line-count job: one ``line: count`` text output per line file."""
    lines = shards.line_frequency_text_lines(spark, data_dir).withColumnRenamed("out_line", "line")
    write_lines(lines, os.path.join(out_dir, "line_counts"), by=["shard_dir", "file_name"])


def write_prepared_lists(spark: SparkSession, data_dir: str, out_dir: str, times: int = wordlists.REPLICATION) -> None:
    """Preparation job: one cleaned file per word list and one replicated
    corpus file per list, lines in order and ending in LF, plus the size
    report of the replicated files."""
    cleaned = wordlists.wordlist_prepare(spark, data_dir)
    write_corpus(cleaned, os.path.join(out_dir, "cleaned"), "list_name", ["line_no"])
    rep = wordlists.corpus_replicate(spark, data_dir, times)
    write_corpus(rep, os.path.join(out_dir, "replicated"), "list_name", ["copy_no", "line_no"])
    save_table(wordlists.replicated_size_report(spark, data_dir, times), os.path.join(out_dir, "sizes"))


def store_merged_counts(spark: SparkSession, data_dir: str, table_root: str) -> int:
    """Store the merged partial counts as a new version of a table for later merges."""
    return replace_table(batches.merge_count_batches(spark, data_dir), table_root)


def store_merged_index(spark: SparkSession, data_dir: str, table_root: str) -> int:
    """Store the merged partial indexes as a new version of a table for later merges."""
    return replace_table(batches.merge_index_batches(spark, data_dir), table_root)


def add_index_batches(spark: SparkSession, data_dir: str, root: str) -> None:
    """Add newly delivered partial indexes to the segments at ``root``, at a cost that
    follows the delivery and not the stored index."""
    IndexSegments(spark, root).add(batches.index_rows(spark, data_dir))


def refresh_stored_index(spark: SparkSession, data_dir: str, table_root: str) -> int:
    """Replace the stored index by the 'in' folder index with the batches folded in."""
    return replace_table(batches.refresh_index_with_batches(spark, data_dir), table_root)


def refresh_stored_counts(spark: SparkSession, data_dir: str, table_root: str) -> int:
    """Store corpus counts plus merged batch counts as the new cumulative table."""
    return replace_table(batches.refresh_counts_with_batches(spark, data_dir), table_root)


def upsert_file_snapshot(spark: SparkSession, data_dir: str, table_root: str) -> int:
    """Upsert the newest version of every path into a table keyed by folder and rel_path."""
    return upsert_table(folders.latest_file_versions(spark, data_dir), table_root, ["folder", "rel_path"])
