"""Written outputs read back: text lines, stored tables and upserts."""

import glob
import os

from compare import rows_of_spark
from textloom.plans import batches, blocks, folders, outputs, shards
from textloom.sinks.tables import read_table_version


def _lines(folder):
    out = []
    for p in glob.glob(os.path.join(folder, "**", "part-*"), recursive=True):
        with open(p, encoding="utf-8", newline="") as f:
            text = f.read()
        assert text == "" or text.endswith("\n")
        out += text.split("\n")[:-1]
    return sorted(out)


def test_text_outputs_round_trip(spark, scratch, data_root):
    data = os.path.join(data_root, "sf0.001")
    outputs.write_word_count_outputs(spark, data, os.path.join(scratch, "wc"))
    assert _lines(os.path.join(scratch, "wc", "counts")) == sorted(
        r.line for r in blocks.word_count_text_lines(spark, data).collect()
    )
    outputs.write_folder_index_outputs(spark, data, os.path.join(scratch, "ix"))
    assert _lines(os.path.join(scratch, "ix", "index")) == sorted(
        r.line for r in folders.index_text_lines(spark, data).collect()
    )
    outputs.write_shard_index_outputs(spark, data, os.path.join(scratch, "sh"))
    got = _lines(os.path.join(scratch, "sh", "index"))
    assert got == sorted(r.out_line for r in shards.line_index_text_lines(spark, data).collect())


def test_stored_tables_and_upsert(spark, scratch, data_root):
    data = os.path.join(data_root, "sf0.001")
    root = os.path.join(scratch, "counts")
    assert outputs.store_merged_counts(spark, data, root) == 1
    merged = batches.merge_count_batches(spark, data)
    assert rows_of_spark(read_table_version(merged, root)) == rows_of_spark(merged)
    snap = os.path.join(scratch, "snapshot")
    assert outputs.upsert_file_snapshot(spark, data, snap) == 1
    assert outputs.upsert_file_snapshot(spark, data, snap) == 2
    latest = folders.latest_file_versions(spark, data)
    assert rows_of_spark(read_table_version(latest, snap)) == rows_of_spark(latest)


def test_stored_merges_and_refreshes(spark, scratch, data_root):
    data = os.path.join(data_root, "sf0.001")
    for store, job in [
        (outputs.store_merged_index, batches.merge_index_batches),
        (outputs.refresh_stored_index, batches.refresh_index_with_batches),
        (outputs.refresh_stored_counts, batches.refresh_counts_with_batches),
    ]:
        root = os.path.join(scratch, store.__name__)
        assert store(spark, data, root) == 1
        assert store(spark, data, root) == 2
        want = job(spark, data)
        assert rows_of_spark(read_table_version(want, root)) == rows_of_spark(want)


def test_missing_input_fails_fast(spark, scratch):
    import pytest
    from pyspark.errors import AnalysisException

    missing = os.path.join(scratch, "no-such-folder")
    for job in (blocks.blocked_file_word_count, folders.folder_inverted_index, shards.shard_line_index):
        with pytest.raises(AnalysisException):
            job(spark, missing).collect()
