"""Physical plans: no Python in the hot path, partial aggregation before the
exchange, pruned scans, no payload shuffle when choosing versions."""

import os
import re

from textloom.plans import blocks, folders, search, shards
from textloom.sources.files import read_files
from textloom.sources.latest import latest_rows


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_word_count_is_jvm_only_with_partial_aggregation(spark, data_root):
    df = folders.corpus_word_count(spark, os.path.join(data_root, "sf0.01"))
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("HashAggregate") >= 2


def test_listing_never_reads_content(spark, data_root):
    df = folders.folder_file_listing(spark, os.path.join(data_root, "sf0.01"))
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "content" not in plan


def test_few_stale_versions_never_move_content(spark, data_root):
    df = read_files(folders.text_files(spark, os.path.join(data_root, "sf0.01")))
    _narrow_below_exchanges(_plan(df))


def test_many_stale_versions_never_move_content(spark, scratch):
    path = os.path.join(scratch, "t")
    spark.range(0, 40_000, 1, 8).selectExpr("id % 30000 as k", "id as v", "repeat('x', 50) as content").write.parquet(path)
    df = latest_rows(spark.read.parquet(path), ["k"], ["v"], list_bytes=5_000)
    assert df.agg({"v": "sum"}).first()[0] == sum(range(10_000, 40_000)) and df.count() == 30_000
    plan = _plan(df)
    assert "Union" in plan
    _narrow_below_exchanges(plan)


def _narrow_below_exchanges(plan):
    assert "BroadcastHashJoin" in plan and "_skipped" in plan
    # Below an exchange only narrow columns are read.
    depth = None
    for line in plan.splitlines():
        at = len(line) - len(line.lstrip(" :+-"))
        if depth is not None and at <= depth:
            depth = None
        if "Exchange" in line and depth is None:
            depth = at
        if depth is not None:
            assert "content" not in line.split("Location")[0]


def test_hot_line_folds_before_shuffle(spark, data_root):
    df = shards.shard_line_index(spark, os.path.join(data_root, "sf0.01"))
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "HashAggregate" in plan and "Window" not in plan


def test_block_plan_has_no_python(spark, data_root):
    df = blocks.blocked_file_word_count(spark, os.path.join(data_root, "sf0.01"))
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "Python" not in plan


def test_unlisted_words_are_not_kept_by_file(spark, data_root):
    plan = folders.unlisted_words(spark, os.path.join(data_root, "sf0.01"))._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Aggregate [" in line and "file_name" in line]


def test_packing_splits_each_text_once(spark, data_root):
    plan = folders.pack_file_words(spark, os.path.join(data_root, "sf0.01"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all") == 1


def test_spelling_reads_the_texts_once(spark, data_root):
    plan = search.spelling_suggestions(spark, os.path.join(data_root, "sf0.01"))._jdf.queryExecution().optimizedPlan().toString()
    assert "content" not in plan


def test_word_pairs_are_shuffled_once(spark, data_root):
    plan = _plan(blocks.word_pair_count(spark, os.path.join(data_root, "sf0.01")))
    assert len(re.findall(r"Exchange hashpartitioning\(file_name#\d+, [^,]+, [^,]+, \d+\)", plan)) == 1
