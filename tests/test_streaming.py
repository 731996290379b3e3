"""Streaming jobs fed file by file, restarted from their checkpoint after each
arrival, compared with the batch form over everything that arrived."""

import os
import re
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from compare import rows_of_spark
from textloom.operators.counts import merge_counts, word_count
from textloom.operators.index import inverted_index
from textloom.plans.batches import latest_deliveries
from textloom.sources.files import read_files
from textloom.streaming import jobs
from textloom.streaming.runner import stream_table
from textloom.streaming.store import FOLD_AFTER, ChangeLog

T0 = datetime(2026, 3, 1)


def arrive(folder, table, n, rows, schema):
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), os.path.join(folder, f"{table}-{n:03d}.parquet"))


COUNT_SCHEMA = pa.schema([("row_id", pa.int64()), ("batch_id", pa.int64()), ("delivery_no", pa.int32()),
                          ("delivered_at", pa.timestamp("us", tz="UTC")), ("word", pa.string()), ("n", pa.int64())])


def count_row(rid, batch, delivery, hours, word, n):
    return dict(row_id=rid, batch_id=batch, delivery_no=delivery, delivered_at=T0 + timedelta(hours=hours), word=word, n=n)


def test_count_merge_replaces_redelivered_batches(spark, scratch):
    src, state = os.path.join(scratch, "src"), os.path.join(scratch, "state")
    os.makedirs(src)
    arrivals = [
        [count_row(1, 1, 1, 0, "cat", 3), count_row(2, 1, 1, 0, "dog", 1), count_row(3, 2, 1, 0, "cat", 5)],
        [count_row(4, 1, 2, 1, "cat", 4), count_row(5, 2, 1, 1, "Cat", 2)],
        [count_row(1, 1, 1, 0, "cat", 3), count_row(6, 1, 1, 2, "emu", 9), count_row(4, 1, 2, 1, "cat", 4)],
    ]
    for i, rows in enumerate(arrivals):
        arrive(src, "count_batches", i, rows, COUNT_SCHEMA)
        jobs.start_count_batch_merge(stream_table(spark, src, "count_batches"), state)
    got = rows_of_spark(jobs.count_batch_merge_result(spark, state))
    allrows = spark.read.parquet(src).dropDuplicates(["row_id"])
    want = rows_of_spark(merge_counts(latest_deliveries(allrows).selectExpr("word", "n AS count")))
    assert got == want == [("Cat", 2), ("cat", 9)]


FILE_SCHEMA = pa.schema([("file_id", pa.int64()), ("folder", pa.string()), ("rel_path", pa.string()),
                         ("file_name", pa.string()), ("modified_at", pa.timestamp("us", tz="UTC")),
                         ("ingested_at", pa.timestamp("us", tz="UTC")), ("readable", pa.bool_()),
                         ("size_bytes", pa.int64()), ("content", pa.string())])


def version(fid, rel, mod_h, ing_h, content, readable=True, folder="in"):
    return dict(file_id=fid, folder=folder, rel_path=rel, file_name=rel.split("/")[-1],
                modified_at=T0 + timedelta(hours=mod_h), ingested_at=T0 + timedelta(hours=ing_h), readable=readable,
                size_bytes=None if content is None else len(content.encode()), content=content)


def test_folder_jobs_follow_current_versions(spark, scratch):
    src, state = os.path.join(scratch, "src"), os.path.join(scratch, "state")
    os.makedirs(src)
    # Made-up file versions: edits, a late older version, copies, an
    # unreadable newer version, a nested path and a non-.txt name.
    arrivals = [
        [version(1, "a.txt", 1, 1, "red red blue"), version(2, "b.txt", 1, 1, "blue green"),
         version(3, "sub/c.txt", 1, 1, "never"), version(4, "n.md", 1, 1, "never")],
        [version(5, "a.txt", 3, 2, "red yellow"), version(2, "b.txt", 1, 1, "blue green"),
         version(6, "b.txt", 4, 2, None, readable=False)],
        [version(7, "a.txt", 2, 5, "late older"), version(8, "z.txt", 1, 5, "red", folder="other"),
         version(5, "a.txt", 3, 2, "red yellow")],
    ]
    for i, rows in enumerate(arrivals):
        arrive(src, "text_files", i, rows, FILE_SCHEMA)
        jobs.start_folder_jobs(stream_table(spark, src, "text_files"), state)
    rd = read_files(spark.read.parquet(src))
    assert rows_of_spark(jobs.folder_word_count_result(spark, state)) == rows_of_spark(
        word_count(rd, "content", by=["folder"])
    )
    assert rows_of_spark(jobs.folder_index_result(spark, state)) == rows_of_spark(
        inverted_index(rd, "file_name", "content", by=["folder"])
    )
    assert rows_of_spark(jobs.folder_word_count_result(spark, state)) == [
        ("in", "red", 1), ("in", "yellow", 1), ("other", "red", 1)
    ]


def test_streams_run_without_the_package_on_workers(scratch, data_root):
    """Workers started outside the repository must still run a streaming job."""
    import subprocess
    import sys
    import textwrap

    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    script = textwrap.dedent(f"""
        import sys
        sys.path.insert(0, {repo!r})
        from textloom.session import build_session
        from textloom.plans import streams
        spark = build_session("local[2]")
        spark.sparkContext.setCheckpointDir({scratch!r})
        print("rows", streams.streaming_count_batch_merge(spark, {os.path.join(data_root, "sf0.001")!r}).count())
    """)
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", script], cwd=scratch, env=env, capture_output=True, text=True,
                          timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    assert "rows" in done.stdout


BLOCK_SCHEMA = pa.schema([("block_id", pa.int64()), ("file_name", pa.string()), ("block_no", pa.int32()),
                          ("byte_offset", pa.int64()), ("received_at", pa.timestamp("us", tz="UTC")),
                          ("block", pa.binary())])


def test_block_counts_hold_edges_until_neighbours_arrive(spark, scratch):
    import random
    from collections import Counter

    from brute_force import tokens

    size = 8
    # Made-up file texts; multi-byte characters and long words cross block edges.
    # Two files fill their last block exactly.
    texts = {"a.txt": "red green extraordinarily blue\nжжж €€ the end", "b.txt": "x" * 30, "c.txt": "one two !",
             "one.txt": "full blk", "two.txt": "ab cdefg hij klm"}
    rnd = random.Random(2)
    rows, bid = [], 0
    for name, text in texts.items():
        data = text.encode()
        for no in range((len(data) + size - 1) // size):
            bid += 1
            row = dict(block_id=bid, file_name=name, block_no=no, byte_offset=no * size,
                       received_at=T0 + timedelta(minutes=rnd.randint(0, 100)), block=data[no * size:(no + 1) * size])
            rows.append(row)
            if rnd.random() < 0.3:
                rows.append(dict(row))
    # An older, different delivery of block 0 of a.txt arrives last; it must not count.
    rows.append(dict(block_id=999, file_name="a.txt", block_no=0, byte_offset=0, received_at=T0 - timedelta(days=1),
                     block=b"zzzzzzzz"))
    rnd.shuffle(rows)
    src, state = os.path.join(scratch, "src"), os.path.join(scratch, "state")
    os.makedirs(src)
    step = (len(rows) + 3) // 4
    for i in range(4):
        arrive(src, "file_blocks", i, rows[i * step:(i + 1) * step], BLOCK_SCHEMA)
        jobs.start_block_word_count(stream_table(spark, src, "file_blocks"), state)
    result = jobs.block_word_count_result(spark, state)
    got = {(r.file_name, r.word): r["count"] for r in result.collect()}
    want = Counter((n, w) for n, t in texts.items() for w in tokens(t))
    assert got == dict(want)
    # Copies of blocks are told by block, so words are not shuffled to find them.
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\(block_id#\d+L?, word#", plan)


def test_change_log_replaces_whole_groups(spark, scratch):
    log = ChangeLog(spark, os.path.join(scratch, "log"), "id long, word string, n long", ["id", "word"], whole="id")
    for epoch in range(FOLD_AFTER + 3):
        again = [] if epoch % 3 else [(0, "a", 1), (0, None, 2)]
        log.write(spark.createDataFrame([(epoch + 1, "a", 1), (epoch + 1, "b", 2), *again], log.schema), epoch)
        if epoch in (0, 4, FOLD_AFTER + 2):
            want = [(0, "a", 1), (0, None, 2)] + [(e + 1, w, n) for e in range(epoch + 1) for w, n in (("a", 1), ("b", 2))]
            assert sorted(map(tuple, log.read().collect()), key=str) == sorted(want, key=str)
    assert log.epochs("folded") == [FOLD_AFTER - 1]


def test_change_log_folds_old_epochs(spark, scratch):
    log = ChangeLog(spark, os.path.join(scratch, "log"), "k int, v string", ["k"])
    for epoch in range(FOLD_AFTER + 3):
        changed = spark.createDataFrame([(epoch % 5, f"e{epoch}"), (100 + epoch, "new")], log.schema)
        gone = spark.createDataFrame([(99 + epoch, "")], log.schema)
        log.write(changed, epoch, deleted=gone)
    assert log.epochs("folded") == [FOLD_AFTER - 1]
    last = FOLD_AFTER + 2
    assert rows_of_spark(log.read()) == sorted(
        [(e % 5, f"e{e}") for e in range(last - 4, last + 1)] + [(100 + last, "new")], key=repr
    )
