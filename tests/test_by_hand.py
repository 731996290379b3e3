"""Jobs over small made-up tables whose results are written out here."""

import os
from datetime import datetime, timedelta

import pytest

from textloom.operators.counts import top_k
from textloom.operators.shards import line_index, line_masks, shard_id_of
from textloom.plans import batches, folders, shards
from textloom.sources.textfiles import scan_shards, scan_text_dir, scan_wordlist
from textloom.streaming import jobs
from textloom.streaming.runner import stream_table

T0 = datetime(2026, 3, 1)
FILES = (
    "file_id long, folder string, rel_path string, file_name string, modified_at timestamp, "
    "ingested_at timestamp, readable boolean, size_bytes long, content string"
)


def store(spark, scratch, **tables):
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    return scratch


def version(file_id, name, day, content, folder="in", readable=True):
    at = T0 + timedelta(days=day)
    return (file_id, folder, name, name.split("/")[-1], at, at, readable, len(content), content)


@pytest.fixture()
def corpus(spark, scratch):
    rows = [
        version(1, "a.txt", 1, "old words"),
        version(2, "a.txt", 3, "Cat cat, dog\n\nend"),
        version(3, "a.txt", 2, "late and stale"),
        version(4, "b.txt", 1, "tie one"),
        version(5, "b.txt", 1, "cat dog dog\n"),
        version(5, "b.txt", 1, "cat dog dog\n"),
        version(6, "sub/c.txt", 1, "nested"),
        version(7, "d.md", 1, "not text"),
        version(8, "e.txt", 1, "locked", readable=False),
        version(9, "z.txt", 1, "dog\nend", folder="other"),
        version(10, "y.txt", 1, "", folder="empty"),
    ]
    lists = [(1, "l", 1, " DOG; "), (2, "l", 2, "end")]
    stored = [(1, 1, T0, "dog", ["b.txt", "gone.txt", None]), (2, 1, T0, "dog", ["b.txt"]), (3, 2, T0, "none", [])]
    return store(
        spark, scratch,
        text_files=(rows, FILES),
        word_lists=(lists, "entry_id long, list_name string, line_no long, raw_line string"),
        index_batches=(stored, "row_id long, batch_id long, delivered_at timestamp, word string, files array<string>"),
    )


def test_current_versions_feed_every_folder_job(spark, corpus):
    assert sorted(map(tuple, folders.folder_file_listing(spark, corpus).collect())) == [
        ("empty", "y.txt", 10, 0), ("in", "a.txt", 2, 17), ("in", "b.txt", 5, 12), ("other", "z.txt", 9, 7)
    ]
    assert sorted(map(tuple, folders.folder_word_count(spark, corpus).collect())) == [
        ("in", "Cat", 1), ("in", "cat", 1), ("in", "cat,", 1), ("in", "dog", 3), ("in", "end", 1), ("other", "dog", 1), ("other", "end", 1)
    ]


def test_unlisted_words_ignore_case_and_outer_punctuation(spark, corpus):
    assert list(map(tuple, folders.unlisted_words(spark, corpus).collect())) == [("in", "cat", 3, 2)]


def test_shared_lines_and_words_list_every_pair(spark, corpus):
    assert sorted(map(tuple, folders.folder_line_shard_overlap(spark, corpus).collect())) == [
        ("empty", "in", 0), ("empty", "other", 0), ("in", "other", 1)
    ]
    assert sorted(map(tuple, folders.folder_vocabulary_overlap(spark, corpus).collect()))[-1] == ("in", "other", 2)


def test_index_repair_makes_both_sides_equal(spark, corpus):
    changes = sorted(map(tuple, batches.stored_index_repair(spark, corpus).collect()))
    assert changes == [
        ("Cat", "a.txt", "add"), ("cat", "b.txt", "add"), ("cat,", "a.txt", "add"), ("dog", "a.txt", "add"),
        ("dog", "gone.txt", "remove"), ("end", "a.txt", "add"),
    ]


def test_shard_names_and_ids(spark):
    names = ["p_0.txt", "p_3.txt", "p_4.txt", "p_03.txt", "p_3.txt\n", "p_-1.txt", "q_3.txt", "p_3.txt.tmp", "p_.txt", "p_+3.txt", "p_ 3.txt", "p_299.txt"]
    df = spark.createDataFrame([(n,) for n in names], "file_name string")
    for n, want in ((4, {"p_0.txt": 0, "p_3.txt": 3}), (300, {"p_0.txt": 0, "p_3.txt": 3, "p_4.txt": 4, "p_299.txt": 299})):
        found = df.select("file_name", shard_id_of("file_name", "p_", n).alias("i")).where("i is not null").collect()
        assert dict(map(tuple, found)) == want


def test_large_shard_ids_are_right_or_refused(spark):
    rows = spark.createDataFrame([("f", 64, "x"), ("f", 0, "x"), ("f", 62, "x")], "shard_dir string, shard_id int, line string")
    assert line_index(rows).first().shards == [0, 62, 64]
    assert line_masks(rows.where("shard_id < 63")).first().mask == 1 | 1 << 62
    with pytest.raises(Exception, match="shard id outside"):
        line_masks(rows).collect()


def test_missing_shards_are_logged(spark, scratch, caplog):
    rows = [(i, "set", f"english_part_{s}.txt", 1, "x") for i, s in enumerate((0, 1, 3))] + [(9, "set", "notes.txt", 1, "x")]
    data = store(spark, scratch, shard_lines=(rows, "line_id long, shard_dir string, file_name string, line_no long, line string"))
    issues = shards.shard_set_validation(spark, data)
    assert sorted(map(tuple, issues.collect())) == [("set", "english_part_2.txt", "missing"), ("set", "notes.txt", "stray")]
    with caplog.at_level("WARNING"):
        assert shards.log_missing_shards(issues) == 1
    assert "set/english_part_2.txt" in caplog.text
    lines = shards.line_frequency_text_lines(spark, data).collect()
    assert {r.out_line for r in lines} == {"x: 1"}


def test_top_k_of_a_large_group(spark):
    df = spark.range(3000).selectExpr("'g' as g", "id as word", "id % 1000 as n")
    top = top_k(df, ["g"], 1200, [df.n.desc(), df.word.asc()], "word").orderBy("rank").collect()
    assert [r.rank for r in top] == list(range(1, 1201))
    assert [r.word for r in top[:4]] == [999, 1999, 2999, 998]


def test_readers_take_any_name(spark, scratch):
    folder = os.path.join(scratch, "in put+ä%20")
    os.makedirs(folder)
    for name in ("a b.txt", "c+d.txt", "e%20f.txt", "ü_0.txt"):
        with open(os.path.join(folder, name), "w") as file:
            file.write(f"{name}\nx")
    got = {r.file_name for r in scan_text_dir(spark, folder).where("text != 'x'").collect()}
    assert got == {"a b.txt", "c+d.txt", "e%20f.txt", "ü_0.txt"}
    assert scan_shards(spark, folder, "ü_", 1).count() == 2
    numbered = scan_wordlist(spark, os.path.join(folder, "c+d.txt")).orderBy("line_no").collect()
    assert [tuple(r) for r in numbered] == [("c+d.txt", 1, "c+d.txt"), ("c+d.txt", 2, "x")]


def test_streams_read_folders_and_publish_complete_hours(spark, scratch):
    rows = [version(i, f"{i}.txt", 0, "xy") for i in range(4)] + [version(9, "9.txt", 1, "later"), version(9, "9.txt", 1, "later")]
    data = store(spark, scratch, text_files=(rows, FILES), text_files_old=([(1,)], "other int"))
    state = os.path.join(scratch, "state")
    jobs.start_hourly_ingest_volume(stream_table(spark, data, "text_files"), state)
    published = jobs.hourly_ingest_volume_result(spark, state, ended=False).collect()
    assert [tuple(r)[1:] for r in published] == [(4, 0, 8)]
    assert sorted(tuple(r)[1:] for r in jobs.hourly_ingest_volume_result(spark, state).collect()) == [(1, 0, 5), (4, 0, 8)]
