"""Edge cases of tokens, lines, cleaning, chunking, packing and squaring."""

from pyspark.sql import functions as F

from brute_force import chunks as ref_chunks
from textloom.functions.text import clean_entry, split_lines, tokens
from textloom.operators.chunks import chunk_text, chunk_volume
from textloom.operators.counts import distinct_count, merge_counts, word_count


def test_tokens_keep_case_punctuation_and_unicode_spaces(spark):
    df = spark.createDataFrame(
        [(1, "  Cat cat\tcat,\r\ncat"), (2, "a\x0bb\x0cc"), (3, "a\xa0b\x85c d"), (4, ""), (5, " \n\t"), (6, None)],
        "id int, text string",
    )
    got = {r.id: r.t for r in df.select("id", tokens("text").alias("t")).collect()}
    assert got[1] == ["Cat", "cat", "cat,", "cat"]
    assert got[2] == ["a", "b", "c"]
    assert got[3] == ["a\xa0b\x85c d"]
    assert got[4] == [] and got[5] == []
    counts = {r.word: r["count"] for r in word_count(df.where("id = 1")).collect()}
    assert counts == {"Cat": 1, "cat": 2, "cat,": 1}


def test_distinct_words_of_nothing_is_one_zero_row(spark):
    df = spark.createDataFrame([("",), (" \n\t",), (None,)], "text string")
    rows = distinct_count(word_count(df)).collect()
    assert [r.distinct_words for r in rows] == [0]


def test_lines_split_at_lf_only(spark):
    df = spark.createDataFrame([("x\nx\r\n\nx y\nx",), ("a\n",), ("",), (None,)], "t string")
    got = [r.l for r in df.select(split_lines("t").alias("l")).collect()]
    assert got[0] == ["x", "x\r", "", "x y", "x"]
    assert got[1] == ["a"]
    assert got[2] == [] and got[3] == []


def test_clean_entry_matches_python_strip_lower(spark):
    # Made-up word-list lines covering padding, case and special letters.
    raw = [" Uno\t", "", "DOS\r", "  ", "Árbol Alto", "uno", "ΟΔΟΣ　", "İstanbul", "Straße\xa0", " x y "]
    df = spark.createDataFrame([(r,) for r in raw], "r string")
    got = [r.c for r in df.select(clean_entry("r").alias("c")).collect()]
    assert got == [r.strip().lower() for r in raw]


def test_chunk_fixtures(spark):
    rows = [
        (1, "red green extraordinarily blue", 8, ["red ", "green ", "extraordinarily ", "blue"]),
        (2, "ab cd", 8, ["ab ", "cd"]),
        (3, "a\tb\tc\td\te f\n", 4, ["a\tb\tc\td\te f\n"]),
        (4, "", 8, []),
    ]
    for rid, text, block, want in rows:
        df = spark.createDataFrame([(rid, text)], "id long, text string")
        got = [r.chunk for r in chunk_text(df, "id", "text", block).orderBy("chunk_no").collect()]
        assert got == want, (text, got)


def test_chunks_match_rule_on_varied_text(spark):
    import random

    rnd = random.Random(7)
    alphabet = ["a", "bb", "é", "ж", "€", "𝄞", " ", " ", "\n", "\t", "\r", "xyzxyzxyz"]
    texts = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 300))) for _ in range(60)]
    texts += ["ends with space ", "no cut at all" * 3, "\n\n\n", "€" * 50]
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    for block in (1, 3, 8, 64):
        got = {}
        for r in chunk_text(df, "id", "text", block).collect():
            got.setdefault(r.id, []).append((r.chunk_no, r.chunk))
        for i, t in enumerate(texts):
            mine = [c for _, c in sorted(got.get(i, []))]
            assert mine == ref_chunks(t, block), (block, t)
            assert "".join(mine) == t


def test_chunk_volume_estimate(spark):
    df = spark.createDataFrame([(1, "ab cd")], "id long, text string")
    row = chunk_volume(chunk_text(df, "id", "text", 8), 8).collect()[0]
    assert (row.n_chunks, row.n_bytes, row.est_mib) == (2, 5, 0)
    empty = chunk_volume(chunk_text(df.where("false"), "id", "text", 8), 8).collect()[0]
    assert (empty.n_chunks, empty.n_bytes, empty.est_mib) == (0, 0, 0)


def test_merge_counts_of_split_equals_whole(spark):
    df = spark.createDataFrame([(i, f"w{i % 7} x{i % 3} w{i % 7}") for i in range(50)], "id long, text string")
    whole = {r.word: r["count"] for r in word_count(df).collect()}
    halves = merge_counts(word_count(df.where("id % 2 = 0")), word_count(df.where("id % 2 = 1")))
    assert {r.word: r["count"] for r in halves.collect()} == whole


def test_top_k_both_strategies_match_sorting(spark):
    import random

    from textloom.operators.counts import top_k

    rnd = random.Random(5)
    rows = [(g, f"w{i}", rnd.randint(1, 50)) for g in ("a", "b") for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, word string, count long")
    order = [F.col("count").desc(), F.col("word").asc()]
    for k in (10, 1500):
        got = sorted((r.g, r["rank"], r.word) for r in top_k(df, ["g"], k, order, key="word").collect())
        want = []
        for g in ("a", "b"):
            ranked = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:k]
            want += [(g, i + 1, r[1]) for i, r in enumerate(ranked)]
        assert got == sorted(want)
