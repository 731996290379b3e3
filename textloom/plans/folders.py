"""Jobs over ``text_files``: one row per file version seen in an input folder.

Every job starts from :func:`textloom.sources.files.read_files` (the current
version of each direct, readable ``.txt`` child) or from
:func:`~textloom.sources.files.current_versions`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.functions.text import bare_word, split_lines, tokens
from textloom.operators.chunks import chunk_array, chunk_text
from textloom.operators.counts import distinct_count, top_k, value_count, word_count
from textloom.operators.index import documents_with_all, inverted_index, word_doc_pairs
from textloom.operators.prepare import pack_tokens
from textloom.operators.tokens import lines, tokenize
from textloom.plans.sql_parts import CURRENT_FILES, LINES_OF_CONTENT, TOKENS_OF_CONTENT
from textloom.sinks.text import index_lines
from textloom.sources.files import PATH_KEY, current_versions, read_files, skip_reason
from textloom.sources.latest import latest_rows, sent_if_few
from textloom.sources.tables import read_table, spread

CHUNK_BYTES = 256
PACK_WIDTH = 10
TOP_WORDS = 100


def text_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_files")


def read_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current version of every file a folder job reads."""
    stored = text_files(spark, data_dir)
    return spread(read_files(stored), stored)


# ---------------------------------------------------------------- listing


def folder_file_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The files each folder job reads, with their current id and size; the
    content column is never scanned."""
    return read_files(text_files(spark, data_dir)).select("folder", "file_name", "file_id", "size_bytes")


FOLDER_FILE_LISTING_SQL = f"""
WITH {CURRENT_FILES}
SELECT folder, file_name, file_id, size_bytes FROM rd
"""


def skipped_files_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current paths a folder job leaves out, with the first reason that applies:
    nested, not_txt or unreadable."""
    cur = current_versions(text_files(spark, data_dir))
    return cur.select(*PATH_KEY, "file_id", skip_reason().alias("reason")).where(F.col("reason").isNotNull())


SKIPPED_FILES_REPORT_SQL = f"""
WITH {CURRENT_FILES}
SELECT folder, rel_path, file_id,
  CASE WHEN strpos(rel_path, '/') > 0 THEN 'nested'
       WHEN NOT suffix(file_name, '.txt') THEN 'not_txt'
       ELSE 'unreadable' END AS reason
FROM cur
WHERE strpos(rel_path, '/') > 0 OR NOT suffix(file_name, '.txt') OR NOT readable
"""


def latest_file_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot of every path at its newest version, with its number of versions.

    Only the narrow key columns are read; copies fold in a first distinct,
    and each path's winner is a max over a struct ordered by modification
    time then id.
    """
    tf = text_files(spark, data_dir)
    versions = tf.select(*PATH_KEY, "file_id", "modified_at", "ingested_at", "readable").distinct()
    snap = versions.groupBy(*PATH_KEY).agg(
        F.max(F.struct("modified_at", "file_id", "ingested_at", "readable")).alias("v"),
        F.count(F.lit(1)).alias("n_versions"),
    )
    return snap.select(
        *PATH_KEY, "v.file_id", "v.modified_at", "v.ingested_at", "v.readable", "n_versions"
    )


LATEST_FILE_VERSIONS_SQL = f"""
WITH {CURRENT_FILES},
counts AS (SELECT folder, rel_path, count(DISTINCT file_id) AS n_versions FROM versions GROUP BY ALL)
SELECT c.folder, c.rel_path, c.file_id, c.modified_at, c.ingested_at, c.readable, n.n_versions
FROM cur c JOIN counts n USING (folder, rel_path)
"""


def stale_versions_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions superseded by a newer one; ``late`` flags those that arrived
    after the current version, which a last-arrival-wins load would keep."""
    tf = text_files(spark, data_dir)
    versions = tf.select("file_id", *PATH_KEY, "modified_at", "ingested_at").dropDuplicates(["file_id"])
    latest = versions.groupBy(*PATH_KEY).agg(F.max(F.struct("modified_at", "file_id", "ingested_at")).alias("v"))
    joined = versions.join(latest, PATH_KEY)
    return joined.where(F.col("file_id") != F.col("v.file_id")).select(
        "file_id",
        *PATH_KEY,
        "modified_at",
        "ingested_at",
        (F.col("ingested_at") > F.col("v.ingested_at")).alias("late"),
    )


STALE_VERSIONS_REPORT_SQL = f"""
WITH {CURRENT_FILES}
SELECT v.file_id, v.folder, v.rel_path, v.modified_at, v.ingested_at, v.ingested_at > c.ingested_at AS late
FROM versions v JOIN cur c USING (folder, rel_path)
WHERE v.file_id <> c.file_id
"""


# ---------------------------------------------------------------- tokens and counts


def file_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every token of every read file with its 0-based position."""
    return tokenize(read_current(spark, data_dir), "content", keep=["file_id"])


FILE_TOKENS_SQL = f"""
WITH {CURRENT_FILES},
t AS (SELECT file_id, {TOKENS_OF_CONTENT} AS toks FROM rd)
SELECT file_id, unnest(range(len(toks)))::BIGINT AS pos, unnest(toks) AS word FROM t
"""


def corpus_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each exact token over every read file of every folder."""
    return word_count(read_current(spark, data_dir), "content")


CORPUS_WORD_COUNT_SQL = f"""
WITH {CURRENT_FILES}
SELECT word, count(*) AS count FROM (SELECT unnest({TOKENS_OF_CONTENT}) AS word FROM rd) GROUP BY word
"""


def corpus_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: the number of distinct exact tokens over all read files."""
    return distinct_count(corpus_word_count(spark, data_dir))


CORPUS_VOCABULARY_SIZE_SQL = f"""
WITH {CURRENT_FILES}
SELECT count(DISTINCT word) AS distinct_words FROM (SELECT unnest({TOKENS_OF_CONTENT}) AS word FROM rd)
"""


def folder_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each exact token per folder."""
    return word_count(read_current(spark, data_dir), "content", by=["folder"])


FOLDER_WORD_COUNT_SQL = f"""
WITH {CURRENT_FILES}
SELECT folder, word, count(*) AS count
FROM (SELECT folder, unnest({TOKENS_OF_CONTENT}) AS word FROM rd) GROUP BY folder, word
"""


def lowercase_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each token after full Unicode lower-casing, so case no
    longer splits a word; punctuation still does."""
    rd = read_current(spark, data_dir)
    toks = rd.select(F.explode(tokens("content")).alias("word")).select(F.lower("word").alias("word"))
    return value_count(toks, "word")


def file_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each exact token within each read file."""
    return word_count(read_current(spark, data_dir), "content", by=["folder", "file_name"])


FILE_TERM_COUNTS_SQL = f"""
WITH {CURRENT_FILES}
SELECT folder, file_name, word, count(*) AS count
FROM (SELECT folder, file_name, unnest({TOKENS_OF_CONTENT}) AS word FROM rd) GROUP BY ALL
"""


def folder_top_words(spark: SparkSession, data_dir: str, k: int = TOP_WORDS) -> DataFrame:
    """The ``k`` most frequent words of each folder, ties by word in code-point order."""
    counts = folder_word_count(spark, data_dir)
    ranked = top_k(counts, ["folder"], k, [F.col("count").desc(), F.col("word").asc()], key="word")
    return ranked.select("folder", F.col("rank").cast("int"), "word", "count")


FOLDER_TOP_WORDS_SQL = f"""
WITH {CURRENT_FILES},
c AS (SELECT folder, word, count(*) AS count
      FROM (SELECT folder, unnest({TOKENS_OF_CONTENT}) AS word FROM rd) GROUP BY folder, word),
r AS (SELECT folder, (row_number() OVER (PARTITION BY folder ORDER BY count DESC, word ASC))::INTEGER AS rank,
             word, count FROM c)
SELECT * FROM r WHERE rank <= {TOP_WORDS}
"""


def document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of read files of each folder holding each word."""
    pairs = word_doc_pairs(read_current(spark, data_dir), "file_name", "content", by=["folder"])
    return pairs.groupBy("folder", "word").agg(F.count(F.lit(1)).alias("n_files"))


DOCUMENT_FREQUENCY_SQL = f"""
WITH {CURRENT_FILES}
SELECT folder, word, count(DISTINCT file_name) AS n_files
FROM (SELECT folder, file_name, unnest({TOKENS_OF_CONTENT}) AS word FROM rd) GROUP BY folder, word
"""


def file_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes, tokens, distinct tokens and lines of each read file, computed
    within each row (no shuffle beyond choosing versions)."""
    rd = read_current(spark, data_dir)
    text = F.coalesce(F.col("content"), F.lit(""))
    toks = tokens(text)
    return rd.select(
        "folder",
        "file_name",
        F.octet_length(text).cast("long").alias("n_bytes"),
        F.size(toks).cast("long").alias("n_tokens"),
        F.size(F.array_distinct(toks)).cast("long").alias("distinct_words"),
        F.size(split_lines(text)).cast("long").alias("n_lines"),
    )


FILE_STATS_SQL = f"""
WITH {CURRENT_FILES}
SELECT folder, file_name,
  coalesce(octet_length(encode(content)), 0)::BIGINT AS n_bytes,
  coalesce(len({TOKENS_OF_CONTENT}), 0)::BIGINT AS n_tokens,
  coalesce(len(list_distinct({TOKENS_OF_CONTENT})), 0)::BIGINT AS distinct_words,
  len({LINES_OF_CONTENT})::BIGINT AS n_lines
FROM rd
"""


def folder_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files, bytes and tokens read from each folder; folders with no read
    file report zeros."""
    tf = text_files(spark, data_dir)
    rd = read_files(tf)
    text = F.coalesce(F.col("content"), F.lit(""))
    per_folder = rd.groupBy("folder").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum(F.octet_length(text)).cast("long").alias("n_bytes"),
        F.sum(F.size(tokens(text))).cast("long").alias("n_tokens"),
    )
    folders = tf.select("folder").distinct()
    out = folders.join(per_folder, "folder", "left")
    return out.select("folder", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("n_files", "n_bytes", "n_tokens")])


FOLDER_VOLUME_SQL = f"""
WITH {CURRENT_FILES},
v AS (SELECT folder, count(*) AS n_files, sum(octet_length(encode(coalesce(content, '')))) AS n_bytes,
             sum(coalesce(len({TOKENS_OF_CONTENT}), 0)) AS n_tokens FROM rd GROUP BY folder)
SELECT f.folder, coalesce(n_files, 0)::BIGINT AS n_files, coalesce(n_bytes, 0)::BIGINT AS n_bytes,
       coalesce(n_tokens, 0)::BIGINT AS n_tokens
FROM (SELECT DISTINCT folder FROM text_files) f LEFT JOIN v USING (folder)
"""


def _shared_values(tf: DataFrame, folder_values: DataFrame, value: str, out: str) -> DataFrame:
    """(folder_a, folder_b, out): distinct values that each pair of folders shares.

    ``folder_values`` holds distinct (folder, value).  Pairs are never formed
    per value: values are counted per distinct set of folders holding them
    (few, however many values there are), and only those counts are expanded
    into pairs.  The set of all folders joins in with a count of zero, so every
    pair of folders in the table appears.
    """
    sets = folder_values.groupBy(value).agg(F.sort_array(F.collect_list("folder")).alias("fs"))
    per_set = sets.groupBy("fs").agg(F.count(F.lit(1)).alias("n"))
    everywhere = tf.agg(F.sort_array(F.collect_set("folder")).alias("fs"), F.lit(0).cast("long").alias("n"))
    # One row for each folder of a set first, so that a long list expands in many tasks.
    firsts = per_set.unionByName(everywhere).select("n", "fs", F.posexplode("fs").alias("i", "folder_a"))
    pairs = firsts.select("folder_a", F.explode(F.expr("slice(fs, i + 2, size(fs))")).alias("folder_b"), "n")
    return pairs.groupBy("folder_a", "folder_b").agg(F.sum("n").cast("long").alias(out))


def folder_vocabulary_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct words shared by each pair of folders."""
    tf = text_files(spark, data_dir)
    words = read_files(tf).select("folder", F.explode(tokens("content")).alias("word")).distinct()
    return _shared_values(tf, words, "word", "shared_words")


FOLDER_VOCABULARY_OVERLAP_SQL = f"""
WITH {CURRENT_FILES},
fw AS (SELECT DISTINCT folder, unnest({TOKENS_OF_CONTENT}) AS word FROM rd),
f AS (SELECT DISTINCT folder FROM text_files)
SELECT a.folder AS folder_a, b.folder AS folder_b,
  (SELECT count(*) FROM fw x JOIN fw y ON x.word = y.word WHERE x.folder = a.folder AND y.folder = b.folder)::BIGINT
    AS shared_words
FROM f a JOIN f b ON a.folder < b.folder
"""


# ---------------------------------------------------------------- indexes


def folder_inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each folder and exact token, the sorted distinct read files holding it."""
    return inverted_index(read_current(spark, data_dir), "file_name", "content", by=["folder"])


FOLDER_INVERTED_INDEX_SQL = f"""
WITH {CURRENT_FILES}
SELECT folder, word, list_sort(list(DISTINCT file_name)) AS files
FROM (SELECT folder, file_name, unnest({TOKENS_OF_CONTENT}) AS word FROM rd) GROUP BY folder, word
"""


def index_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text lines of the folder index: ``word: [a.txt b.txt ]``."""
    return index_lines(folder_inverted_index(spark, data_dir), by=["folder"])


INDEX_TEXT_LINES_SQL = f"""
WITH {CURRENT_FILES},
idx AS (SELECT folder, word, list_sort(list(DISTINCT file_name)) AS files
        FROM (SELECT folder, file_name, unnest({TOKENS_OF_CONTENT}) AS word FROM rd) GROUP BY folder, word)
SELECT folder, word || ': [' || array_to_string(list_transform(files, lambda f: f || ' '), '') || ']' AS line FROM idx
"""


def search_terms_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words ranked 10th and 20th in the corpus word count."""
    ranked = top_k(
        corpus_word_count(spark, data_dir), [], 20, [F.col("count").desc(), F.col("word").asc()], key="word"
    )
    return ranked.where(F.col("rank").isin(10, 20)).select("word")


def index_search_all_terms(spark: SparkSession, data_dir: str, terms: Sequence[str] | None = None) -> DataFrame:
    """Read files of each folder that hold every query term exactly.

    With no terms given, the terms are the corpus words ranked 10th and
    20th, found by Spark from the same tables.
    """
    if terms is None:
        term_df = search_terms_default(spark, data_dir)
    else:
        if not terms:
            raise ValueError("terms must not be empty")
        term_df = spark.createDataFrame([(t,) for t in sorted(set(terms))], "word string")
    pairs = word_doc_pairs(read_current(spark, data_dir), "file_name", "content", by=["folder"])
    return documents_with_all(pairs, term_df, ["folder", "file_name"])


INDEX_SEARCH_ALL_TERMS_SQL = f"""
WITH {CURRENT_FILES},
toks AS (SELECT folder, file_name, unnest({TOKENS_OF_CONTENT}) AS word FROM rd),
c AS (SELECT word, count(*) AS n FROM toks GROUP BY word),
terms AS (SELECT word FROM (SELECT word, row_number() OVER (ORDER BY n DESC, word ASC) AS r FROM c) WHERE r IN (10, 20))
SELECT folder, file_name FROM (SELECT DISTINCT folder, file_name, word FROM toks WHERE word IN (SELECT word FROM terms))
GROUP BY folder, file_name HAVING count(*) = (SELECT count(*) FROM terms)
"""


# ---------------------------------------------------------------- lines


def file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every LF-terminated line of every read file, numbered from 1."""
    return lines(read_current(spark, data_dir), "content", keep=["file_id"])


FILE_LINES_SQL = f"""
WITH {CURRENT_FILES},
l AS (SELECT file_id, {LINES_OF_CONTENT} AS ls FROM rd)
SELECT file_id, (unnest(range(len(ls))) + 1)::BIGINT AS line_no, unnest(ls) AS line FROM l
"""


def folder_line_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each exact line per folder."""
    ls = lines(read_current(spark, data_dir), "content", keep=["folder"], with_no=False)
    return value_count(ls, "line", by=["folder"])


FOLDER_LINE_FREQUENCY_SQL = f"""
WITH {CURRENT_FILES}
SELECT folder, line, count(*) AS count
FROM (SELECT folder, unnest({LINES_OF_CONTENT}) AS line FROM rd) GROUP BY folder, line
"""


def folder_line_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and distinct lines per folder with at least one read file."""
    rd = read_current(spark, data_dir)
    freq = value_count(lines(rd, "content", keep=["folder"], with_no=False), "line", by=["folder"])
    totals = freq.groupBy("folder").agg(
        F.sum("count").cast("long").alias("n_lines"), F.count(F.lit(1)).alias("distinct_lines")
    )
    folders = rd.select("folder").distinct()
    out = folders.join(totals, "folder", "left")
    return out.select(
        "folder",
        F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce("distinct_lines", F.lit(0)).cast("long").alias("distinct_lines"),
    )


FOLDER_LINE_TOTALS_SQL = f"""
WITH {CURRENT_FILES},
l AS (SELECT folder, unnest({LINES_OF_CONTENT}) AS line FROM rd),
t AS (SELECT folder, count(*) AS n_lines, count(DISTINCT line) AS distinct_lines FROM l GROUP BY folder)
SELECT f.folder, coalesce(n_lines, 0)::BIGINT AS n_lines, coalesce(distinct_lines, 0)::BIGINT AS distinct_lines
FROM (SELECT DISTINCT folder FROM rd) f LEFT JOIN t USING (folder)
"""


# ---------------------------------------------------------------- chunks and packing


def text_chunks(spark: SparkSession, data_dir: str, block_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Each read file cut into chunks of about ``block_bytes`` at spaces and LFs."""
    return chunk_text(read_current(spark, data_dir), "file_id", "content", block_bytes)


TEXT_CHUNKS_SQL = f"""
WITH {CURRENT_FILES},
p AS (SELECT file_id, regexp_extract_all(content, '[^ \\n]*[ \\n]|[^ \\n]+') AS ps FROM rd),
e AS (SELECT file_id, unnest(range(len(ps))) AS i, unnest(ps) AS piece FROM p),
s AS (SELECT file_id, i, piece,
        sum(octet_length(encode(piece))) OVER (PARTITION BY file_id ORDER BY i) AS e_byte,
        NOT (suffix(piece, ' ') OR suffix(piece, chr(10))) AS is_tail FROM e),
g AS (SELECT file_id, CASE WHEN is_tail THEN 1 ELSE 0 END AS tail, (e_byte - 1) // {CHUNK_BYTES} AS grp,
        string_agg(piece, '' ORDER BY i) AS chunk, min(i) AS first_i FROM s GROUP BY file_id, tail, grp)
SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY first_i)::BIGINT AS chunk_no, chunk FROM g
"""


def chunk_volume(spark: SparkSession, data_dir: str, block_bytes: int = CHUNK_BYTES) -> DataFrame:
    """One row: chunks, bytes and the chunk-count MiB estimate of the chunking.

    Chunks are counted per file without materialising them as rows.
    """
    rd = read_current(spark, data_dir)
    agg = rd.agg(
        F.coalesce(F.sum(F.size(chunk_array(F.col("content"), block_bytes))), F.lit(0)).cast("long").alias("n_chunks"),
        F.coalesce(F.sum(F.octet_length("content")), F.lit(0)).cast("long").alias("n_bytes"),
    )
    return agg.withColumn("est_mib", F.floor(F.col("n_chunks") * block_bytes / F.lit(1048576)).cast("long"))


CHUNK_VOLUME_SQL = TEXT_CHUNKS_SQL.replace(
    "SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY first_i)::BIGINT AS chunk_no, chunk FROM g",
    f"SELECT count(*)::BIGINT AS n_chunks, coalesce(sum(octet_length(encode(chunk))), 0)::BIGINT AS n_bytes, "
    f"(count(*) * {CHUNK_BYTES} // 1048576)::BIGINT AS est_mib FROM g",
)


def pack_file_words(spark: SparkSession, data_dir: str, n: int = PACK_WIDTH) -> DataFrame:
    """Each read file's tokens re-packed ``n`` to a line."""
    return pack_tokens(read_current(spark, data_dir), "file_id", "content", n)


PACK_FILE_WORDS_SQL = f"""
WITH {CURRENT_FILES},
t AS (SELECT file_id, {TOKENS_OF_CONTENT} AS toks FROM rd WHERE len({TOKENS_OF_CONTENT}) > 0),
k AS (SELECT file_id, toks, unnest(range((len(toks) + {PACK_WIDTH} - 1) // {PACK_WIDTH})) AS k FROM t)
SELECT file_id, (k + 1)::BIGINT AS line_no,
       array_to_string(toks[k * {PACK_WIDTH} + 1 : k * {PACK_WIDTH} + {PACK_WIDTH}], ' ') AS line FROM k
"""


# ---------------------------------------------------------------- version changes


def version_word_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words gained and lost between the previous and the current version of
    each path that has two or more versions.

    The two versions of each path are found on narrow key columns; their
    distinct tokens are then tagged and compared in one aggregation keyed by
    (path, word), with no join of token sets.
    """
    tf = text_files(spark, data_dir)
    versions = tf.select(*PATH_KEY, "file_id", "modified_at").distinct()
    order = F.struct("modified_at", "file_id")
    latest = versions.groupBy(*PATH_KEY).agg(F.max(order).alias("cur"), F.count(F.lit(1)).alias("n"))
    prev = (
        versions.join(latest.where(F.col("n") >= 2), PATH_KEY)
        .where(order < F.col("cur"))
        .groupBy(*PATH_KEY)
        .agg(F.max(order).alias("prev"), F.first("cur").alias("cur"))
    )
    pick = prev.select(
        *PATH_KEY,
        F.explode(F.array(
            F.struct(F.col("cur.file_id").alias("file_id"), F.lit(1).alias("side")),
            F.struct(F.col("prev.file_id").alias("file_id"), F.lit(2).alias("side")),
        )).alias("v"),
    ).select(*PATH_KEY, "v.file_id", "v.side")
    # Few paths are edited, so the other files are left out where they are read.
    docs = latest_rows(tf.select("file_id", "readable", "content"), ["file_id"])
    text = F.when(F.col("readable"), F.col("content"))
    picked = docs.join(sent_if_few(pick), "file_id")
    words = picked.select(*PATH_KEY, "side", F.explode(tokens(text)).alias("word")).distinct()
    flags = words.groupBy(*PATH_KEY, "word").agg(F.bit_or(F.col("side")).alias("sides"))
    return flags.where(F.col("sides") != 3).select(
        *PATH_KEY, "word", F.when(F.col("sides") == 1, F.lit("added")).otherwise(F.lit("removed")).alias("change")
    )


VERSION_WORD_DELTA_SQL = f"""
WITH versions AS (SELECT DISTINCT * FROM text_files),
r AS (SELECT *, row_number() OVER (PARTITION BY folder, rel_path ORDER BY modified_at DESC, file_id DESC) AS rk,
             count(*) OVER (PARTITION BY folder, rel_path) AS n FROM versions),
two AS (SELECT folder, rel_path, rk, CASE WHEN readable THEN content END AS content FROM r WHERE n >= 2 AND rk <= 2),
w AS (SELECT DISTINCT folder, rel_path, rk, unnest({TOKENS_OF_CONTENT}) AS word FROM two)
SELECT folder, rel_path, word, CASE WHEN max(rk) = 1 THEN 'added' ELSE 'removed' END AS change
FROM w GROUP BY folder, rel_path, word HAVING count(*) = 1
"""


def folder_line_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each exact line of each folder's read files with every file holding it.

    The line-level counterpart of the word index: which documents repeat a
    given line (boilerplate, copied passages).  One row per line and file, since
    nearly every file holds the empty line.
    """
    ls = lines(read_current(spark, data_dir), "content", keep=["folder", "file_name"], with_no=False)
    return ls.select("folder", "line", "file_name").distinct()


FOLDER_LINE_INDEX_SQL = f"""
WITH {CURRENT_FILES}
SELECT DISTINCT folder, unnest({LINES_OF_CONTENT}) AS line, file_name FROM rd
"""


def folder_line_shard_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct lines shared by each pair of folders, a measure of copied text."""
    tf = text_files(spark, data_dir)
    found = lines(read_files(tf), "content", keep=["folder"], with_no=False).select("folder", "line").distinct()
    return _shared_values(tf, found, "line", "shared_lines")


FOLDER_LINE_SHARD_OVERLAP_SQL = f"""
WITH {CURRENT_FILES},
fl AS (SELECT DISTINCT folder, unnest({LINES_OF_CONTENT}) AS line FROM rd),
f AS (SELECT DISTINCT folder FROM text_files)
SELECT a.folder AS folder_a, b.folder AS folder_b,
  (SELECT count(*) FROM fl x JOIN fl y ON x.line = y.line WHERE x.folder = a.folder AND y.folder = b.folder)::BIGINT
    AS shared_lines
FROM f a JOIN f b ON a.folder < b.folder
"""


def folder_word_file_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The folder index as distinct (folder, word, file_name) rows, for words
    held by too many files for one row."""
    return word_doc_pairs(read_current(spark, data_dir), "file_name", "content", by=["folder"])


FOLDER_WORD_FILE_PAIRS_SQL = f"""
WITH {CURRENT_FILES}
SELECT DISTINCT folder, unnest({TOKENS_OF_CONTENT}) AS word, file_name FROM rd
"""


def file_word_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """How characteristic each word is of each read file: its count there, times
    the logarithm of how rare files with it are in the folder."""
    rd = read_current(spark, data_dir)
    in_file = word_count(rd, "content", by=["folder", "file_name"])
    holding = in_file.groupBy("folder", "word").agg(F.count(F.lit(1)).alias("d"))
    folders = rd.groupBy("folder").agg(F.count(F.lit(1)).alias("n"))
    rated = in_file.join(holding, ["folder", "word"]).join(folders, "folder")
    return rated.select("folder", "file_name", "word", (F.col("count") * F.ln(F.col("n") / F.col("d"))).alias("weight"))


FILE_WORD_WEIGHTS_SQL = f"""
WITH {CURRENT_FILES},
t AS (SELECT folder, file_name, word, count(*) AS c
      FROM (SELECT folder, file_name, unnest({TOKENS_OF_CONTENT}) AS word FROM rd) GROUP BY ALL),
n AS (SELECT folder, count(*) AS n FROM rd GROUP BY folder)
SELECT folder, file_name, word, c * ln(n / count(*) OVER (PARTITION BY folder, word)) AS weight FROM t JOIN n USING (folder)
"""


def listed_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct words of all source word lists, in lower case and without outer punctuation."""
    raw = read_table(spark, data_dir, "word_lists").select(F.explode(tokens("raw_line")).alias("word"))
    return raw.select(bare_word("word").alias("word")).where("word != ''").distinct()


def unlisted_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary check: words of each folder's read files that no source word
    list holds, whatever their case and outer punctuation."""
    # Each file is one row, so its distinct words are found there, and tasks keep
    # counts by word instead of by word and file.
    words = read_current(spark, data_dir).select("folder", F.transform(tokens("content"), bare_word).alias("_w"))
    once = [F.transform(w, lambda x: F.struct(x.alias("word"), n.alias("n"), f.alias("f"))) for w, n, f in [
        (F.col("_w"), F.lit(1), F.lit(0)), (F.array_distinct("_w"), F.lit(0), F.lit(1))
    ]]
    found = words.select("folder", F.inline(F.concat(*once))).where("word != ''").groupBy("folder", "word").agg(
        F.sum("n").alias("count"), F.sum("f").alias("n_files")
    )
    return found.join(listed_words(spark, data_dir), "word", "left_anti").select(*found.columns)
