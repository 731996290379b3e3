"""Jobs over ``file_blocks``: large files delivered as 16,384-byte blocks.

This is the word-count job's input: files with few or no line breaks, read
block by block.  See :mod:`textloom.operators.blocks` for how words cut by
block edges are rebuilt without ever assembling a whole file in one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.operators.blocks import (
    block_chunks,
    block_line_counts,
    block_word_counts,
    block_word_pairs,
    boundary_tokens,
    latest_blocks,
)
from textloom.operators.counts import merge_counts, top_k
from textloom.sinks.text import count_lines
from textloom.plans.sql_parts import TOKEN_RE
from textloom.sources.tables import read_table, spread

BLOCK_BYTES = 16384
TOP_WORDS = 50

# Whole file texts, rebuilt by concatenation: the plain statement of what the
# block jobs compute.
FILE_TEXT_SQL = """
lb AS (SELECT * FROM file_blocks
       QUALIFY row_number() OVER (PARTITION BY file_name, block_no ORDER BY received_at DESC, block_id DESC) = 1),
ft AS (SELECT file_name, decode(unhex(string_agg(hex(block), '' ORDER BY block_no))) AS text FROM lb GROUP BY file_name)"""


def blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest delivery of every block."""
    stored = read_table(spark, data_dir, "file_blocks")
    return spread(latest_blocks(stored), stored)


def blocked_file_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each exact token of each block-delivered file."""
    return block_word_counts(blocks(spark, data_dir))


BLOCKED_FILE_WORD_COUNT_SQL = f"""
WITH {FILE_TEXT_SQL}
SELECT file_name, word, count(*) AS count
FROM (SELECT file_name, unnest(regexp_extract_all(text, {TOKEN_RE})) AS word FROM ft) GROUP BY ALL
"""


def blocked_corpus_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each token over all block-delivered files together;
    each file is tokenized on its own."""
    return merge_counts(blocked_file_word_count(spark, data_dir))


BLOCKED_CORPUS_WORD_COUNT_SQL = f"""
WITH {FILE_TEXT_SQL}
SELECT word, count(*) AS count FROM (SELECT unnest(regexp_extract_all(text, {TOKEN_RE})) AS word FROM ft) GROUP BY ALL
"""


def blocked_file_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct tokens of each block-delivered file, 0 for a file without any."""
    counts = blocked_file_word_count(spark, data_dir).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("distinct_words")
    )
    names = read_table(spark, data_dir, "file_blocks").select("file_name").distinct()
    out = names.join(counts, "file_name", "left")
    return out.select("file_name", F.coalesce("distinct_words", F.lit(0)).cast("long").alias("distinct_words"))


BLOCKED_FILE_VOCABULARY_SQL = f"""
WITH {FILE_TEXT_SQL}
SELECT file_name, coalesce(len(list_distinct(regexp_extract_all(text, {TOKEN_RE}))), 0)::BIGINT AS distinct_words FROM ft
"""


def blocked_file_volume(spark: SparkSession, data_dir: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Blocks, exact bytes and the blocks-times-block-size MiB estimate per file.

    Only the block lengths leave the scan, never their bytes.
    """
    sizes = read_table(spark, data_dir, "file_blocks").select(
        "file_name", "block_no", "received_at", "block_id", F.octet_length("block").alias("size")
    )
    agg = latest_blocks(sizes).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_blocks"), F.sum("size").cast("long").alias("n_bytes")
    )
    return agg.withColumn("est_mib", F.floor(F.col("n_blocks") * block_bytes / F.lit(1048576)).cast("long"))


BLOCKED_FILE_VOLUME_SQL = f"""
WITH {FILE_TEXT_SQL}
SELECT file_name, count(*)::BIGINT AS n_blocks, sum(octet_length(block))::BIGINT AS n_bytes,
       (count(*) * {BLOCK_BYTES} // 1048576)::BIGINT AS est_mib FROM lb GROUP BY file_name
"""


def blocked_file_top_words(spark: SparkSession, data_dir: str, k: int = TOP_WORDS) -> DataFrame:
    """The ``k`` most frequent words of each block-delivered file."""
    ranked = top_k(
        blocked_file_word_count(spark, data_dir),
        ["file_name"],
        k,
        [F.col("count").desc(), F.col("word").asc()],
        key="word",
    )
    return ranked.select("file_name", F.col("rank").cast("int"), "word", "count")


BLOCKED_FILE_TOP_WORDS_SQL = f"""
WITH {FILE_TEXT_SQL},
c AS (SELECT file_name, word, count(*) AS count
      FROM (SELECT file_name, unnest(regexp_extract_all(text, {TOKEN_RE})) AS word FROM ft) GROUP BY ALL),
r AS (SELECT file_name, (row_number() OVER (PARTITION BY file_name ORDER BY count DESC, word ASC))::INTEGER AS rank,
             word, count FROM c)
SELECT * FROM r WHERE rank <= {TOP_WORDS}
"""


def word_count_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text lines of the word-count job: ``word: count`` per file."""
    return count_lines(blocked_file_word_count(spark, data_dir), "word", by=["file_name"])


WORD_COUNT_TEXT_LINES_SQL = f"""
WITH {FILE_TEXT_SQL}
SELECT file_name, word || ': ' || count(*)::VARCHAR AS line
FROM (SELECT file_name, unnest(regexp_extract_all(text, {TOKEN_RE})) AS word FROM ft) GROUP BY file_name, word
"""


def block_boundary_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens cut by a block edge, rebuilt whole, one row per edge they cross."""
    return boundary_tokens(blocks(spark, data_dir))


BLOCK_BOUNDARY_TOKENS_SQL = f"""
WITH {FILE_TEXT_SQL},
runs AS (SELECT file_name, regexp_extract_all(text, '[^ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+') AS rs FROM ft),
r AS (SELECT file_name, unnest(range(len(rs))) AS i, unnest(rs) AS piece FROM runs),
p AS (SELECT file_name, piece, sum(octet_length(encode(piece))) OVER (PARTITION BY file_name ORDER BY i) AS e,
             octet_length(encode(piece)) AS n FROM r),
t AS (SELECT file_name, piece AS word, e - n AS s, e FROM p WHERE regexp_matches(piece, '^[^ \\t\\n\\x0B\\f\\r]'))
SELECT file_name, unnest(range((s // {BLOCK_BYTES})::BIGINT, ((e - 1) // {BLOCK_BYTES})::BIGINT))::INTEGER AS block_no, word
FROM t WHERE (e - 1) // {BLOCK_BYTES} > s // {BLOCK_BYTES}
"""


def blocked_file_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each block-delivered file cut into chunks ending at the last space or LF
    of each block, numbered in text order."""
    return block_chunks(blocks(spark, data_dir))


BLOCKED_FILE_CHUNKS_SQL = f"""
WITH {FILE_TEXT_SQL},
p AS (SELECT file_name, regexp_extract_all(text, '[^ \\n]*[ \\n]|[^ \\n]+') AS ps FROM ft),
e AS (SELECT file_name, unnest(range(len(ps))) AS i, unnest(ps) AS piece FROM p),
s AS (SELECT file_name, i, piece,
        sum(octet_length(encode(piece))) OVER (PARTITION BY file_name ORDER BY i) AS e_byte,
        NOT (suffix(piece, ' ') OR suffix(piece, chr(10))) AS is_tail FROM e),
g AS (SELECT file_name, CASE WHEN is_tail THEN 1 ELSE 0 END AS tail, (e_byte - 1) // {BLOCK_BYTES} AS grp,
        string_agg(piece, '' ORDER BY i) AS chunk, min(i) AS first_i FROM s GROUP BY file_name, tail, grp)
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY first_i)::BIGINT AS chunk_no, chunk,
       octet_length(encode(chunk))::BIGINT AS n_bytes FROM g
"""


def blocked_file_line_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each exact LF-terminated line of each block-delivered file.

    The line-count job over one large file: lines are rebuilt across block
    edges (CR, blanks and empty lines kept), never by assembling the file.
    """
    return block_line_counts(blocks(spark, data_dir))


BLOCKED_FILE_LINE_FREQUENCY_SQL = f"""
WITH {FILE_TEXT_SQL},
l AS (SELECT file_name, unnest(CASE WHEN text = '' THEN []::VARCHAR[]
        WHEN suffix(text, chr(10)) THEN string_split(left(text, length(text) - 1), chr(10))
        ELSE string_split(text, chr(10)) END) AS line FROM ft)
SELECT file_name, line, count(*) AS count FROM l GROUP BY ALL
"""


def word_pair_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each pair of neighbouring words in each block-delivered file."""
    return block_word_pairs(blocks(spark, data_dir))


WORD_PAIR_COUNT_SQL = f"""
WITH {FILE_TEXT_SQL},
t AS (SELECT file_name, regexp_extract_all(text, {TOKEN_RE}) AS ts FROM ft),
p AS (SELECT file_name, unnest(ts[:-2]) AS word, unnest(ts[2:]) AS next_word FROM t WHERE len(ts) > 1)
SELECT file_name, word, next_word, count(*) AS count FROM p GROUP BY ALL
"""
