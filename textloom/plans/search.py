"""Searching the read files of input folders: word positions, phrases and
ranked answers to several words."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.functions.text import clean_entry, tokens
from textloom.operators.counts import top_k, word_count
from textloom.operators.positions import phrase_places, phrase_runs, position_index, word_positions
from textloom.operators.spelling import one_letter_apart
from textloom.plans.folders import corpus_word_count, listed_words, read_current, unlisted_words
from textloom.plans.sql_parts import CURRENT_FILES, TOKEN_RE, TOKENS_OF_CONTENT
from textloom.session import stored
from textloom.sources.tables import read_table

DOC = ["folder", "file_name"]
DEFAULT_RANKS = (100, 200, 300)
BEST = 10


def file_word_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ascending places of each word among the tokens of each read file."""
    found = word_positions(read_current(spark, data_dir), DOC, "content")
    return found.select("folder", "word", "file_name", "positions")


FILE_WORD_POSITIONS_SQL = f"""
WITH {CURRENT_FILES},
t AS (SELECT folder, file_name, {TOKENS_OF_CONTENT} AS toks FROM rd),
p AS (SELECT folder, file_name, unnest(range(len(toks))) AS pos, unnest(toks) AS word FROM t)
SELECT folder, word, file_name, list(pos ORDER BY pos) AS positions FROM p GROUP BY ALL
"""


def listed_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned word list entries of two or more tokens, joined by single spaces."""
    parts = read_table(spark, data_dir, "word_lists").select(tokens(clean_entry("raw_line")).alias("t"))
    return parts.where(F.size("t") > 1).select(F.array_join("t", " ").alias("phrase")).distinct()


def folder_phrase_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every place in the read files where a phrase of the source word lists stands."""
    runs = stored(phrase_runs(listed_phrases(spark, data_dir)), "phrases")
    return phrase_places(position_index(read_current(spark, data_dir), DOC, "content", runs), runs, DOC)


FOLDER_PHRASE_SEARCH_SQL = rf"""
WITH {CURRENT_FILES},
e AS (SELECT regexp_extract_all(lower(trim(raw_line,
        chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)
        ||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)
        ||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))), {TOKEN_RE}) AS p FROM word_lists),
ph AS (SELECT DISTINCT p, len(p) AS k FROM e WHERE len(p) > 1),
t AS (SELECT folder, file_name, {TOKENS_OF_CONTENT} AS toks FROM rd),
w AS (SELECT folder, file_name, i AS pos, toks[i + 1 : i + k] AS p
      FROM t, (SELECT DISTINCT k FROM ph), unnest(range(len(toks) - k + 1)) AS r(i))
SELECT folder, file_name, pos, array_to_string(p, ' ') AS phrase FROM w JOIN ph USING (p)
"""


def index_search_ranked(spark: SparkSession, data_dir: str, terms: Sequence[str] | None = None, k: int = BEST) -> DataFrame:
    """The ``k`` files of each folder that best answer a search for ``terms``.

    A word weighs more the more often a file holds it and the fewer files of
    the folder do.  Without terms, the words ranked 100th, 200th and 300th in
    the whole corpus are searched for.
    """
    if terms is None:
        order = [F.desc("count"), F.asc("word")]
        ranked = top_k(corpus_word_count(spark, data_dir), [], max(DEFAULT_RANKS), order, "word")
        wanted = ranked.where(F.col("rank").isin(*DEFAULT_RANKS)).select("word")
    else:
        wanted = spark.createDataFrame([(t,) for t in set(terms)], "word string")
    files = read_current(spark, data_dir)
    held = word_count(files, "content", by=DOC).join(F.broadcast(wanted), "word", "left_semi")
    holding = held.groupBy("folder", "word").agg(F.count(F.lit(1)).alias("d"))
    sizes = files.groupBy("folder").agg(F.count(F.lit(1)).alias("n"))
    weight = F.col("count") * F.ln(F.col("n") / F.col("d"))
    rated = held.join(holding, ["folder", "word"]).join(sizes, "folder").groupBy(*DOC).agg(F.round(F.sum(weight), 6).alias("score"))
    best = top_k(rated.where("score > 0"), ["folder"], k, [F.desc("score"), F.asc("file_name")], "file_name")
    return best.select("folder", "rank", "file_name", "score")


INDEX_SEARCH_RANKED_SQL = f"""
WITH {CURRENT_FILES},
t AS (SELECT folder, file_name, word, count(*) AS c
      FROM (SELECT folder, file_name, unnest({TOKENS_OF_CONTENT}) AS word FROM rd) GROUP BY ALL),
q AS (SELECT word FROM (SELECT word, row_number() OVER (ORDER BY sum(c) DESC, word) AS r FROM t GROUP BY word)
      WHERE r IN (100, 200, 300)),
n AS (SELECT folder, count(*) AS n FROM rd GROUP BY folder),
w AS (SELECT folder, file_name, c * ln(n / count(*) OVER (PARTITION BY folder, word)) AS weight
      FROM t JOIN q USING (word) JOIN n USING (folder)),
s AS (SELECT folder, file_name, round(sum(weight), 6) AS score FROM w GROUP BY ALL HAVING round(sum(weight), 6) > 0)
SELECT folder, row_number() OVER (PARTITION BY folder ORDER BY score DESC, file_name) AS rank, file_name, score
FROM s QUALIFY rank <= {BEST}
"""


def spelling_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each word of the read files that no source word list holds, the listed
    words one letter away, with how often the word occurs."""
    counts = stored(unlisted_words(spark, data_dir).groupBy("word").agg(F.sum("count").alias("count")), "unlisted")
    return one_letter_apart(counts, listed_words(spark, data_dir)).join(counts, "word").select("word", "suggestion", "count")
