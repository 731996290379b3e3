"""Jobs over partial results delivered by earlier batch runs.

``count_batches`` holds partial word counts; a batch may be delivered again
with changed counts, and only its latest delivery counts.  ``index_batches``
holds partial inverted indexes whose file lists may be empty, reversed or
repeat a name; merging them is a set union, so repeats never matter.  In both
tables, rows with the same ``row_id`` are copies and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.operators.counts import merge_counts
from textloom.operators.index import index_pairs, merge_indexes, word_doc_pairs
from textloom.plans.folders import (
    CORPUS_WORD_COUNT_SQL,
    FOLDER_INVERTED_INDEX_SQL,
    corpus_word_count,
    folder_inverted_index,
)
from textloom.plans.sql_parts import CURRENT_FILES, TOKENS_OF_CONTENT
from textloom.sources.files import read_files
from textloom.sources.tables import read_table


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered count rows with copies folded (partial aggregation on ``row_id``)."""
    return read_table(spark, data_dir, "count_batches").dropDuplicates(["row_id"])


def latest_deliveries(rows: DataFrame) -> DataFrame:
    """Rows of the latest delivery of each batch.

    The latest delivery number per batch is a tiny table (one row per batch);
    the semi join lets the adaptive planner broadcast it once its measured
    size is known.
    """
    latest = rows.groupBy("batch_id").agg(F.max("delivery_no").alias("delivery_no"))
    return rows.join(latest, ["batch_id", "delivery_no"], "left_semi")


def merge_count_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts summed over all batches, each batch by its latest delivery."""
    latest = latest_deliveries(count_rows(spark, data_dir))
    return merge_counts(latest.select("word", F.col("n").alias("count")))


LATEST_COUNT_ROWS_SQL = """
rows AS (SELECT DISTINCT * FROM count_batches),
lat AS (SELECT r.* FROM rows r JOIN (SELECT batch_id, max(delivery_no) AS d FROM rows GROUP BY batch_id) m
        ON r.batch_id = m.batch_id AND r.delivery_no = m.d)"""

MERGE_COUNT_BATCHES_SQL = f"""
WITH {LATEST_COUNT_ROWS_SQL}
SELECT word, sum(n)::BIGINT AS count FROM lat GROUP BY word
"""


def count_batch_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: deliveries seen, the latest one's rows and total, and copies.

    Three aggregations and no join: copies per row, then figures per
    delivery, then per batch, where the latest delivery's figures are picked
    with ``max_by``.
    """
    raw = read_table(spark, data_dir, "count_batches")
    per_row = raw.groupBy("row_id").agg(
        F.first("batch_id").alias("batch_id"),
        F.first("delivery_no").alias("delivery_no"),
        F.first("n").alias("n"),
        F.count(F.lit(1)).alias("copies"),
    )
    per_delivery = per_row.groupBy("batch_id", "delivery_no").agg(
        F.count(F.lit(1)).alias("words"),
        F.sum("n").alias("total"),
        F.sum(F.col("copies") - 1).alias("extra"),
    )
    return per_delivery.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.max("delivery_no").cast("int").alias("latest_delivery"),
        F.max_by("words", "delivery_no").cast("long").alias("latest_words"),
        F.max_by("total", "delivery_no").cast("long").alias("latest_total"),
        F.sum("extra").cast("long").alias("repeated_rows"),
    )


COUNT_BATCH_DELIVERIES_SQL = """
WITH c AS (SELECT row_id, any_value(batch_id) AS batch_id, any_value(delivery_no) AS delivery_no,
                  any_value(n) AS n, count(*) AS copies FROM count_batches GROUP BY row_id),
d AS (SELECT batch_id, delivery_no, count(*) AS words, sum(n) AS total, sum(copies - 1) AS extra FROM c GROUP BY ALL)
SELECT batch_id, count(*)::BIGINT AS deliveries, max(delivery_no)::INTEGER AS latest_delivery,
       arg_max(words, delivery_no)::BIGINT AS latest_words, arg_max(total, delivery_no)::BIGINT AS latest_total,
       sum(extra)::BIGINT AS repeated_rows
FROM d GROUP BY batch_id
"""


def refresh_counts_with_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus word counts plus the merged partial counts of earlier batches."""
    return merge_counts(corpus_word_count(spark, data_dir), merge_count_batches(spark, data_dir))


REFRESH_COUNTS_WITH_BATCHES_SQL = f"""
WITH a AS ({CORPUS_WORD_COUNT_SQL}),
{LATEST_COUNT_ROWS_SQL},
b AS (SELECT word, sum(n) AS count FROM lat GROUP BY word)
SELECT word, sum(count)::BIGINT AS count FROM (SELECT * FROM a UNION ALL SELECT * FROM b) GROUP BY word
"""


# ---------------------------------------------------------------- partial indexes


def index_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "index_batches")


def merge_index_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union of every word's file lists over all batches, sorted by code point."""
    return merge_indexes(index_rows(spark, data_dir))


MERGE_INDEX_BATCHES_SQL = """
SELECT word, list_sort(list(DISTINCT f)) AS files
FROM (SELECT word, unnest(files) AS f FROM index_batches) GROUP BY word
"""


def index_word_file_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged partial indexes as distinct (word, file_name) rows, for
    posting lists too long to keep in one row."""
    return index_pairs(index_rows(spark, data_dir))


INDEX_WORD_FILE_PAIRS_SQL = "SELECT DISTINCT word, unnest(files) AS file_name FROM index_batches"


def index_posting_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct files per word over all partial indexes."""
    return index_pairs(index_rows(spark, data_dir)).groupBy("word").agg(F.count(F.lit(1)).alias("n_files"))


INDEX_POSTING_LENGTHS_SQL = """
SELECT word, count(DISTINCT f)::BIGINT AS n_files FROM (SELECT word, unnest(files) AS f FROM index_batches) GROUP BY word
"""


def index_batch_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partial-index rows whose list is empty, repeats a name or is out of
    code-point order; checked within each row, so only copies are folded."""
    rows = index_rows(spark, data_dir).dropDuplicates(["row_id"])
    problem = (
        F.when(F.size("files") == 0, F.lit("empty"))
        .when(F.size(F.array_distinct("files")) < F.size("files"), F.lit("repeated"))
        .when(F.col("files") != F.sort_array("files"), F.lit("unsorted"))
    )
    return rows.select("row_id", "batch_id", "word", problem.alias("problem")).where(F.col("problem").isNotNull())


INDEX_BATCH_ANOMALIES_SQL = """
SELECT row_id, batch_id, word,
  CASE WHEN len(files) = 0 THEN 'empty'
       WHEN len(list_distinct(files)) < len(files) THEN 'repeated'
       ELSE 'unsorted' END AS problem
FROM (SELECT DISTINCT row_id, batch_id, word, files FROM index_batches)
WHERE len(files) = 0 OR len(list_distinct(files)) < len(files) OR files <> list_sort(files)
"""


def refresh_index_with_batches(spark: SparkSession, data_dir: str, folder: str = "in") -> DataFrame:
    """The inverted index of one folder with the partial indexes folded in."""
    base = folder_inverted_index(spark, data_dir).where(F.col("folder") == folder)
    return merge_indexes(base.select("word", "files"), index_rows(spark, data_dir))


REFRESH_INDEX_WITH_BATCHES_SQL = f"""
WITH a AS ({FOLDER_INVERTED_INDEX_SQL}),
p AS (SELECT word, unnest(files) AS f FROM a WHERE folder = 'in'
      UNION ALL SELECT word, unnest(files) AS f FROM index_batches)
SELECT word, list_sort(list(DISTINCT f)) AS files FROM p GROUP BY word
"""


def stored_index_repair(spark: SparkSession, data_dir: str, folder: str = "in") -> DataFrame:
    """Postings to add to and remove from the stored partial indexes so that they
    match the current files of ``folder``."""
    files = read_files(read_table(spark, data_dir, "text_files")).where(F.col("folder") == folder)
    current = word_doc_pairs(files, "file_name", "content").withColumn("side", F.lit(1))
    stored = index_pairs(index_rows(spark, data_dir)).where("word is not null and file_name is not null")
    sides = current.unionByName(stored.withColumn("side", F.lit(2))).groupBy("word", "file_name").agg(F.sum("side").alias("side"))
    change = F.when(F.col("side") == 1, "add").when(F.col("side") == 2, "remove")
    return sides.select("word", "file_name", change.alias("change")).where("change is not null")


STORED_INDEX_REPAIR_SQL = f"""
WITH {CURRENT_FILES},
c AS (SELECT DISTINCT unnest({TOKENS_OF_CONTENT}) AS word, file_name FROM rd WHERE folder = 'in'),
s AS (SELECT DISTINCT word, file_name FROM (SELECT word, unnest(files) AS file_name FROM index_batches) WHERE file_name IS NOT NULL)
SELECT word, file_name, 'add' AS change FROM (FROM c EXCEPT FROM s)
UNION ALL SELECT word, file_name, 'remove' FROM (FROM s EXCEPT FROM c)
"""
