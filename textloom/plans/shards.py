"""Jobs over ``shard_lines``: lines of numbered shard files, one key per line.

Shard ``i`` (0 to 3) of a folder is the file named exactly
``english_part_<i>.txt``; any other file name (``english_part_4.txt``,
``english_part_01.txt``, ``archivo_part_2.txt``, ``*.tmp``) is a stray that
the line jobs ignore and :func:`shard_set_validation` reports.  Lines are
compared exactly: untrimmed, case kept, a trailing CR and the empty line are
values of their own.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textloom.operators.blocks import block_line_counts, latest_blocks
from textloom.operators.counts import top_k, value_count
from textloom.operators.shards import (
    distinct_shard_lines,
    line_masks,
    mask_counts,
    mask_ids,
    per_group_grid,
    shard_bit,
    shard_id_of,
    shard_ids,
)
from textloom.sinks.text import count_lines, line_index_lines
from textloom.session import stored
from textloom.sources.tables import read_table

log = logging.getLogger(__name__)

PREFIX = "english_part_"
N_SHARDS = 4
TOP_LINES = 20

# Shard rows in SQL: the id comes from the exact file name only.
SHARD_ROWS_SQL = """
sr AS (
  SELECT shard_dir, CAST(regexp_extract(file_name, '^english_part_([0-3])\\.txt$', 1) AS INTEGER) AS shard_id,
         line_no, line
  FROM shard_lines WHERE regexp_matches(file_name, '^english_part_[0-3]\\.txt$')
)"""


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shard_lines")


def shard_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of shards 0 to 3 of every folder, tagged with the shard id taken
    from the file name.  A missing shard simply adds no rows."""
    rows = raw_lines(spark, data_dir)
    sid = shard_id_of("file_name", PREFIX, N_SHARDS)
    return rows.select("shard_dir", sid.alias("shard_id"), "line_no", "line").where(F.col("shard_id").isNotNull())


SHARD_SCAN_SQL = f"WITH {SHARD_ROWS_SQL} SELECT shard_dir, shard_id, line_no, line FROM sr"


def shard_distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct lines within each shard of every folder."""
    return distinct_shard_lines(shard_scan(spark, data_dir))


SHARD_DISTINCT_LINES_SQL = f"WITH {SHARD_ROWS_SQL} SELECT DISTINCT shard_dir, shard_id, line FROM sr"


def _folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every folder that appears in the table, under any file name."""
    return raw_lines(spark, data_dir).select("shard_dir").distinct()


def _masks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per folder and distinct line, the bit mask of the shards holding it."""
    return line_masks(shard_scan(spark, data_dir))


def _per_shard(per_mask: DataFrame, weight: F.Column | None = None) -> DataFrame:
    """Spread set-level line counts onto each shard in the set: (shard_dir, shard_id, n)."""
    rows = per_mask.select("shard_dir", "n", "mask", F.explode(mask_ids("mask", N_SHARDS)).alias("shard_id"))
    if weight is not None:
        rows = rows.where(weight)
    return rows.groupBy("shard_dir", "shard_id").agg(F.sum("n").alias("n"))


def shard_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct lines of each shard 0 to 3 of every folder, 0 for a missing shard.

    Computed from the per-line shard masks counted per distinct mask, so the
    only shuffle of line data is the one keyed by (folder, line).
    """
    counts = _per_shard(mask_counts(_masks(spark, data_dir)))
    grid = per_group_grid(_folders(spark, data_dir), shard_ids(N_SHARDS), "shard_id")
    out = grid.join(counts, ["shard_dir", "shard_id"], "left")
    return out.select("shard_dir", "shard_id", F.coalesce("n", F.lit(0)).cast("long").alias("distinct_lines"))


SHARD_CARDINALITY_SQL = f"""
WITH {SHARD_ROWS_SQL},
c AS (SELECT shard_dir, shard_id, count(DISTINCT line) AS n FROM sr GROUP BY ALL),
g AS (SELECT shard_dir, unnest([0, 1, 2, 3]) AS shard_id FROM (SELECT DISTINCT shard_dir FROM shard_lines))
SELECT g.shard_dir, g.shard_id::INTEGER AS shard_id, coalesce(n, 0)::BIGINT AS distinct_lines
FROM g LEFT JOIN c USING (shard_dir, shard_id)
"""


def shard_line_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each distinct line of a folder's shards, the ascending shard ids holding it."""
    masks = _masks(spark, data_dir)
    return masks.select("shard_dir", "line", mask_ids("mask", N_SHARDS).alias("shards"))


SHARD_LINE_INDEX_SQL = f"""
WITH {SHARD_ROWS_SQL}
SELECT shard_dir, line, list_sort(list(DISTINCT shard_id)) AS shards FROM sr GROUP BY shard_dir, line
"""


def line_index_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text lines of the line index: ``line`` then each id and a space."""
    lines = line_index_lines(shard_line_index(spark, data_dir), by=["shard_dir"])
    return lines.withColumnRenamed("line", "out_line")


LINE_INDEX_TEXT_LINES_SQL = f"""
WITH {SHARD_ROWS_SQL},
i AS (SELECT shard_dir, line, list_sort(list(DISTINCT shard_id)) AS shards FROM sr GROUP BY shard_dir, line)
SELECT shard_dir, line || ' ' || array_to_string(list_transform(shards, lambda s: s::VARCHAR || ' '), '') AS out_line
FROM i
"""


def shard_common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines held by every one of shards 0 to 3 of their folder."""
    masks = _masks(spark, data_dir)
    return masks.where(F.col("mask") == (1 << N_SHARDS) - 1).select("shard_dir", "line")


SHARD_COMMON_LINES_SQL = f"""
WITH {SHARD_ROWS_SQL}
SELECT shard_dir, line FROM sr GROUP BY shard_dir, line HAVING count(DISTINCT shard_id) = 4
"""


def shard_exclusive_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shard, the distinct lines no other shard of its folder holds."""
    per_mask = mask_counts(_masks(spark, data_dir))
    only = _per_shard(per_mask, F.bit_count("mask") == 1)
    grid = per_group_grid(_folders(spark, data_dir), shard_ids(N_SHARDS), "shard_id")
    out = grid.join(only, ["shard_dir", "shard_id"], "left")
    return out.select("shard_dir", "shard_id", F.coalesce("n", F.lit(0)).cast("long").alias("exclusive_lines"))


SHARD_EXCLUSIVE_LINES_SQL = f"""
WITH {SHARD_ROWS_SQL},
l AS (SELECT shard_dir, line, min(shard_id) AS shard_id FROM sr GROUP BY shard_dir, line
      HAVING count(DISTINCT shard_id) = 1),
c AS (SELECT shard_dir, shard_id, count(*) AS n FROM l GROUP BY ALL),
g AS (SELECT shard_dir, unnest([0, 1, 2, 3]) AS shard_id FROM (SELECT DISTINCT shard_dir FROM shard_lines))
SELECT g.shard_dir, g.shard_id::INTEGER AS shard_id, coalesce(n, 0)::BIGINT AS exclusive_lines
FROM g LEFT JOIN c USING (shard_dir, shard_id)
"""


def shard_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct lines shared by each of the six pairs of shards of a folder.

    Lines are first reduced to a 4-bit mask of the shards holding them and
    counted per (folder, mask): at most 16 rows per folder.  Only those
    counts are matched against the six pairs, so no line is ever paired.
    """
    per_mask = mask_counts(_masks(spark, data_dir))
    pairs = F.array(*[
        F.struct(F.lit(a).alias("shard_a"), F.lit(b).alias("shard_b"))
        for a in range(N_SHARDS) for b in range(a + 1, N_SHARDS)
    ])
    expanded = per_mask.select("shard_dir", "mask", "n", F.explode(pairs).alias("p"))
    both = shard_bit("p.shard_a").bitwiseOR(shard_bit("p.shard_b"))
    shared = (
        expanded.where((F.col("mask").bitwiseAND(both)) == both)
        .groupBy("shard_dir", F.col("p.shard_a").alias("shard_a"), F.col("p.shard_b").alias("shard_b"))
        .agg(F.sum("n").alias("common_lines"))
    )
    grid = per_group_grid(_folders(spark, data_dir), pairs, "p").select(
        "shard_dir", F.col("p.shard_a").alias("shard_a"), F.col("p.shard_b").alias("shard_b")
    )
    out = grid.join(shared, ["shard_dir", "shard_a", "shard_b"], "left")
    return out.select(
        "shard_dir", "shard_a", "shard_b", F.coalesce("common_lines", F.lit(0)).cast("long").alias("common_lines")
    )


SHARD_OVERLAP_SQL = f"""
WITH {SHARD_ROWS_SQL},
d AS (SELECT DISTINCT shard_dir, shard_id, line FROM sr),
c AS (SELECT a.shard_dir, a.shard_id AS shard_a, b.shard_id AS shard_b, count(*) AS n
      FROM d a JOIN d b ON a.shard_dir = b.shard_dir AND a.line = b.line AND a.shard_id < b.shard_id GROUP BY ALL),
g AS (SELECT shard_dir, p[1] AS shard_a, p[2] AS shard_b
      FROM (SELECT DISTINCT shard_dir FROM shard_lines),
           (SELECT unnest([[0,1],[0,2],[0,3],[1,2],[1,3],[2,3]]) AS p))
SELECT g.shard_dir, g.shard_a::INTEGER AS shard_a, g.shard_b::INTEGER AS shard_b, coalesce(n, 0)::BIGINT AS common_lines
FROM g LEFT JOIN c USING (shard_dir, shard_a, shard_b)
"""


def line_shard_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per folder with shard rows: distinct lines held by exactly 1, 2, 3 or 4 shards."""
    per_mask = mask_counts(_masks(spark, data_dir))
    per_k = per_mask.groupBy("shard_dir", F.bit_count("mask").cast("int").alias("n_shards")).agg(
        F.sum("n").alias("n_lines")
    )
    folders = per_mask.select("shard_dir").distinct()
    grid = per_group_grid(folders, F.array(*[F.lit(k) for k in range(1, N_SHARDS + 1)]), "n_shards")
    out = grid.join(per_k, ["shard_dir", "n_shards"], "left")
    return out.select(
        "shard_dir", F.col("n_shards").cast("int"), F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines")
    )


LINE_SHARD_SPREAD_SQL = f"""
WITH {SHARD_ROWS_SQL},
k AS (SELECT shard_dir, count(DISTINCT shard_id) AS n_shards FROM sr GROUP BY shard_dir, line),
c AS (SELECT shard_dir, n_shards, count(*) AS n FROM k GROUP BY ALL),
g AS (SELECT shard_dir, unnest([1, 2, 3, 4]) AS n_shards FROM (SELECT DISTINCT shard_dir FROM sr))
SELECT g.shard_dir, g.n_shards::INTEGER AS n_shards, coalesce(n, 0)::BIGINT AS n_lines
FROM g LEFT JOIN c USING (shard_dir, n_shards)
"""


def shard_top_lines(spark: SparkSession, data_dir: str, k: int = TOP_LINES) -> DataFrame:
    """The ``k`` most repeated lines of each folder over shards 0 to 3."""
    counts = value_count(shard_scan(spark, data_dir), "line", by=["shard_dir"])
    ranked = top_k(counts, ["shard_dir"], k, [F.col("count").desc(), F.col("line").asc()], key="line")
    return ranked.select("shard_dir", F.col("rank").cast("int"), "line", "count")


SHARD_TOP_LINES_SQL = f"""
WITH {SHARD_ROWS_SQL},
c AS (SELECT shard_dir, line, count(*) AS count FROM sr GROUP BY ALL),
r AS (SELECT shard_dir, (row_number() OVER (PARTITION BY shard_dir ORDER BY count DESC, line ASC))::INTEGER AS rank,
             line, count FROM c)
SELECT * FROM r WHERE rank <= {TOP_LINES}
"""


def shard_set_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per folder: each missing shard 0 to 3 and each stray file name."""
    rows = raw_lines(spark, data_dir)
    names = rows.select("shard_dir", "file_name").distinct()
    sid = shard_id_of("file_name", PREFIX, N_SHARDS)
    strays = names.where(sid.isNull()).select("shard_dir", "file_name", F.lit("stray").alias("issue"))
    present = names.where(sid.isNotNull()).select("shard_dir", "file_name")
    expected = per_group_grid(names.select("shard_dir").distinct(), shard_ids(N_SHARDS), "i").select(
        "shard_dir", F.concat(F.lit(PREFIX), F.col("i").cast("string"), F.lit(".txt")).alias("file_name")
    )
    missing = expected.join(present, ["shard_dir", "file_name"], "left_anti").withColumn("issue", F.lit("missing"))
    return missing.unionByName(strays)


SHARD_SET_VALIDATION_SQL = """
WITH names AS (SELECT DISTINCT shard_dir, file_name FROM shard_lines),
exp AS (SELECT shard_dir, 'english_part_' || i::VARCHAR || '.txt' AS file_name
        FROM (SELECT DISTINCT shard_dir FROM shard_lines), (SELECT unnest([0,1,2,3]) AS i))
SELECT shard_dir, file_name, 'missing' AS issue FROM exp
WHERE (shard_dir, file_name) NOT IN (SELECT (shard_dir, file_name) FROM names)
UNION ALL
SELECT shard_dir, file_name, 'stray' FROM names WHERE NOT regexp_matches(file_name, '^english_part_[0-3]\\.txt$')
"""


# ---------------------------------------------------------------- any line file


def line_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each exact line within every line file, whatever its name."""
    return value_count(raw_lines(spark, data_dir), "line", by=["shard_dir", "file_name"])


LINE_FREQUENCY_SQL = "SELECT shard_dir, file_name, line, count(*) AS count FROM shard_lines GROUP BY ALL"


def line_frequency_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text lines of the line-count job: ``line: count`` per line file."""
    counted = count_lines(line_frequency(spark, data_dir), "line", by=["shard_dir", "file_name"])
    return counted.withColumnRenamed("line", "out_line")


LINE_FREQUENCY_TEXT_LINES_SQL = """
SELECT shard_dir, file_name, line || ': ' || count(*)::VARCHAR AS out_line
FROM shard_lines GROUP BY shard_dir, file_name, line
"""


def line_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and distinct lines of every line file."""
    freq = line_frequency(spark, data_dir)
    return freq.groupBy("shard_dir", "file_name").agg(
        F.sum("count").cast("long").alias("n_lines"), F.count(F.lit(1)).alias("distinct_lines")
    )


LINE_FILE_SUMMARY_SQL = """
SELECT shard_dir, file_name, count(*) AS n_lines, count(DISTINCT line) AS distinct_lines FROM shard_lines GROUP BY ALL
"""


def shard_line_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each exact line per shard folder over shards 0 to 3.

    The line-count job run on a sharded line set; a line that holds a large
    share of all rows folds in the map-side partial aggregation.
    """
    return value_count(shard_scan(spark, data_dir), "line", by=["shard_dir"])


SHARD_LINE_FREQUENCY_SQL = f"""
WITH {SHARD_ROWS_SQL}
SELECT shard_dir, line, count(*) AS count FROM sr GROUP BY shard_dir, line
"""


def blocked_file_line_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each distinct line of shard files delivered as byte blocks, the
    ascending ids of the shards holding it."""
    delivered = read_table(spark, data_dir, "shard_blocks")
    sid = shard_id_of("file_name", PREFIX, N_SHARDS)
    # A shard file is named by its id and folder from here on.
    named = delivered.where(sid.isNotNull()).withColumn("file_name", F.concat(sid.cast("string"), F.lit("/"), "shard_dir"))
    counts = block_line_counts(latest_blocks(named.select("file_name", "block_no", "received_at", "block_id", "block")))
    rows = counts.select(
        F.expr("substring(file_name, instr(file_name, '/') + 1)").alias("shard_dir"),
        F.substring_index("file_name", "/", 1).cast("int").alias("shard_id"),
        "line",
    )
    return line_masks(rows).select("shard_dir", "line", mask_ids("mask", N_SHARDS).alias("shards"))


BLOCKED_FILE_LINE_SHARDS_SQL = """
WITH lb AS (SELECT * FROM shard_blocks WHERE regexp_full_match(file_name, 'english_part_[0-3][.]txt')
            QUALIFY row_number() OVER (PARTITION BY shard_dir, file_name, block_no
                                       ORDER BY received_at DESC, block_id DESC) = 1),
ft AS (SELECT shard_dir, file_name, decode(unhex(string_agg(hex(block), '' ORDER BY block_no))) AS text FROM lb GROUP BY ALL),
l AS (SELECT shard_dir, file_name[14:14]::INTEGER AS shard_id,
             unnest(CASE WHEN text = '' THEN []::VARCHAR[]
                         WHEN suffix(text, chr(10)) THEN string_split(left(text, length(text) - 1), chr(10))
                         ELSE string_split(text, chr(10)) END) AS line FROM ft)
SELECT shard_dir, line, list_sort(list(DISTINCT shard_id)) AS shards FROM l GROUP BY shard_dir, line
"""


def log_missing_shards(issues: DataFrame, examples: int = 20) -> int:
    """Log how many shards are missing, with a few names; jobs carry on without them."""
    missing = issues.where("issue = 'missing'")
    n = missing.count()
    if n:
        for row in missing.orderBy("shard_dir", "file_name").limit(examples).collect():
            log.warning("missing shard %s/%s", row.shard_dir, row.file_name)
        log.warning("%d shards are missing in all", n)
    return n


def folder_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """(run, shard_dir): every shard folder numbered from 0 in code-point order,
    as a stored table."""
    names = raw_lines(spark, data_dir).select("shard_dir").distinct()
    # One row per folder, so a single task can number even millions of them.
    return stored(names.select((F.row_number().over(Window.orderBy("shard_dir")) - 1).alias("run"), "shard_dir"), "folder_numbers")


def line_run_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct line of all shard folders with the numbers of the folders
    that hold it (see :func:`folder_numbers`)."""
    held = shard_scan(spark, data_dir).select("shard_dir", "line").distinct()
    numbered = held.join(folder_numbers(spark, data_dir), "shard_dir")
    return numbered.groupBy("line").agg(F.sort_array(F.collect_list("run")).alias("runs"))


LINE_RUN_INDEX_SQL = f"""
WITH {SHARD_ROWS_SQL},
d AS (SELECT shard_dir, (row_number() OVER (ORDER BY shard_dir) - 1)::INTEGER AS run FROM (SELECT DISTINCT shard_dir FROM shard_lines))
SELECT line, list(DISTINCT run ORDER BY run) AS runs FROM sr JOIN d USING (shard_dir) GROUP BY line
"""
