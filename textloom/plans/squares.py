"""Jobs over ``square_tasks``: integers handed to workers to be squared."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textloom.operators.prepare import square, square_totals
from textloom.sources.tables import read_table


def square_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each task's value squared as an exact 64-bit integer (null stays null)."""
    tasks = read_table(spark, data_dir, "square_tasks")
    return tasks.select("task_id", "value", square("value").alias("squared"))


SQUARE_VALUES_SQL = "SELECT task_id, value, value::BIGINT * value::BIGINT AS squared FROM square_tasks"


def square_batch_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: non-null values and the exact sum of their squares."""
    return square_totals(read_table(spark, data_dir, "square_tasks"), "batch_no")


SQUARE_BATCH_TOTALS_SQL = """
SELECT batch_no, count(value)::BIGINT AS n_values,
       coalesce(sum(value::HUGEINT * value::HUGEINT), 0)::DECIMAL(38,0) AS sum_squares
FROM square_tasks GROUP BY batch_no
"""
