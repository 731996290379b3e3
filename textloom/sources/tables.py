"""Loading Parquet input tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``data_dir``.

    Column pruning and filter pushdown reach the scan because the result is
    a plain Parquet relation.
    """
    return spark.read.parquet(table_path(data_dir, name))


def spread(df: DataFrame, scan: DataFrame) -> DataFrame:
    """Deal the rows of ``df`` over all cores if ``scan``, the file scan that it
    comes from, has fewer input splits than there are cores.

    A small table stored as one row group is read by a single task, and
    tokenizing would then run on one core.  Large inputs already have
    thousands of splits and stay where they are.  The number of splits is
    known from the file listing.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df if scan.rdd.getNumPartitions() >= cores else df.repartition(cores)
