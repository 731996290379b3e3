"""Results that several later steps read, written once to shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textloom.session import new_run_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and reread it.

    Later jobs then start from files every node can read: a lost executor
    costs the tasks it was running, never a recomputation of ``df``.  Every
    call writes a new folder.
    """
    path = f"{new_run_dir(df.sparkSession, name)}/data"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


SLOTS = 1 << 20
SLOT, OWN_SLOT = "__textloom_slot", "__textloom_own_slot"  # names that no table has


def _marked(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """``df`` with :data:`SLOT`: not null where ``key`` may be among ``keys``.

    Keys fall into 2**20 slots by hash, so what goes to every task is bounded
    whatever the number of keys.
    """
    slot = F.pmod(F.xxhash64(key), F.lit(SLOTS)).cast("int")
    slots = keys.select(slot.alias(SLOT)).distinct()
    return df.withColumn(OWN_SLOT, slot).join(F.broadcast(slots), F.col(OWN_SLOT) == F.col(SLOT), "left").drop(OWN_SLOT)


def rows_with(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` joined with ``keys`` on ``key``.

    Large rows that cannot match are left out where they are read, so only
    those that may match are shuffled.  ``keys`` should be a stored table.
    """
    return _marked(df, keys, key).where(f"{SLOT} is not null").drop(SLOT).join(keys, key)


def rows_without(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` is not in ``keys``; only those that may be in
    it are shuffled.  Both should be stored tables, since ``df`` is read twice."""
    marked = _marked(df, keys, key)
    doubtful = marked.where(f"{SLOT} is not null").drop(SLOT).join(keys.select(key), key, "left_anti")
    return marked.where(f"{SLOT} is null").drop(SLOT).unionByName(doubtful)
