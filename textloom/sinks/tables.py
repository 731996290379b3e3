"""Stored result tables for later merges and refreshes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from textloom.streaming.store import TableStore, upsert


def save_table(df: DataFrame, path: str) -> None:
    """Store ``df`` as Parquet, replacing what ``path`` held."""
    df.write.mode("overwrite").parquet(path)


def upsert_table(df: DataFrame, root: str, keys: Sequence[str], deleted: DataFrame | None = None) -> int:
    """Upsert ``df`` into the versioned table at ``root`` by ``keys``.

    The next version is the current one with rows of equal keys replaced
    (and ``deleted`` keys removed); it is written in full beside the old
    one, so readers never see a half-written table.  Returns the version.
    """
    store = TableStore(df.sparkSession, root, df.schema)
    versions = store.versions()
    version = (versions[-1] + 1) if versions else 1
    store.write(upsert(store.read(), df, list(keys), deleted), version)
    return version


def replace_table(df: DataFrame, root: str) -> int:
    """Make ``df`` the new full version of the table at ``root``."""
    store = TableStore(df.sparkSession, root, df.schema)
    versions = store.versions()
    version = (versions[-1] + 1) if versions else 1
    store.write(df, version)
    return version


def read_table_version(df_schema_source: DataFrame, root: str) -> DataFrame:
    """The newest version of the table at ``root`` (schema from ``df_schema_source``)."""
    return TableStore(df_schema_source.sparkSession, root, df_schema_source.schema).read()
