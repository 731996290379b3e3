"""Result tables that are written again and again.

Two layouts.  :class:`ChangeLog` appends each micro-batch's changed rows
and merges on read, so a write costs the size of the change; now and then the
log is folded into one table, which later reads start from.
:class:`TableStore` keeps full versions: a write makes a new one beside the old,
and a reader takes the newest version whose write completed, so nobody ever
sees half a table.  Versions that the same store object wrote are removed once
two newer ones exist.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from textloom.session import stored
from textloom.sources.latest import sent_if_few

_PREFIX = "v="
FOLD_AFTER = 16  # epochs of a change log after which they are folded into one table


class TableStore:
    """A table kept as numbered full versions under ``root``."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType | str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
        self._written: list[int] = []

    # -- file system access through the session's Hadoop configuration, so
    # -- any shared storage Spark can reach works the same way.
    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), jvm

    def versions(self) -> list[int]:
        """Completed versions, oldest first."""
        fs, jvm = self._fs()
        root = jvm.org.apache.hadoop.fs.Path(self.root)
        if not fs.exists(root):
            return []
        done = []
        for st in fs.listStatus(root):
            name = st.getPath().getName()
            if st.isDirectory() and name.startswith(_PREFIX) and name[len(_PREFIX):].isdigit():
                if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                    done.append(int(name[len(_PREFIX):]))
        return sorted(done)

    def _path(self, version: int) -> str:
        return f"{self.root}/{_PREFIX}{version:012d}"

    def read(self, at_most: int | None = None) -> DataFrame:
        """The newest completed version (no newer than ``at_most``), or an empty table."""
        vs = [v for v in self.versions() if at_most is None or v <= at_most]
        if not vs:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self._path(vs[-1]))

    def write(self, df: DataFrame, version: int) -> None:
        """Write ``df`` in full as ``version`` (replacing a partial earlier attempt)."""
        df.select(*[f.name for f in self.schema.fields]).write.mode("overwrite").parquet(self._path(version))
        self._written.append(version)
        self._prune()

    def _prune(self) -> None:
        keep = set(self.versions()[-2:])
        fs, jvm = self._fs()
        for v in list(self._written):
            if v not in keep and v < max(keep or {v}):
                fs.delete(jvm.org.apache.hadoop.fs.Path(self._path(v)), True)
                self._written.remove(v)


def upsert(old: DataFrame, changed: DataFrame, keys: list[str], deleted: DataFrame | None = None) -> DataFrame:
    """``old`` with the rows of ``changed`` replacing those with equal keys, and
    the keys in ``deleted`` removed."""
    kept = old.join(changed.select(*keys), keys, "left_anti")
    if deleted is not None:
        kept = kept.join(deleted.select(*keys), keys, "left_anti")
    return kept.unionByName(changed.select(*old.columns))


class ChangeLog:
    """A keyed result table kept as a log of per-epoch changes.

    Micro-batch ``e`` appends only the rows whose keys changed (and delete
    markers) under ``epoch=e``, so a write costs the size of the change, not
    of the table.  A replayed epoch overwrites its own folder.  Readers keep,
    for every key, the row of the newest committed epoch and drop deleted
    keys (merge on read).

    If an epoch always writes all rows that share the key column ``whole``, readers
    compare epochs by that column alone, and the rows themselves are not shuffled.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType | str, keys: list[str], whole: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
        self.keys = list(keys)
        self.whole = whole

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), jvm

    def epochs(self, kind: str = "epoch") -> list[int]:
        """Committed epochs (or folded ones, ``kind="folded"``), oldest first."""
        fs, jvm = self._fs()
        root = jvm.org.apache.hadoop.fs.Path(self.root)
        if not fs.exists(root):
            return []
        done = []
        for st in fs.listStatus(root):
            name = st.getPath().getName()
            found, _, number = name.partition("=")
            if st.isDirectory() and found == kind and number.isdigit():
                if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                    done.append(int(number))
        return sorted(done)

    def write(self, changed: DataFrame, epoch: int, deleted: DataFrame | None = None) -> None:
        cols = [f.name for f in self.schema.fields]
        rows = changed.select(*cols).withColumn("_deleted", F.lit(False))
        if deleted is not None:
            tomb = deleted.select(*self.keys)
            for f in self.schema.fields:
                if f.name not in self.keys:
                    tomb = tomb.withColumn(f.name, F.lit(None).cast(f.dataType))
            rows = rows.unionByName(tomb.select(*cols).withColumn("_deleted", F.lit(True)))
        rows.write.mode("overwrite").parquet(f"{self.root}/epoch={epoch}")
        folded = max(self.epochs("folded"), default=-1)
        if len([e for e in self.epochs() if folded < e < epoch]) >= FOLD_AFTER:
            self.read(before=epoch).write.mode("overwrite").parquet(f"{self.root}/folded={epoch - 1}")

    def read(self, before: int | None = None) -> DataFrame:
        """The current rows, or those before an epoch.

        Starts from the newest fold, so a read merges at most
        :data:`FOLD_AFTER` epochs and a few more.
        """
        folded = max((e for e in self.epochs("folded") if before is None or e < before), default=-1)
        eps = [e for e in self.epochs() if e > folded and (before is None or e < before)]
        parts = [self.spark.read.parquet(f"{self.root}/epoch={e}").withColumn("epoch", F.lit(e)) for e in eps]
        if folded >= 0:
            base = self.spark.read.schema(self.schema).parquet(f"{self.root}/folded={folded}")
            parts.append(base.withColumn("_deleted", F.lit(False)).withColumn("epoch", F.lit(folded)))
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        log = reduce(DataFrame.unionByName, parts)
        if self.whole:
            current = log if len(parts) == 1 else self._without_replaced(log)
            return current.where("not _deleted").select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields])
        values = [f.name for f in self.schema.fields if f.name not in self.keys]
        newest = log.groupBy(*self.keys).agg(
            F.max_by(F.struct(*values, "_deleted"), "epoch").alias("_v")
        )
        out = newest.where(~F.col("_v._deleted"))
        return out.select(*[
            (F.col(f.name) if f.name in self.keys else F.col(f"_v.{f.name}")).cast(f.dataType).alias(f.name)
            for f in self.schema.fields
        ])

    def _without_replaced(self, log: DataFrame) -> DataFrame:
        """``log`` without the rows that a later epoch wrote again."""
        epochs = log.groupBy(F.col(self.whole).alias("_again")).agg(F.min("epoch").alias("_first"), F.max("epoch").alias("_last"))
        again = sent_if_few(stored(epochs.where("_first < _last").select("_again", "_last"), "written_again"))
        return log.join(again, (F.col(self.whole) == F.col("_again")) & (F.col("epoch") < F.col("_last")), "left_anti")
