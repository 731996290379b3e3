"""A stored inverted index that grows by small additions.

An addition becomes a segment of its own: distinct (word, file_name) pairs in
buckets by word, sorted in each.  It costs what the addition holds, never what
the index holds.  Since all segments share the same buckets, reading them
together needs no shuffle.  Every eighth segment is merged with the seven before
it, every 64th with all since the last such merge, and so on, bucket by bucket,
so a read opens few segments and a pair is rewritten only a few times.

Segments are never changed.  Those that a wider one covers are no longer read
and can be removed.
"""

from __future__ import annotations

import re
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.operators.index import index_pairs, postings

BUCKETS = 64
MERGED = 8


class IndexSegments:
    """The index stored under ``root``; ``buckets`` must stay the same for one root."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = BUCKETS):
        self.spark, self.root, self.buckets = spark, root.rstrip("/"), buckets

    def segments(self) -> list[tuple[int, int]]:
        """First and last addition of each segment to read, in order."""
        jvm = self.spark.sparkContext._jvm
        done = jvm.org.apache.hadoop.fs.Path(f"{self.root}/segment-*/_SUCCESS")
        found = done.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done) or []
        spans = [tuple(map(int, re.search(r"segment-(\d+)-(\d+)$", f.getPath().getParent().getName()).groups())) for f in found]
        kept: list[tuple[int, int]] = []
        for first, last in sorted(spans, key=lambda s: (s[0], -s[1])):
            if not kept or first > kept[-1][1]:
                kept.append((first, last))
        return kept

    def _path(self, span: tuple[int, int]) -> str:
        return f"{self.root}/segment-{span[0]}-{span[1]}"

    def _write(self, pairs: DataFrame, span: tuple[int, int]) -> None:
        # Only tables can have buckets; this one is forgotten again, its files stay.
        name = f"segment_{uuid.uuid4().hex}"
        writer = pairs.write.mode("overwrite").bucketBy(self.buckets, "word").sortBy("word")
        writer.option("path", self._path(span)).saveAsTable(name)
        self.spark.sql(f"DROP TABLE {name}")

    def _read(self, span: tuple[int, int]) -> DataFrame:
        name = f"segment_{uuid.uuid4().hex}"
        place = self._path(span).replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE {name} (word STRING, file_name STRING) USING parquet "
            f"CLUSTERED BY (word) SORTED BY (word) INTO {self.buckets} BUCKETS LOCATION '{place}'"
        )
        # Spark 4.1 aligns the buckets of united tables only if they come as rows, not
        # as column batches.  A condition makes rows of them; every pair has a file.
        return self.spark.table(name).where("file_name is not null")

    def add(self, index: DataFrame) -> None:
        """Add the rows (word, files) of a partial index, however often they repeat."""
        number = max((last for _, last in self.segments()), default=0) + 1
        self._write(index_pairs(index).repartition(self.buckets, "word"), (number, number))
        size = MERGED
        while number % size == 0:
            first = number - size + 1
            self._write(self._united([s for s in self.segments() if s[0] >= first]), (first, number))
            size *= MERGED

    def _united(self, spans: list[tuple[int, int]]) -> DataFrame:
        return reduce(DataFrame.unionByName, map(self._read, spans)).distinct()

    def pairs(self) -> DataFrame:
        """The distinct (word, file_name) pairs of all additions."""
        spans = self.segments()
        return self._united(spans) if spans else self.spark.createDataFrame([], "word string, file_name string")

    def read(self) -> DataFrame:
        """The merged index: (word, files), names in code-point order."""
        return postings(self.pairs(), "file_name")
