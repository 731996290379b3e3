"""Exact de-duplication of a batch of documents against what is already stored.

Texts are equal if they are identical once every run of ASCII white space is
one space.  A snapshot records the distinct texts of earlier batches and never
changes: a table of digests, the exact buckets, and one static filter for
every bucket.  A new batch is first grouped by digest on its own, so repeats
within it never reach the snapshot.  The filters screen one digest per group;
only those that may be known are looked up in the exact buckets, and only for
real hits are two texts fetched and compared byte for byte.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textloom.llm import fuse
from textloom.llm.staging import rows_with, staged

KEYS_PER_FILTER = 4096
KEYS_PER_TASK = 1 << 16  # about as many digests of a batch meet one copy of a filter


def normalized(text: str | Column) -> Column:
    """``text`` with every white-space run as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), "[\\x20\\x09-\\x0D]+", " ")


def digests(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, digest): SHA-256 of every normalized text, in bytes."""
    return docs.select(key, F.unhex(F.sha2(normalized(text), 256)).alias("digest"))


def grouped(digested: DataFrame, key: str = "doc_id") -> DataFrame:
    """(digest, first, copies): the smallest key and the size of every group of equal texts."""
    return digested.groupBy("digest").agg(F.min(key).alias("first"), F.count("*").alias("copies"))


def _filter_key(rows: pa.Table) -> np.ndarray:
    """The first eight bytes of each digest as a number."""
    return np.frombuffer(b"".join(d[:8] for d in rows["digest"].to_pylist()), dtype=np.uint64)


@dataclass(frozen=True)
class Snapshot:
    """Distinct texts stored so far: ``known`` (bucket, digest, first, copies)
    and ``filters`` (bucket, filter), both written to shared storage."""

    known: DataFrame
    filters: DataFrame
    buckets: int

    @classmethod
    def of(cls, groups: DataFrame) -> Snapshot:
        """Record the groups (digest, first, copies) of a batch.

        The number of buckets follows the number of digests, so no filter
        outgrows its task.
        """
        groups = staged(groups, "exact")
        buckets = max(1, groups.count() // KEYS_PER_FILTER)
        known = groups.withColumn("bucket", _bucket(buckets))

        def build(rows: pa.Table) -> pa.Table:
            made = fuse.build(_filter_key(rows))
            return pa.table({"bucket": rows["bucket"][:1], "filter": pa.array([made], pa.binary())})

        filters = known.select("bucket", "digest").groupBy("bucket").applyInArrow(build, "bucket long, filter binary")
        return cls(known, staged(filters, "exact"), buckets)

    def screen(self, groups: DataFrame) -> DataFrame:
        """Those ``groups`` whose digest may be known; one in 256 is a false alarm.

        A batch that is large for its snapshot meets several copies of each
        filter.  ``groups`` should be a stored table, since it is counted first.
        """

        def passed(rows: pa.Table, filters: pa.Table) -> pa.Table:
            if not filters.num_rows or not rows.num_rows:
                return rows.slice(0, 0)
            return rows.filter(pa.array(fuse.perhaps(filters["filter"][0].as_py(), _filter_key(rows))))

        parts = groups.count() // (self.buckets * KEYS_PER_TASK) + 1
        part = F.pmod(F.xxhash64("digest", F.lit("part")), F.lit(parts)).cast("long").alias("part")
        rows = groups.select("*", _bucket(self.buckets).alias("bucket"), part)
        filters = self.filters.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("part"))
        return rows.groupBy("bucket", "part").cogroup(filters.groupBy("bucket", "part")).applyInArrow(passed, rows.schema)


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(buckets)).cast("long")


def _same_bytes(pairs: DataFrame, texts: DataFrame, key: str, text: str) -> DataFrame:
    """The ``digest`` of those pairs (digest, first, seen) whose two texts are equal.

    Both texts of a pair come to one task; there is one pair for a digest, so
    groups of thousands of copies cost no more than two texts.
    """
    ends = pairs.select("digest", F.explode(F.array("first", "seen")).alias(key))
    found = rows_with(texts.select(key, F.col(text).alias("_text")), staged(ends, "exact"), key)
    found = found.select("digest", normalized("_text").alias("_text"))
    found = found.where(F.unhex(F.sha2("_text", 256)) == F.col("digest"))  # where rows share a key, only the one meant
    return found.groupBy("digest").agg((F.min("_text") == F.max("_text")).alias("same")).where("same").select("digest")


def merge_batch(batch: DataFrame, snapshot: Snapshot, texts: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(digest, first, copies, seen, stored) for every distinct text of a new batch.

    ``batch`` holds (digest, first, copies).  ``seen`` is the key of the equal
    text in the snapshot and ``stored`` its copies there; both are null for a
    new text.  ``texts`` holds the documents that the keys refer to.
    """
    perhaps = snapshot.screen(batch).select("digest", "first")
    known = snapshot.known.select("digest", F.col("first").alias("seen"), F.col("copies").alias("stored"))
    hits = staged(perhaps.join(known, "digest"), "exact")
    equal = hits.join(_same_bytes(hits, texts, key, text), "digest", "left_semi")
    return batch.join(equal.select("digest", "seen", "stored"), "digest", "left")


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, digest, keep_id, group_size) of every document.

    The documents are taken as two deliveries, the lower half of the range of
    keys first: its texts form the snapshot that the upper half is screened
    against.  ``keep_id`` is the smallest key of all equal texts.  Keys are
    whole numbers; a row with a null key belongs to the first delivery.
    """
    digested = staged(digests(docs, key, text), "exact")
    low, high = digested.agg(F.min(key), F.max(key)).first()
    middle = 0 if low is None else (low + high) // 2
    late = F.coalesce(F.col(key) > middle, F.lit(False))
    snapshot = Snapshot.of(grouped(digested.where(~late), key))
    batch = staged(grouped(digested.where(late), key), "exact")
    merged = staged(merge_batch(batch, snapshot, docs, key, text), "exact")
    of_batch = merged.select(
        "digest",
        F.lit(True).alias("late"),
        F.coalesce("seen", "first").alias("keep_id"),
        (F.col("copies") + F.coalesce("stored", F.lit(0))).alias("group_size"),
    )
    met = merged.where("stored is not null").select("digest", F.col("copies").alias("more"))
    of_snapshot = snapshot.known.join(met, "digest", "left").select(
        "digest",
        F.lit(False).alias("late"),
        F.col("first").alias("keep_id"),
        (F.col("copies") + F.coalesce("more", F.lit(0))).alias("group_size"),
    )
    # A text that occurs once needs no lookup.
    groups = staged(of_batch.unionAll(of_snapshot).where("group_size > 1"), "exact")
    return digested.withColumn("late", late).join(groups, ["digest", "late"], "left").select(
        key, "digest", F.coalesce("keep_id", key).alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size")
    )
