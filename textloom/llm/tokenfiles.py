"""Token ids as Parquet files for training and inspection.

A folder of token files holds one row per document, in ascending order of the
key over all files::

    part      number of the file, in key order
    key       the document, under its own column name
    offset    token ids before it in its file
    n_tokens  its token ids
    ids       the ids themselves, a list column

Ids are dictionary-encoded, numbers that rise or hardly vary are delta-encoded.
Row groups and pages have a fixed size, and every page is listed in the page
index, so a reader that looks for a few documents fetches their pages alone,
and one that needs only lengths never touches the ids.

The number of tokens before a whole file follows from the lengths in the files
before it; it is a table with a row per file.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from textloom.llm.arrow import chunks, lists
from textloom.llm.packing import Tokenizer

FILE_BYTES = 256 << 20  # text that goes into one file
ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 64 << 10

FORMAT = {
    "parquet.writer.version": "PARQUET_2_0",  # delta encoding where no dictionary is used
    "parquet.enable.dictionary": "false",
    "parquet.enable.dictionary#ids.list.element": "true",
    "parquet.block.size": str(ROW_GROUP_BYTES),
    "parquet.page.size": str(PAGE_BYTES),
    "compression": "zstd",
}


def write_token_files(docs: DataFrame, tokenizer: Tokenizer, path: str, end_id: int = 2, key: str = "doc_id", text: str = "text") -> None:
    """Encode whole texts, add ``end_id`` to each and write them to ``path``.

    Documents are dealt to files by ranges of ``key`` before they are encoded,
    so only the texts are shuffled.  A null or empty text consists of
    ``end_id`` alone; rows with equal keys stay side by side, a null key comes
    first.  Other columns are not read.
    """
    spark = docs.sparkSession
    texts = docs.select(key, F.coalesce(F.col(text), F.lit("")).alias("_text"))
    size = texts.agg(F.sum(F.octet_length("_text"))).first()[0] or 0
    files = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // FILE_BYTES))
    fields = T.StructType.fromDDL("part int, offset long, n_tokens long, ids array<int>").fields
    schema = T.StructType([fields[0], docs.schema[key], *fields[1:]])
    arrow = to_arrow_schema(schema)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            rows = batch.column(1).to_pylist()
            for a, b in chunks(rows):
                ids = [np.append(tokenizer.encode(t), end_id) for t in rows[a:b]]
                ends = np.cumsum([0, *map(len, ids)])
                made = [pa.array(before + ends[:-1]), pa.array(np.diff(ends)), lists(np.concatenate(ids).astype(np.int32), ends)]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(b - a, part, np.int32)), batch.column(0).slice(a, b - a), *made], schema=arrow)
                before += int(ends[-1])

    ordered = texts.repartitionByRange(files, F.col(key).asc_nulls_first()).sortWithinPartitions(F.col(key).asc_nulls_first())
    ordered.mapInArrow(encoded, schema).write.options(**FORMAT).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The key, start (ids of all documents before it), n_tokens and ids of every
    document.  Columns and documents that are not asked for are not read."""
    rows = spark.read.parquet(path)
    sizes = rows.groupBy("part").agg(F.sum("n_tokens").alias("size"))  # a row per file
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("first"))
    key = rows.columns[1]
    # A row for each file of some 256 MB of text, so 100 TB make a few megabytes.
    return rows.join(F.broadcast(first), "part").select(key, (F.col("first") + F.col("offset")).alias("start"), "n_tokens", "ids")


def with_checksum(rows: DataFrame, ids: str = "ids") -> DataFrame:
    """``rows`` with ids_crc32, the checksum of the ids as little-endian unsigned
    32-bit numbers, in place of the ids."""
    schema = T.StructType([f for f in rows.schema if f.name != ids] + [T.StructField("ids_crc32", T.LongType())])
    at, arrow = rows.columns.index(ids), to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(at)
            data, ends = memoryview(column.values.to_numpy().astype("<u4")).cast("B"), column.offsets.to_numpy() * 4
            sums = [zlib.crc32(data[a:b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
            yield pa.RecordBatch.from_arrays([c for i, c in enumerate(batch.columns) if i != at] + [pa.array(sums, pa.int64())], schema=arrow)

    return rows.mapInArrow(run, schema)
