"""Running array code over the texts of a DataFrame, batch by batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

CHUNK_CHARS = 1_000_000


def chunks(texts: Sequence[str], limit: int = CHUNK_CHARS) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring texts with about ``limit`` characters together; a
    longer text is whole, in a range of its own."""
    start = size = 0
    for i, text in enumerate(texts):
        if i > start and size + len(text) > limit:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


def lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """An Arrow list column whose row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values))


def map_texts(
    df: DataFrame,
    work: Callable[[list[str]], Sequence],
    columns: str | T.StructType,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """``key`` and the columns that ``work`` makes for lists of whole texts.

    ``work`` gets about a million characters at a time and returns one column
    (list or array) for each field of ``columns``.  A null text counts as
    empty.  Other columns of ``df`` are not read, so their names never clash.
    """
    fields = columns if isinstance(columns, T.StructType) else T.StructType.fromDDL(columns)
    schema = T.StructType([df.schema[key], *fields])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for a, b in chunks(texts):
                made = [c if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(work(texts[a:b]), list(arrow)[1:])]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), *made], schema=arrow)

    return df.select(key, F.coalesce(F.col(text), F.lit(""))).mapInArrow(run, schema)
