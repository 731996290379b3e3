"""Starting a stream over a stored table and running it to completion."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from textloom.sources.tables import table_path


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files of table ``name`` arriving in ``data_dir``.

    A table stored as a folder ``<name>.parquet`` is read from that folder.
    Otherwise files named ``<name>.parquet`` or ``<name>-*.parquet`` are picked
    up as they appear.  The schema is taken from the table as it is now.
    """
    path, only = table_path(data_dir, name), {}
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).isDirectory(folder):
        path, only = data_dir, {"pathGlobFilter": f"{{{name}.parquet,{name}-*.parquet}}"}
    schema = spark.read.options(**only).parquet(path).schema
    reader = spark.readStream.schema(schema).options(**only)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_batches(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    state_dir: str,
    output_mode: str = "append",
    until_done: bool = True,
    name: str = "",
) -> StreamingQuery:
    """Feed each micro-batch of ``stream`` to ``handle(batch, epoch)``.

    The checkpoint lives in ``state_dir``; restarting with the same folder
    resumes after the last committed micro-batch.  With ``until_done`` the
    stream processes everything available, then stops.
    """

    def each(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        try:
            handle(batch, epoch)
        finally:
            batch.unpersist()

    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(each)
        .option("checkpointLocation", os.path.join(state_dir, f"_checkpoint{'_' + name if name else ''}"))
    )
    if until_done:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if until_done:
        query.awaitTermination()
    return query
