"""Shared pieces of the incremental jobs.

Each job reads a stored table as a file stream, handles every micro-batch in
``foreachBatch`` and writes the batch's results to ``<root>/<table>/batch_id=N``
with an overwrite of exactly that folder.  A batch that is run again after a
failure or restart (Spark's checkpoint replays the last uncommitted batch with
the same id and the same files) therefore replaces its own earlier output and
never doubles it.  State that a batch needs from earlier ones is read from the
same tables with ``batch_id < N``, so a replay sees exactly what the first
attempt saw.
"""

from __future__ import annotations

from typing import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """The table ``name`` of a data set folder as a file stream (new files become new batches).

    The table may be one file, several files whose names start with ``name``, or a folder of part files.
    """
    path = f"{folder.rstrip('/')}/{name}*.parquet"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def write_batch(df: DataFrame, root: str, table: str, batch_id: int) -> None:
    """Overwrite this batch's part of ``table``."""
    df.write.mode("overwrite").parquet(f"{root}/{table}/batch_id={batch_id}")


def read_batches(spark: SparkSession, root: str, table: str, before: int | None = None,
                 schema: str | None = None) -> DataFrame | None:
    """All written batches of ``table`` (only those before ``before`` if given); None if none yet.

    Batches are numbered from 0, so a first batch that is run again finds nothing before it,
    whatever its first attempt left.  A table that is there but can't be read is an error.
    """
    if before == 0:
        return None
    try:
        df = spark.read.parquet(f"{root}/{table}")
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    if before is not None:
        df = df.filter(F.col("batch_id") < before)
    return df


def run_stream(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
               available_now: bool = True, timeout_s: float | None = None):
    """Run ``handle`` on every micro-batch of ``stream``; by default process what is there and stop."""
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination(timeout_s)
    return query
