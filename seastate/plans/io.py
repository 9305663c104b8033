"""Publishing job outputs.

Parquet tables cannot be updated in place, so every job writes its result to a
new folder under the shared checkpoint root and hands back a DataFrame read from
what it wrote.  Reading back cuts the lineage: later steps and retries start
from the stored files instead of recomputing the whole plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seastate.session import run_folder


def publish(df: DataFrame, path: str, partition_by: list[str] | None = None,
            mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the stored table."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def publish_new(spark: SparkSession, job: str, df: DataFrame,
                partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to a fresh run folder of ``job`` and return the stored table."""
    return publish(df, run_folder(spark, job), partition_by)
