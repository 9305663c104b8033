"""Reading the stored observation tables.

A data set is a folder holding one Parquet table per name (``<folder>/<name>.parquet``).
Readers return lazy DataFrames; filters and column selections placed on them reach
the Parquet scan (pushed filters and a pruned read schema).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seastate.session import ensure_utc


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored table of a data set folder."""
    ensure_utc(spark)
    return spark.read.parquet(table_path(folder, name))


def with_arrival(df: DataFrame) -> DataFrame:
    """Adds ``_arrival``: each row's place in storage (file, row index), from the scan's metadata.

    Gives "first stored" and "stored later" a meaning that is the same on every
    run.  ``df`` must be a file scan (batch or stream).
    """
    return df.withColumn("_arrival", F.struct(F.col("_metadata.file_path").alias("file"),
                                              F.col("_metadata.row_index").alias("row")))


class Tables:
    """Attribute access to the tables of one data set: ``Tables(spark, f).float_levels``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
