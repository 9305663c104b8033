"""Stored tables that change together.

A table is a list of Parquet folders.  A commit first writes all its folders and then one small
catalogue file that names them; as that file appears in one step, readers see either all changes
of a commit or none.  A run that stops earlier leaves folders that no catalogue names and nobody
reads.  A commit may carry a label; a second commit with the same label does nothing, so a stream's
batch that is run again does not count twice.  One writer at a time.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession

from seastate.session import checkpoint_root

CATALOGUE = "catalogue"
ENTRY = "version long, label string, table_name string, path string, whole boolean"


class TableStore:
    """The tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def entries(self) -> list[Row]:
        """All catalogue rows, oldest first: one per folder ever committed."""
        try:
            found = self.spark.read.schema(ENTRY).parquet(f"{self.root}/{CATALOGUE}")
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        return sorted(found.collect(), key=lambda r: r.version)

    def parts(self, name: str) -> list[str]:
        """The folders that make up a table: the last whole version and what was added since."""
        paths: list[str] = []
        for entry in self.entries():
            if entry.table_name == name:
                paths = [entry.path] if entry.whole else [*paths, entry.path]
        return paths

    def read(self, name: str) -> DataFrame | None:
        """The table as it is now; None if it was never written."""
        paths = self.parts(name)
        return self.spark.read.parquet(*paths) if paths else None

    def commit(self, whole: dict[str, DataFrame] | None = None, added: dict[str, DataFrame] | None = None,
               label: str | None = None, stored: dict[str, str] | None = None) -> None:
        """Replace the ``whole`` tables and append to the ``added`` ones, all at once.

        ``stored`` names folders that are written already and are appended to their tables as they are.
        """
        before = self.entries()
        if label is not None and any(e.label == label for e in before):
            return
        version, rows = (before[-1].version if before else 0) + 1, []
        rows += [(version, label, name, path, False) for name, path in (stored or {}).items()]
        for tables, replaces in ((whole or {}, True), (added or {}, False)):
            for name, frame in tables.items():
                path = f"{self.root}/{name}/{uuid.uuid4().hex}"
                frame.write.parquet(path)
                rows.append((version, label, name, path, replaces))
        if rows:
            self.spark.createDataFrame(rows, ENTRY).coalesce(1).write.mode("append").parquet(f"{self.root}/{CATALOGUE}")


def folder_store(spark: SparkSession, job: str, folder: str, root: str | None = None) -> TableStore:
    """The tables that all runs of a job keep for one data folder."""
    name = hashlib.sha256(folder.rstrip("/").encode()).hexdigest()[:16]
    return TableStore(spark, root or f"{checkpoint_root(spark)}/{job}/{name}")
