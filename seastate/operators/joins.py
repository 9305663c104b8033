"""Joining a large table to a smaller one when single keys hold much of the large one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS = 16


def spread_join(rows: DataFrame, facts: DataFrame, key: str, spread_by: str, how: str = "inner",
                parts: int = PARTS) -> DataFrame:
    """``rows`` joined to ``facts`` on ``key``, with the rows of each key dealt to ``parts`` groups.

    ``spread_by`` names a column that differs between rows of the same key.  ``facts`` is
    repeated for every group, so it should be narrow and much smaller than ``rows``.
    """
    rows = rows.withColumn("_part", F.pmod(F.xxhash64(spread_by), F.lit(parts)).cast("int"))
    facts = facts.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return rows.join(facts, [key, "_part"], how).drop("_part")
