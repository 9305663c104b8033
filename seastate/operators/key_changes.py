"""Changed and deleted keys, carried through all tables that link to them.

A change is a row ``old_id, new_id`` of a table's key; ``new_id`` NULL deletes the row.  Rows below
follow: their links take the new key, or they are deleted too, with everything below them.  All
changes apply at once, so keys may be swapped.  NULL links and links to no changed row stay.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Child table, its link, and the table that it links to; parents come before their children.
LINKS = [
    ("callsigns", "ship_id", "ships"),
    ("float_profiles", "file_id", "float_files"),
    ("float_levels", "profile_id", "float_profiles"),
    ("levels_recent", "profile_id", "float_profiles"),
    ("levels_recent", "id", "float_levels"),
    ("level_flags", "id", "float_levels"),
    ("cast_stations", "file_id", "cast_files"),
    ("cast_stations", "cruise_id", "cruises"),
    ("cast_samples", "station_id", "cast_stations"),
    ("cast_sample_flags", "id", "cast_samples"),
]
ROOTS = ["ships", "float_files", "cast_files", "cruises"]
ORDER = [*ROOTS, *dict.fromkeys(child for child, _, _ in LINKS)]


def key_of(table: str) -> str:
    return {"ships": "imono", "callsigns": "ship_id"}.get(table, "id")


def _follow(frame: DataFrame, column: str, changes: DataFrame, number: int) -> DataFrame:
    """``frame`` with ``column`` changed and ``_gone<number>`` set where its row is deleted."""
    kind, gone = frame.schema[column].dataType, f"_gone{number}"
    moves = changes.select(F.col("old_id").alias("_old"), F.col("new_id").alias("_new"), F.lit(True).alias("_hit"))
    found = frame.join(moves, F.col(column) == F.col("_old"), "left")
    return found.withColumns({
        gone: F.col("_hit").isNotNull() & F.col("_new").isNull(),
        column: F.coalesce(F.col("_new").cast(kind), F.col(column))}).drop("_old", "_new", "_hit")


def change_keys(tables: dict[str, DataFrame], changes: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The new contents of every table in ``tables`` that the changes reach.

    ``changes`` maps tables to ``old_id, new_id`` with each ``old_id`` once.
    """
    moved, out = dict(changes), {}
    for table in [t for t in ORDER if t in tables]:
        frame, key = tables[table], key_of(table)
        steps = [(column, moved[parent]) for child, column, parent in LINKS if child == table and parent in moved]
        own = moved.get(table)
        if own is not None:
            steps.append((key, own))
        if not steps:
            continue
        found = frame.withColumn("_stored_key", F.col(key))
        for number, (column, change) in enumerate(steps):
            found = _follow(found, column, change, number)
        gone = reduce(lambda a, b: a | b, [F.col(f"_gone{i}") for i in range(len(steps))])
        out[table] = found.filter(~gone).select(frame.columns)
        if any(parent == table for _, _, parent in LINKS):
            lost = found.filter(gone).select(F.col("_stored_key").alias("old_id"), F.lit(None).cast("long").alias("new_id"))
            if own is not None:
                lost = lost.unionByName(own.join(lost.select("old_id"), "old_id", "left_anti").select("old_id", "new_id"))
            moved[table] = lost
    return out


def clashes(frame: DataFrame, key: str, changes: DataFrame) -> DataFrame:
    """Keys that more than one row of ``frame`` would have after the changes."""
    return (_follow(frame.select(key), key, changes, 0).filter("NOT _gone0").groupBy(key)
            .agg(F.count(F.lit(1)).alias("n")).filter("n > 1"))


def numbered(values: DataFrame, descending: bool = False) -> DataFrame:
    """``old_id, place``: the place, from 1, of each row of a one-column table in sorted order.

    Values are dealt out by range and numbered inside each range; only the ranges' sizes are
    added up together.
    """
    name = values.columns[0]
    order = F.col("old_id").desc() if descending else F.col("old_id").asc()
    dealt = (values.select(F.col(name).cast("long").alias("old_id")).repartitionByRange(order)
             .withColumn("part", F.spark_partition_id()))
    inside = dealt.withColumn("place", F.row_number().over(Window.partitionBy("part").orderBy(order)))
    sizes = dealt.groupBy("part").agg(F.count(F.lit(1)).alias("size"))
    before = Window.partitionBy(F.lit(0)).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    sizes = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    return inside.join(F.broadcast(sizes), "part").select("old_id", (F.col("place") + F.col("before")).alias("place"))


def dangling(tables: dict[str, DataFrame], child: str, column: str, parent: str) -> DataFrame:
    """The different links of ``child`` that point to no row of ``parent``."""
    links = tables[child].select(F.col(column).alias("old_id")).filter("old_id IS NOT NULL").distinct()
    return links.join(tables[parent].select(F.col(key_of(parent)).alias("old_id")), "old_id", "left_anti")
