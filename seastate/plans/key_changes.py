"""Jobs that change keys in all tables of a data set folder at once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seastate.functions.timecols import DEFAULT_AS_OF
from seastate.operators import key_changes as ops
from seastate.operators import maintenance as mops
from seastate.operators import versions as vops
from seastate.plans.io import publish_new
from seastate.plans.table_store import TableStore
from seastate.session import run_folder
from seastate.sources.tables import Tables

STORED = ["ships", "callsigns", "float_files", "float_profiles", "float_levels", "cruises", "cast_files",
          "cast_stations", "cast_samples", "cast_sample_flags"]
LINK_COLUMNS = ["file_id", "profile_id", "cruise_id", "station_id"]


def _linked_tables(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """All tables that hold keys, with the recent levels and level flags that belong to them."""
    t = Tables(spark, folder)
    tables = {name: getattr(t, name) for name in STORED}
    return tables | {"levels_recent": mops.refresh_recent_levels(None, t.float_profiles, t.float_levels, as_of),
                     "level_flags": mops.seed_level_flags(t.float_levels)}


def apply_key_changes(spark: SparkSession, folder: str, changes: dict[str, DataFrame], root: str | None = None) -> TableStore:
    """Change or delete keys and carry that to every table below; readers see all of it or nothing.

    ``changes`` maps a table to rows ``old_id, new_id`` (NULL deletes).  A change that would give two rows
    the same key is refused.  Returns the store with the new tables; those that the changes don't
    reach stay where they are and are not in it.
    """
    tables = _linked_tables(spark, folder)
    for name, change in changes.items():
        twice = change.groupBy("old_id").count().filter("count > 1")
        if not twice.isEmpty() or not ops.clashes(tables[name], ops.key_of(name), change).isEmpty():
            raise ValueError(f"the changes would give rows of {name} the same key, or one row two keys")
    store = TableStore(spark, root or run_folder(spark, "key_changes"))
    store.commit(whole=ops.change_keys(tables, changes))
    return store


def cascade_changes(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Carry the cleaning's profile deletions to levels, recent levels and level flags."""
    t = Tables(spark, folder)
    removed = vops.removed_ids(t.float_profiles, vops.clean_profiles(t.float_profiles, t.float_files))
    removed = publish_new(spark, "removed_profiles", removed.select(
        F.col("id").alias("old_id"), F.lit(None).cast("long").alias("new_id")))
    tables = {name: frame for name, frame in _linked_tables(spark, folder, as_of).items() if "level" in name}
    store = TableStore(spark, run_folder(spark, "cascade_changes"))
    store.commit(whole=ops.change_keys(tables, {"float_profiles": removed}))
    return store.read("float_levels")


def _new_numbers(spark: SparkSession, tables: dict[str, DataFrame], table: str) -> DataFrame:
    """``old_id, new_id``: keys numbered from 1, and links to no row from -1 downwards."""
    found = [ops.numbered(tables[table].select("id")).withColumnRenamed("place", "new_id")]
    for child, column, parent in ops.LINKS:
        if parent == table and child in STORED:
            lost = ops.numbered(ops.dangling(tables, child, column, parent), descending=True)
            found.append(lost.select("old_id", (-F.col("place")).alias("new_id")))
    return publish_new(spark, f"new_numbers_{table}", reduce(DataFrame.unionByName, found))


def renumber_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Number the rows of every table without gaps and carry the numbers to all links.

    Stores that use 32-bit keys can then take over the tables.  Links to no row become negative, so they
    never point to a wrong one.  Ship numbers stay.  Ids must be unique (``check_constraints``).
    Returns one row per stored row with its old and new key and its new links.
    """
    tables = _linked_tables(spark, folder)
    numbers = {name: _new_numbers(spark, tables, name) for name in STORED
               if name not in ("ships", "callsigns", "cast_sample_flags")}
    store = TableStore(spark, run_folder(spark, "renumber_keys"))
    store.commit(whole=ops.change_keys(tables, numbers))

    rows = []
    for name in [n for n in STORED if n not in ("ships", "callsigns")]:
        links = [column for child, column, _ in ops.LINKS if child == name and column != "id"]
        rows.append(tables[name].select("id", *links, F.col("id").alias("stored_id")))
    changed = ops.change_keys(dict(zip([n for n in STORED if n not in ("ships", "callsigns")], rows)), numbers)
    return reduce(DataFrame.unionByName, [frame.select(
        F.lit(name).alias("table_name"), F.col("stored_id").alias("id"), F.col("id").alias("new_id"),
        *[(F.col(c) if c in frame.columns else F.lit(None)).cast("long").alias(c) for c in LINK_COLUMNS])
        for name, frame in changed.items()])


def _renumber_sql() -> str:
    """New numbers per table, then every table with the numbers that its links take."""
    links = [(child, column, parent) for child, column, parent in ops.LINKS if child in STORED and parent not in ("ships",)]
    parts, selects = [], []
    for table in [n for n in STORED if n not in ("ships", "callsigns", "cast_sample_flags")]:
        lost = "".join(
            f" UNION ALL SELECT v, -row_number() OVER (ORDER BY v DESC) FROM (SELECT DISTINCT {column} AS v FROM {child} "
            f"WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT id FROM {parent}))"
            for child, column, parent in links if parent == table)
        parts.append(f"n_{table} AS (SELECT id AS v, row_number() OVER (ORDER BY id) AS n FROM {table}{lost})")
    for table in [n for n in STORED if n not in ("ships", "callsigns")]:
        own = {column: parent for child, column, parent in links if child == table}
        key = own.get("id", table)
        cells = [f"(SELECT n FROM n_{own[c]} WHERE v = t.{c})" if c in own else "CAST(NULL AS BIGINT)" for c in LINK_COLUMNS]
        selects.append(f"SELECT '{table}' AS table_name, t.id, (SELECT n FROM n_{key} WHERE v = t.id) AS new_id, "
                       + ", ".join(f"{cell} AS {c}" for cell, c in zip(cells, LINK_COLUMNS)) + f" FROM {table} t")
    return "WITH " + ",\n".join(parts) + "\n" + "\nUNION ALL ".join(selects)


RENUMBER_KEYS_SQL = _renumber_sql()
