"""Table maintenance: cascades, the recent-levels table, level flag rows, constraint checks.

Parquet tables are never changed in place.  Each operator returns the new
contents of a table, and the jobs in ``seastate.plans`` write them to a new
location.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seastate.functions.timecols import DEFAULT_AS_OF, month_before

LEVEL_FLAG_COLUMNS = ["global_range_t", "global_range_s", "not_spike_t", "not_spike_s",
                      "not_gradient_t", "not_gradient_s"]
RECENT_COLUMNS = ["id", "profile_id", "pressure", "temperature", "salinity"]


def cascade_delete(child: DataFrame, link_col: str, deleted_ids: DataFrame) -> DataFrame:
    """Child rows whose link is not a deleted id; NULL or dangling links stay.

    ``deleted_ids`` has one column of ids.
    """
    gone = deleted_ids.select(F.col(deleted_ids.columns[0]).alias(link_col)).distinct()
    return child.join(gone, link_col, "left_anti").select(*child.columns)


def qualifying_recent_levels(profiles: DataFrame, levels: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Levels of profiles dated at or after one calendar month before ``as_of``."""
    recent = (profiles.filter(F.col("datetime") >= month_before(as_of))
              .select(F.col("id").alias("profile_id")))
    return levels.select(*RECENT_COLUMNS).join(recent, "profile_id", "left_semi").select(*RECENT_COLUMNS)


def refresh_recent_levels(current: DataFrame | None, profiles: DataFrame, levels: DataFrame,
                          as_of=DEFAULT_AS_OF) -> DataFrame:
    """New contents of the recent-levels table.

    Rows whose profile no longer qualifies leave; qualifying levels not yet
    present are added; rows already present are kept as they are.
    """
    wanted = qualifying_recent_levels(profiles, levels, as_of)
    if current is None:
        return wanted
    current = current.select(*RECENT_COLUMNS)
    keep = current.join(wanted.select("id"), "id", "left_semi").select(*RECENT_COLUMNS)
    add = wanted.join(current.select("id"), "id", "left_anti").select(*RECENT_COLUMNS)
    return keep.unionByName(add)


def recent_levels(recent_table: DataFrame, profiles: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Recent-levels rows whose profile is strictly after the cutoff, with time and place."""
    p = (profiles.filter(F.col("datetime") > month_before(as_of))
         .select(F.col("id").alias("profile_id"), "datetime", "latitude", "longitude"))
    return (recent_table.join(p, "profile_id", "inner")
            .select("id", "profile_id", "datetime", "latitude", "longitude",
                    "pressure", "temperature", "salinity")
            .orderBy("datetime"))


def seed_level_flags(levels: DataFrame, flags: DataFrame | None = None) -> DataFrame:
    """One flag row per level: existing rows kept, new levels get all six flags NULL.

    Level ids are the table's primary key, so no de-duplicating shuffle is
    needed; ``check_constraints`` reports a table that breaks it.
    """
    fresh = levels.select(
        "id", *[F.lit(None).cast("boolean").alias(c) for c in LEVEL_FLAG_COLUMNS])
    if flags is None:
        return fresh
    flags = flags.select("id", *LEVEL_FLAG_COLUMNS)
    return flags.unionByName(fresh.join(flags.select("id"), "id", "left_anti"))


#: Each table with a key, its key, and the link that other rows hold to it: child, column, and whether it may be NULL.
KEYED = [
    ("float_files", "id", "float_profiles", "file_id", True),
    ("float_profiles", "id", "float_levels", "profile_id", True),
    ("float_levels", "id", None, None, True),
    ("cruises", "id", "cast_stations", "cruise_id", True),
    ("cast_stations", "id", "cast_samples", "station_id", False),
    ("cast_samples", "id", "cast_sample_flags", "id", False),
    ("ships", "imono", "callsigns", "ship_id", True),
]


def key_counts(t) -> DataFrame:
    """``parent`` (place in ``KEYED``), ``value``, ``keys`` and ``links``: how often each value is a key, and a link to it.

    Every table is read once: a row gives its own key and its link side by side.
    """
    uses: dict[str, list] = {}
    for place, (parent, key, child, column, _) in enumerate(KEYED):
        uses.setdefault(parent, []).append((place, key, True))
        if child:
            uses.setdefault(child, []).append((place, column, False))
    rows = [getattr(t, table).select(F.inline(F.array(*[
        F.struct(F.lit(place).alias("parent"), F.col(column).cast("long").alias("value"), F.lit(is_key).alias("is_key"))
        for place, column, is_key in found]))) for table, found in uses.items()]
    return (reduce(DataFrame.unionByName, rows).groupBy("parent", "value")
            .agg(F.count_if("is_key").alias("keys"), F.count_if(~F.col("is_key")).alias("links")))


def key_violations(counts: DataFrame) -> DataFrame:
    """Repeated and NULL keys, NULL links where none may be, and links to no row."""
    value, found = F.col("value"), []
    for place, (parent, key, child, column, may_be_null) in enumerate(KEYED):
        here = F.col("parent") == place
        found.append((here & ((F.col("keys") > 1) | (value.isNull() & (F.col("keys") > 0))), parent, "primary_key", key, "keys"))
        if child:
            found.append((here & value.isNotNull() & (F.col("links") > 0) & (F.col("keys") == 0), child, "foreign_key", column, "links"))
        if not may_be_null:
            found.append((here & value.isNull() & (F.col("links") > 0), child, "not_null", column, "links"))
    broken = [F.when(when, F.struct(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.lit(column).alias("column_name"),
                                    F.coalesce(value.cast("string"), F.lit("")).alias("key_value"), F.col(n).alias("n")))
              for when, table, rule, column, n in found]
    return counts.filter((F.col("keys") != 1) | value.isNull()).select(F.inline(F.array_compact(F.array(*broken))))


def unique_violations(df: DataFrame, table: str, cols: list[str]) -> DataFrame:
    """Repeated non-NULL combinations of ``cols``, reported as their values joined by '/'."""
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
    return (df.filter(complete).groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") > 1)
            .select(F.lit(table).alias("table_name"), F.lit("unique").alias("rule"),
                    F.lit(",".join(cols)).alias("column_name"),
                    F.concat_ws("/", *[F.col(c).cast("string") for c in cols]).alias("key_value"), "n"))


def check_constraints(t) -> DataFrame:
    """All key, not-null, uniqueness and link violations of the stored tables.

    ``t`` gives the tables by attribute (see ``seastate.sources.tables.Tables``).
    """
    return key_violations(key_counts(t)).unionByName(
        unique_violations(t.cast_sample_flags, "cast_sample_flags", ["id", "measure"]))


def new_key(attrs: list[str]) -> F.Column:
    """Deterministic id for a new dimension row: a 64-bit hash of its attributes.

    Bit 62 is set so the ids never meet the small sequential ids already
    stored; a retry or rerun gives the same ids, and no single task numbers
    the new rows.
    """
    h = F.xxhash64(*[F.col(c) for c in attrs])
    return F.shiftrightunsigned(h, 2).bitwiseOR(F.lit(1 << 62))


def get_or_create_keys(dimension: DataFrame, incoming: DataFrame, attrs: list[str],
                       id_col: str = "id") -> tuple[DataFrame, DataFrame]:
    """Find each incoming attribute combination's id, adding dimension rows where none matches.

    NULL attributes match NULL (null-safe equality).  Returns the new dimension
    contents and the incoming rows with ``id_col`` attached.  If the dimension holds a
    combination more than once, its smallest id is used.
    """
    wanted = incoming.select(*attrs).distinct()
    cond = reduce(lambda a, b: a & b, [wanted[c].eqNullSafe(dimension[c]) for c in attrs])
    missing = wanted.join(dimension, cond, "left_anti").withColumn(id_col, new_key(attrs))
    new_dim = dimension.unionByName(missing, allowMissingColumns=True)
    lookup = new_dim.groupBy(*[F.col(c).alias(f"_k_{c}") for c in attrs]).agg(F.min(id_col).alias(id_col))
    cond2 = reduce(lambda a, b: a & b, [incoming[c].eqNullSafe(lookup[f"_k_{c}"]) for c in attrs])
    keyed = incoming.join(lookup, cond2, "left").drop(*[f"_k_{c}" for c in attrs])
    return new_dim, keyed


REFRESH_RECENT_LEVELS_SQL = """
SELECT l.id, l.profile_id, l.pressure, l.temperature, l.salinity
FROM float_levels l
WHERE l.profile_id IN (
  SELECT id FROM float_profiles
  WHERE datetime >= TIMESTAMPTZ '2024-02-01 00:00:00+00' - INTERVAL 1 MONTH)
"""

RECENT_LEVELS_SQL = f"""
SELECT r.id, r.profile_id, p.datetime, p.latitude, p.longitude, r.pressure, r.temperature, r.salinity
FROM ({REFRESH_RECENT_LEVELS_SQL}) r JOIN float_profiles p ON p.id = r.profile_id
WHERE p.datetime > TIMESTAMPTZ '2024-02-01 00:00:00+00' - INTERVAL 1 MONTH
ORDER BY p.datetime
"""

SEED_LEVEL_FLAGS_SQL = """
SELECT DISTINCT id, CAST(NULL AS BOOLEAN) AS global_range_t, CAST(NULL AS BOOLEAN) AS global_range_s,
       CAST(NULL AS BOOLEAN) AS not_spike_t, CAST(NULL AS BOOLEAN) AS not_spike_s,
       CAST(NULL AS BOOLEAN) AS not_gradient_t, CAST(NULL AS BOOLEAN) AS not_gradient_s
FROM float_levels
"""


def _pk_sql(table: str, col: str) -> str:
    return f"""
SELECT '{table}' AS table_name, 'primary_key' AS rule, '{col}' AS column_name, '' AS key_value,
       count(*) AS n FROM {table} WHERE {col} IS NULL HAVING count(*) > 0
UNION ALL
SELECT '{table}', 'primary_key', '{col}', CAST({col} AS VARCHAR), count(*) FROM {table}
WHERE {col} IS NOT NULL GROUP BY {col} HAVING count(*) > 1"""


def _fk_sql(child: str, col: str, parent: str, pcol: str) -> str:
    return f"""
SELECT '{child}', 'foreign_key', '{col}', CAST({col} AS VARCHAR), count(*) FROM {child}
WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL)
GROUP BY {col}"""


CHECK_CONSTRAINTS_SQL = " UNION ALL ".join(
    [_pk_sql(t, "id") for t in ("float_files", "float_profiles", "float_levels", "cruises",
                                "cast_stations", "cast_samples")]
    + [_pk_sql("ships", "imono")]
    + [f"""
SELECT '{t}', 'not_null', '{c}', '', count(*) FROM {t} WHERE {c} IS NULL HAVING count(*) > 0"""
       for t, c in (("cast_samples", "station_id"), ("cast_sample_flags", "id"))]
    + ["""
SELECT 'cast_sample_flags', 'unique', 'id,measure', CAST(id AS VARCHAR) || '/' || measure, count(*)
FROM cast_sample_flags WHERE id IS NOT NULL AND measure IS NOT NULL
GROUP BY id, measure HAVING count(*) > 1"""]
    + [_fk_sql(*x) for x in (("float_profiles", "file_id", "float_files", "id"),
                             ("float_levels", "profile_id", "float_profiles", "id"),
                             ("cast_stations", "cruise_id", "cruises", "id"),
                             ("cast_samples", "station_id", "cast_stations", "id"),
                             ("cast_sample_flags", "id", "cast_samples", "id"),
                             ("callsigns", "ship_id", "ships", "imono"))])


def _cascade_sql() -> str:
    from seastate.operators.versions import CLEAN_PROFILES_SQL

    return f"""
SELECT * FROM float_levels
WHERE profile_id IS NULL
   OR profile_id NOT IN (SELECT id FROM float_profiles WHERE id NOT IN (SELECT id FROM ({CLEAN_PROFILES_SQL})))
"""


CASCADE_CHANGES_SQL = _cascade_sql()
