"""Decoding landed float files: one row per (file, profile index), raw as the decoder gave it.

Landed rows carry the file's character fields as blank-padded text, times as
``yyyyMMddHHmmss`` text plus fractional days, and the level measures as
parallel float arrays with 99999 as the fill value and one quality digit per
level in a string.  Everything here is a column expression over those rows
(``transform``, ``sequence``, ``get``, ``posexplode``): no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seastate.functions.timecols import JULD_FILL, MEASURE_FILL, parse_compact, plus_days

MEASURES = ("pres", "temp", "psal")
TEXT_FIELDS = ("data_centre", "dc_reference", "data_mode", "inst_reference")


def basename(path) -> Column:
    """Text after the last '/'."""
    return F.substring_index(F.col(path) if isinstance(path, str) else path, "/", -1)


def masked(value: Column, fill: float = MEASURE_FILL) -> Column:
    """NULL for the fill value and NaN."""
    return F.when(~F.isnan(value) & (value != F.lit(fill)), value)


def masked_array(arr: Column, fill: float = MEASURE_FILL) -> Column:
    """Element-wise fill masking; an absent array stays NULL, length and order are kept."""
    return F.transform(arr, lambda x: masked(x, fill))


def digit(ch: Column) -> Column:
    """A one-character code as its digit value, NULL for blank or anything else."""
    return F.when(ch.rlike(r"^[0-9]$"), ch.cast("smallint"))


def code_digits(text: Column) -> Column:
    """Per-level code string to an array of digit values, one per character."""
    n = F.length(text)
    idx = F.when(n > 0, F.sequence(F.lit(1), n)).otherwise(F.array().cast("array<int>"))
    return F.when(text.isNotNull(), F.transform(idx, lambda i: digit(F.substring(text, i, 1))))


def platform_number(text: Column) -> Column:
    """Trimmed platform text as an integer, NULL unless it is one."""
    t = F.trim(text)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int"))


def reference_time(df: DataFrame) -> Column:
    return parse_compact(F.col("reference_date_time"))


def parse_timestamps(landed: DataFrame) -> DataFrame:
    """The three compact date strings as UTC timestamps (NULL unless exactly 14 valid digits)."""
    return landed.select("path", "profile_index",
                         parse_compact(F.col("reference_date_time")).alias("reference_time"),
                         parse_compact(F.col("date_creation")).alias("created"),
                         parse_compact(F.col("date_update")).alias("updated"))


def julian_to_timestamp(landed: DataFrame, whole_days: bool = False) -> DataFrame:
    """Reference time plus fractional days, to the nearest second (``whole_days`` drops the fraction)."""
    ref = parse_compact(F.col("reference_date_time"))
    return landed.select("path", "profile_index", "juld",
                         plus_days(ref, F.col("juld"), whole_days).alias("datetime"))


def mask_fill_values(landed: DataFrame) -> DataFrame:
    """Fill values in positions, the day count and the three level arrays become NULL."""
    return landed.select(
        "path", "profile_index",
        F.when(F.col("juld") != F.lit(JULD_FILL), F.col("juld")).alias("juld"),
        F.when(F.col("latitude") != F.lit(MEASURE_FILL), F.col("latitude")).alias("latitude"),
        F.when(F.col("longitude") != F.lit(MEASURE_FILL), F.col("longitude")).alias("longitude"),
        *[masked_array(F.col(m)).alias(m) for m in MEASURES])


def decode_char_fields(landed: DataFrame) -> DataFrame:
    """Character fields as trimmed text and integer codes."""
    return landed.select(
        "path", "profile_index",
        platform_number(F.col("platform_number")).alias("platform"),
        *[F.trim(F.col(c)).alias(c) for c in TEXT_FIELDS],
        digit(F.trim(F.col("position_qc"))).alias("position_qc"),
        digit(F.trim(F.col("juld_qc"))).alias("juld_qc"),
        *[code_digits(F.col(f"{m}_qc")).alias(f"{m}_qc") for m in MEASURES])


def _indices(n: Column) -> Column:
    return F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))


def _size(arr: str) -> Column:
    return F.coalesce(F.size(F.col(arr)), F.lit(0))


def _level(i: Column, m: str) -> list[Column]:
    return [masked(F.get(F.col(m), i)).alias(m),
            digit(F.substring(F.col(f"{m}_qc"), i + 1, 1)).alias(f"{m}_qc")]


def explode_levels(landed: DataFrame) -> DataFrame:
    """One row per level index up to the longest of the three arrays; missing elements NULL."""
    n = F.greatest(*[_size(m) for m in MEASURES])
    return (landed.select("*", F.explode(_indices(n)).alias("level_no"))
            .select("path", "profile_index", "level_no",
                    *[c for m in MEASURES for c in _level(F.col("level_no"), m)]))


def is_multi_profile(path) -> Column:
    return F.col(path).endswith("_prof.nc") if isinstance(path, str) else path.endswith("_prof.nc")


def drop_empty_levels(landed: DataFrame, tested: tuple[str, ...] = ("temp",)) -> DataFrame:
    """Levels of multi-profile files, without those where every ``tested`` measure is missing.

    By default a level without temperature is dropped even if it has salinity;
    ``tested=("temp", "psal")`` keeps salinity-only levels.
    """
    present = F.lit(False)
    for m in tested:
        present = present | F.col(m).isNotNull()
    return (explode_levels(landed.filter(is_multi_profile("path")))
            .filter(present)
            .select("path", "profile_index", "level_no", "pres", "temp", "psal"))


def failure_reason(landed: DataFrame) -> DataFrame:
    """Per distinct path, the first decoding failure that applies, or NULL if it decodes.

    bad_reference_date: a reference time that is not 14 digits of a real instant;
    bad_platform: a platform number that is not an integer; no_pressure: a row
    without a pressure array.
    """
    bad_ref = reference_time(landed).isNull()
    bad_plat = platform_number(F.col("platform_number")).isNull()
    no_pres = F.col("pres").isNull()
    agg = landed.groupBy("path").agg(F.bool_or(bad_ref).alias("r"), F.bool_or(bad_plat).alias("p"),
                                     F.bool_or(no_pres).alias("n"))
    reason = (F.when(F.col("r"), F.lit("bad_reference_date"))
              .when(F.col("p"), F.lit("bad_platform"))
              .when(F.col("n"), F.lit("no_pressure")))
    return agg.select("path", reason.alias("reason"))


def quarantine_failed_files(landed: DataFrame) -> DataFrame:
    """Landed files that fail decoding, each with its reason."""
    return failure_reason(landed).filter(F.col("reason").isNotNull())


# DuckDB statements of the decoding rules.
_TS = ("CASE WHEN regexp_full_match({c}, '[0-9]{{14}}') THEN CAST(try_strptime({c}, '%Y%m%d%H%M%S') "
       "AS TIMESTAMPTZ) END")

PARSE_TIMESTAMPS_SQL = f"""
SELECT path, profile_index, {_TS.format(c='reference_date_time')} AS reference_time,
       {_TS.format(c='date_creation')} AS created, {_TS.format(c='date_update')} AS updated
FROM landed_profiles
"""

JULIAN_TO_TIMESTAMP_SQL = f"""
SELECT path, profile_index, juld,
       CASE WHEN juld IS NOT NULL AND NOT isnan(juld) AND juld <> 999999 AND abs(juld) < 1e8 THEN
         to_timestamp(epoch({_TS.format(c='reference_date_time')}) + round(juld * 86400)) END AS datetime
FROM landed_profiles
"""

MASK_FILL_VALUES_SQL = """
SELECT path, profile_index, CASE WHEN juld <> 999999 THEN juld END AS juld,
       CASE WHEN latitude <> 99999 THEN latitude END AS latitude,
       CASE WHEN longitude <> 99999 THEN longitude END AS longitude,
       list_transform(pres, lambda x: CASE WHEN NOT isnan(x) AND x <> 99999 THEN x END) AS pres,
       list_transform(temp, lambda x: CASE WHEN NOT isnan(x) AND x <> 99999 THEN x END) AS temp,
       list_transform(psal, lambda x: CASE WHEN NOT isnan(x) AND x <> 99999 THEN x END) AS psal
FROM landed_profiles
"""

QUARANTINE_FAILED_FILES_SQL = f"""
SELECT path, CASE WHEN bool_or({_TS.format(c='reference_date_time')} IS NULL) THEN 'bad_reference_date'
                  WHEN bool_or(NOT coalesce(regexp_full_match(trim(platform_number), '[+-]?[0-9]+'), false)
                               OR TRY_CAST(trim(platform_number) AS INTEGER) IS NULL) THEN 'bad_platform'
                  WHEN bool_or(pres IS NULL) THEN 'no_pressure' END AS reason
FROM landed_profiles GROUP BY path
HAVING reason IS NOT NULL
"""

_DIGIT_SQL = "CASE WHEN regexp_full_match({x}, '[0-9]') THEN CAST({x} AS SMALLINT) END"
_PLATFORM_SQL = ("CASE WHEN regexp_full_match(trim(platform_number), '[+-]?[0-9]+') "
                 "THEN TRY_CAST(trim(platform_number) AS INTEGER) END")


def _codes_sql(c: str) -> str:
    d = _DIGIT_SQL.format(x=f"substr({c}, i + 1, 1)")
    return f"CASE WHEN {c} IS NOT NULL THEN list_transform(range(length({c})), lambda i: {d}) END AS {c}"


DECODE_CHAR_FIELDS_SQL = f"""
SELECT path, profile_index, {_PLATFORM_SQL} AS platform,
       trim(data_centre) AS data_centre, trim(dc_reference) AS dc_reference, trim(data_mode) AS data_mode,
       trim(inst_reference) AS inst_reference,
       {_DIGIT_SQL.format(x='trim(position_qc)')} AS position_qc, {_DIGIT_SQL.format(x='trim(juld_qc)')} AS juld_qc,
       {_codes_sql('pres_qc')}, {_codes_sql('temp_qc')}, {_codes_sql('psal_qc')}
FROM landed_profiles
"""


def _level_sql(m: str) -> str:
    v = f"{m}[level_no + 1]"
    d = _DIGIT_SQL.format(x=f"substr({m}_qc, level_no + 1, 1)")
    return f"CASE WHEN NOT isnan({v}) AND {v} <> 99999 THEN {v} END AS {m}, {d} AS {m}_qc"


_EXPLODED_SQL = f"""
WITH l AS (SELECT *, greatest(coalesce(len(pres), 0), coalesce(len(temp), 0), coalesce(len(psal), 0)) AS n
           FROM landed_profiles),
x AS (SELECT *, CAST(unnest(range(n)) AS INTEGER) AS level_no FROM l WHERE n > 0),
e AS (SELECT path, profile_index, level_no, {_level_sql('pres')}, {_level_sql('temp')}, {_level_sql('psal')}
      FROM x)
"""

EXPLODE_LEVELS_SQL = _EXPLODED_SQL + "SELECT * FROM e"

DROP_EMPTY_LEVELS_SQL = _EXPLODED_SQL + """
SELECT path, profile_index, level_no, pres, temp, psal FROM e
WHERE ends_with(path, '_prof.nc') AND temp IS NOT NULL
"""

_BAD_FILE_SQL = (f"bool_or({_TS.format(c='reference_date_time')} IS NULL) OR bool_or({_PLATFORM_SQL} IS NULL) "
                 "OR bool_or(pres IS NULL)")

ARCHIVE_COMPLETION_SQL = f"""
WITH m AS (SELECT DISTINCT archive, path, regexp_extract(path, '[^/]*$') AS basename
           FROM landed_profiles WHERE archive IS NOT NULL),
bad AS (SELECT path, {_BAD_FILE_SQL} AS failed FROM landed_profiles WHERE archive IS NOT NULL GROUP BY path),
k AS (SELECT DISTINCT basename FROM float_files WHERE basename IS NOT NULL)
SELECT m.archive, count(*) AS members,
       CAST(sum(CASE WHEN k.basename IS NULL AND bad.failed THEN 1 ELSE 0 END) AS BIGINT) AS failed,
       sum(CASE WHEN k.basename IS NULL AND bad.failed THEN 1 ELSE 0 END) = 0 AS complete
FROM m LEFT JOIN k USING (basename) LEFT JOIN bad USING (path)
GROUP BY m.archive
"""

LANDED_COLUMNS = ["path", "archive", "file_hash", "profile_index", "reference_date_time", "date_creation",
                  "date_update", "platform_number", "cycle_number", "data_centre", "dc_reference", "data_mode",
                  "juld", "juld_qc", "inst_reference", "latitude", "longitude", "position_qc"] + [
    f"{m}{s}" for m in MEASURES for s in ("", "_qc", "_adjusted", "_adjusted_qc", "_adjusted_error")]
_FILLED_SQL = " + ".join(f"CAST({c} IS NOT NULL AS INTEGER)" for c in LANDED_COLUMNS)

LOAD_PROFILES_SQL = f"""
WITH base AS (SELECT *, row_number() OVER () AS arrival, {_FILLED_SQL} AS filled FROM landed_profiles),
rows AS (SELECT * EXCLUDE (arrival, filled, rn) FROM (
           SELECT *, row_number() OVER (PARTITION BY path, profile_index ORDER BY filled DESC, arrival) AS rn
           FROM base) WHERE rn = 1),
files AS (SELECT DISTINCT path, regexp_extract(path, '[^/]*$') AS basename FROM rows),
new AS (SELECT * FROM files WHERE basename NOT IN (SELECT basename FROM float_files WHERE basename IS NOT NULL)),
first AS (SELECT basename, min(path) AS path FROM new GROUP BY basename),
bad AS (SELECT path FROM rows WHERE path IN (SELECT path FROM first) GROUP BY path HAVING {_BAD_FILE_SQL}),
take AS (SELECT * FROM rows WHERE path IN (SELECT path FROM first) AND path NOT IN (SELECT path FROM bad))
SELECT path, profile_index, {_PLATFORM_SQL} AS platform, cycle_number AS cycle, trim(data_mode) AS data_mode,
       CASE WHEN juld IS NOT NULL AND NOT isnan(juld) AND juld <> 999999 AND abs(juld) < 1e8 THEN
         to_timestamp(epoch({_TS.format(c='reference_date_time')}) + round(juld * 86400)) END AS datetime,
       CASE WHEN latitude <> 99999 THEN latitude END AS latitude,
       CASE WHEN longitude <> 99999 THEN longitude END AS longitude,
       {_DIGIT_SQL.format(x='trim(position_qc)')} AS position_qc, {_DIGIT_SQL.format(x='trim(juld_qc)')} AS datetime_qc,
       CAST(CASE WHEN ends_with(regexp_extract(path, '[^/]*$'), '_prof.nc')
                 THEN len(pres) - coalesce(len(list_filter(temp[1:len(pres)], lambda t: t IS NULL OR t = 99999)), 0)
                      - greatest(len(pres) - coalesce(len(temp), 0), 0)
                 ELSE len(pres) END AS INTEGER) AS n_levels
FROM take
"""
