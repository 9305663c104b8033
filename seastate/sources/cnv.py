"""Reading CTD cast files in the Sea-Bird ``.cnv`` text layout.

A file is one cast: header lines starting with ``*`` or ``#`` up to ``*END*``,
then one whitespace-separated row of values per scan.  ``# name i = short: long``
lines say which column holds which quantity, ``# bad_flag = v`` gives the
missing-value marker, and header lines carry the file name, cruise, station,
NMEA position and time (the NMEA time, else ``System UTC``, else ``start_time``).  Each file is read whole (``wholetext``) into one row,
and every field - including the scan series, built with ``transform`` over the
file's lines - is a column expression on that row, so a cast never leaves the
task that read it and no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Short column names that may hold each series, in order of preference.
SERIES_NAMES = {
    "time_s": ["timeS"],  # days of the year (timeJ) and clock counts (timeQ) aren't elapsed seconds
    "pressure": ["prDM", "prdM", "prSM", "pr"],
    "temperature": ["t090C", "t068C", "tv290C", "t090"],
    "salinity": ["sal00", "sal11"],
}
# Month abbreviations of NMEA header times.
NMEA_TIME_FORMAT = "MMM dd yyyy HH:mm:ss"


def _header_value(text: Column, label: str) -> Column:
    """Trimmed text after ``label`` on a header line, NULL if the line is absent."""
    v = F.regexp_extract(text, rf"(?m)^\*+\s*{label}\s*[:=]\s*(.*?)\s*$", 1)
    return F.nullif(v, F.lit(""))


def _coordinate(text: Column) -> Column:
    """Decimal degrees, or ``deg min.min H`` with H in N, S, E, W."""
    t = F.trim(text)
    dm = F.regexp_extract(t, r"^(\d+)\s+(\d+(?:\.\d*)?)\s*([NSEW])$", 1)
    mins = F.regexp_extract(t, r"^(\d+)\s+(\d+(?:\.\d*)?)\s*([NSEW])$", 2)
    hemi = F.regexp_extract(t, r"^(\d+)\s+(\d+(?:\.\d*)?)\s*([NSEW])$", 3)
    from_dm = (dm.cast("double") + mins.cast("double") / 60.0) * F.when(hemi.isin("S", "W"), -1.0).otherwise(1.0)
    plain = F.when(t.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"), t.try_cast("double"))
    return F.when(hemi != "", from_dm).otherwise(plain)


def _column_index(names: Column, candidates: list[str]) -> Column:
    """0-based index of the first candidate short name present, NULL if none."""
    idx = None
    for c in candidates:
        pos = F.array_position(names, F.lit(c))
        e = F.when(pos > 0, pos - 1)
        idx = e if idx is None else F.coalesce(idx, e)
    return idx


def parse_cnv(files: DataFrame, defaults: dict | None = None) -> DataFrame:
    """Casts from a frame of (path, value) whole-file text rows.

    ``defaults`` supplies values for header fields a file lacks (keys: cruise,
    station, latitude, longitude, datetime).
    """
    defaults = defaults or {}
    text, head = F.col("value"), F.col("head")
    lines = F.filter(F.transform(F.split("body", "\n"), lambda l: F.trim(F.regexp_replace(l, "\r", ""))),
                     lambda l: l != F.lit(""))

    def with_default(col: Column, key: str, cast: str | None = None) -> Column:
        if key not in defaults:
            return col
        lit = F.lit(defaults[key])
        return F.coalesce(col, lit.cast(cast) if cast else lit)

    def series(name: str) -> Column:
        def value(cs):
            v = F.get(cs, F.col(f"{name}_at")).try_cast("double")
            return F.when(v.isNull() | (F.col("bad").isNotNull() & (v == F.col("bad"))), F.lit(None)).otherwise(v).try_cast("float")
        return F.when(F.col(f"{name}_at").isNotNull(), F.transform("cells", value)).alias(name)

    start_time = F.regexp_extract(head, r"(?m)^#\s*start_time\s*=\s*([A-Za-z]{3} \d{2} \d{4} \d{2}:\d{2}:\d{2})", 1)
    when = F.coalesce(*[F.try_to_timestamp(t, F.lit(NMEA_TIME_FORMAT)) for t in (
        _header_value(head, r"NMEA UTC \(Time\)"), _header_value(head, "System UTC"), F.nullif(start_time, F.lit("")))])
    # One step after the other, so that header fields are found once per file and not once per scan.
    cut = files.select("path", F.md5(text).alias("file_hash"), F.regexp_extract(text, r"(?s)^(.*?)\*END\*", 1).alias("head"),
                       F.regexp_extract(text, r"(?s)\*END\*[^\n]*\n(.*)$", 1).alias("body"))
    fields = cut.select(
        "file_hash",
        F.coalesce(_header_value(head, "FileName"), F.substring_index("path", "/", -1)).alias("filename"),
        "path",
        with_default(_header_value(head, r"\*?\s*Cruise"), "cruise").alias("cruise"),
        with_default(_header_value(head, r"\*?\s*Station"), "station").alias("station"),
        with_default(when, "datetime", "timestamp").alias("datetime"),
        with_default(_coordinate(_header_value(head, "NMEA Latitude")), "latitude", "double").alias("latitude"),
        with_default(_coordinate(_header_value(head, "NMEA Longitude")), "longitude", "double").alias("longitude"),
        F.regexp_extract_all(head, F.lit(r"(?m)^#\s*name\s+\d+\s*=\s*([^:\s]+)"), 1).alias("names"),
        F.regexp_extract(head, r"(?m)^#\s*bad_flag\s*=\s*(\S+)", 1).try_cast("double").alias("bad"),
        F.transform(lines, lambda l: F.split(l, r"\s+")).alias("cells"))
    placed = fields.withColumns({f"{name}_at": _column_index(F.col("names"), codes) for name, codes in SERIES_NAMES.items()})
    return placed.select("file_hash", "filename", "path", "cruise", "station", "datetime", "latitude", "longitude",
                         *[series(name) for name in SERIES_NAMES])


def read_cnv_files(spark: SparkSession, path: str, glob: str = "*.cnv") -> DataFrame:
    """Every file matching ``glob`` under ``path`` (any depth) as (path, value) whole-text rows."""
    return (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", glob)
            .text(path, wholetext=True)
            .select(F.col("_metadata.file_path").alias("path"), "value"))


def scan_ctd_casts(spark: SparkSession, path: str, defaults: dict | None = None) -> DataFrame:
    """One row per cast file under ``path``: hash, name, cruise, time, position and scan series."""
    return parse_cnv(read_cnv_files(spark, path), defaults)


NUMBER = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
#: Short names of the columns that every received cast must have.
RECEIVED_SERIES = {"time_s": "timeS", "pressure": "prDM", "temperature": "t090C", "salinity": "sal00"}


def parse_received(files: DataFrame) -> DataFrame:
    """Casts from received files (``path, file_hash, content``), each with the reason why it can't load, if any.

    ``reason`` is the first that applies: no_end, no_cruise, no_datetime, no_position, no_column, or
    bad_scans where the scans are not as many as announced or lack a number in a column.
    """
    text = F.decode("content", "ISO-8859-1")
    end = r"(?m)^\*END\*[ \t]*$"
    head = F.when(text.rlike(end), F.split(text, end, 2)[0])

    def after(label: str) -> Column:
        """Text behind a label, never that of the next line."""
        return F.nullif(F.regexp_extract(head, rf"(?m)^[*#]+[ \t]*{label}[ \t]*[:=][ \t]*(.*?)[ \t]*$", 1), F.lit(""))

    numbers = F.transform(F.regexp_extract_all(head, F.lit(r"(?m)^#[ \t]*name[ \t]+(\d+)[ \t]*="), 1), lambda n: n.try_cast("int"))
    codes = F.regexp_extract_all(head, F.lit(r"(?m)^#[ \t]*name[ \t]+\d+[ \t]*=[ \t]*([^:\s]*)"), 1)
    lines = F.filter(F.transform(F.split(F.split(text, end, 2)[1], r"\r?\n"), lambda l: F.trim(F.translate(l, "\t", " "))),
                     lambda l: l != "")
    cut = files.select(
        "path", "file_hash", head.isNotNull().alias("whole"), after("Cruise").alias("cruise"),
        F.try_to_timestamp(after(r"NMEA UTC \(Time\)"), F.lit(NMEA_TIME_FORMAT)).alias("datetime"),
        _coordinate(after("NMEA Latitude")).alias("latitude"), _coordinate(after("NMEA Longitude")).alias("longitude"),
        after("nvalues").try_cast("long").alias("announced"), after("bad_flag").try_cast("double").alias("bad"),
        numbers.alias("numbers"), codes.alias("codes"), F.when(head.isNotNull(), lines).alias("lines"))
    places = [F.get("numbers", F.array_position("codes", F.lit(code)).cast("int") - 1).alias(f"{name}_at")
              for name, code in RECEIVED_SERIES.items()]
    good = ((F.size("lines") == F.col("announced")) & F.forall("lines", lambda l: l.rlike(rf"^{NUMBER}( +{NUMBER})*$")
                                                               & (F.size(F.split(l, " +")) == F.size("codes"))))
    judged = cut.withColumns({
        "cells": F.transform("lines", lambda l: F.split(l, " +")), "good": F.coalesce(good, F.lit(False)),
        **{f"{name}_at": place for name, place in zip(RECEIVED_SERIES, places)}})
    complete = F.greatest(*[F.col(f"{name}_at").isNull() for name in RECEIVED_SERIES])

    def series(name: str) -> Column:
        def value(cells: Column) -> Column:
            v = F.get(cells, F.col(f"{name}_at")).try_cast("double")
            return F.when(F.col("bad").isNull() | (v != F.col("bad")), v).cast("float")
        return F.when(F.col("good"), F.transform("cells", value)).alias(name)

    reason = (F.when(~F.col("whole"), "no_end").when(F.col("cruise").isNull(), "no_cruise")
              .when(F.col("datetime").isNull(), "no_datetime")
              .when(F.col("latitude").isNull() | F.col("longitude").isNull(), "no_position")
              .when(complete, "no_column").when(~F.col("good"), "bad_scans"))
    return judged.select("path", "file_hash", "cruise", "datetime", "latitude", "longitude",
                         *[series(name) for name in RECEIVED_SERIES], reason.alias("reason"))
