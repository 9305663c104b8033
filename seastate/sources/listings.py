"""Discovering float files: archive links in listing pages, daily files present in the landing.

Both are column expressions over whole tables: the pages are scanned with
``regexp_extract_all`` and exploded, and the expected daily names are
generated with ``sequence`` and matched with an equi-join on the name.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seastate.sources.landed import basename

# An <a ...>text</a> element (any case, text may span lines).
ANCHOR = r"(?is)<a\s[^>]*>.*?</a>"
# Its href attribute value, quoted or bare.
HREF = r"""(?is)^<a\s(?:[^>]*?\s)?href\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))"""
# Link text between the opening tag and </a>.
TEXT = r"(?is)^<a\s[^>]*>(.*)</a>$"
# Float data archive names: argo_, two characters, digits, .tgz.
ARCHIVE_NAME = r"^argo_..[0-9]+\.tgz$"
# Default day range of the daily file catalog, inclusive.
CATALOG_START = _dt.date(2004, 2, 1)
CATALOG_END = _dt.date(2024, 2, 1)
MODES = ("R", "D")


def archive_listing(pages: DataFrame) -> DataFrame:
    """One row per archive link of any page: page id, href as written, trimmed link text."""
    anchors = pages.select("page_id", F.explode(F.regexp_extract_all("html", F.lit(ANCHOR), 0)).alias("a"))
    href = F.coalesce(*[F.nullif(F.regexp_extract("a", HREF, g), F.lit("")) for g in (1, 2, 3)])
    has_href = F.col("a").rlike(r"(?is)^<a\s(?:[^>]*?\s)?href\s*=")
    return (anchors.filter(has_href)
            .select("page_id", F.coalesce(href, F.lit("")).alias("href"),
                    F.trim(F.regexp_extract("a", TEXT, 1)).alias("name"))
            .filter(F.col("name").rlike(ARCHIVE_NAME)))


def daily_file_catalog(landed: DataFrame, start=CATALOG_START, end=CATALOG_END) -> DataFrame:
    """For each day and mode R, D, the landed daily file ``<mode>yyyyMMdd_prof.nc`` if present."""
    spark = landed.sparkSession
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("day"))
    expected = (days.select("day", F.explode(F.array(*[F.lit(m) for m in MODES])).alias("data_mode"))
                .withColumn("basename", F.concat("data_mode", F.date_format("day", "yyyyMMdd"),
                                                 F.lit("_prof.nc"))))
    present = (landed.select("path").distinct().withColumn("basename", basename("path"))
               .groupBy("basename").agg(F.min("path").alias("path")))
    return expected.join(present, "basename", "inner").select("day", "data_mode", "basename", "path")


DAILY_FILE_CATALOG_SQL = """
WITH d AS (SELECT CAST(day AS DATE) AS day, m AS data_mode,
                  m || strftime(day, '%Y%m%d') || '_prof.nc' AS basename
           FROM range(DATE '2004-02-01', DATE '2024-02-01' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(day),
                (VALUES ('R'), ('D')) v(m)),
p AS (SELECT regexp_extract(path, '[^/]*$') AS basename, min(path) AS path FROM landed_profiles GROUP BY 1)
SELECT d.day, d.data_mode, d.basename, p.path FROM d JOIN p USING (basename)
"""

ARCHIVE_LISTING_SQL = r"""
WITH a AS (SELECT page_id, unnest(regexp_extract_all(html, '(?is)<a\s[^>]*>.*?</a>')) AS a FROM pages),
h AS (SELECT page_id, a FROM a WHERE regexp_matches(a, '(?is)^<a\s(?:[^>]*?\s)?href\s*='))
SELECT page_id,
       coalesce(NULLIF(regexp_extract(a, '(?is)^<a\s(?:[^>]*?\s)?href\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s>]+))', 1), ''),
                NULLIF(regexp_extract(a, '(?is)^<a\s(?:[^>]*?\s)?href\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s>]+))', 2), ''),
                NULLIF(regexp_extract(a, '(?is)^<a\s(?:[^>]*?\s)?href\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s>]+))', 3), ''),
                '') AS href,
       trim(regexp_extract(a, '(?is)^<a\s[^>]*>(.*)</a>$', 1)) AS name
FROM h WHERE regexp_matches(trim(regexp_extract(a, '(?is)^<a\s[^>]*>(.*)</a>$', 1)), '^argo_..[0-9]+\.tgz$')
"""
