"""Archive links in listing pages and the daily file catalog."""

from __future__ import annotations

import datetime as dt

from frames import assert_frames_match, duck
from seastate.plans import ingest as jobs
from seastate.sources import listings


def test_archive_links(spark):
    # Made-up listing pages for the test.
    pages = [(1, '<html><a href="argo_aa202401.tgz">argo_aa202401.tgz</a> <A HREF=\'x/argo_bb1.tgz\'> argo_bb1.tgz </A>'
                 '<a href="argo_c1.tgz">argo_c1.tgz</a><a name="n">argo_dd2.tgz</a>'
                 '<a href="y">argo_ee12.TGZ</a><a href="z">argo_ff12.tgz</a></html>'),
             (2, None), (3, '<a href=q>argo_gg3.tgz</a><a href=q>argo_gg3.tgz</a>')]
    df = spark.createDataFrame(pages, "page_id long, html string")
    got = sorted(tuple(r) for r in listings.archive_listing(df).collect())
    assert got == [(1, "argo_aa202401.tgz", "argo_aa202401.tgz"), (1, "x/argo_bb1.tgz", "argo_bb1.tgz"),
                   (1, "z", "argo_ff12.tgz"), (3, "q", "argo_gg3.tgz"), (3, "q", "argo_gg3.tgz")]


def test_archive_listing_reads_pages(spark, small):
    assert jobs.archive_listing(spark, small).columns == ["page_id", "href", "name"]


def test_daily_catalog(spark, medium, odd):
    for folder in (medium, odd):
        assert_frames_match(jobs.daily_file_catalog(spark, folder), duck(folder, listings.DAILY_FILE_CATALOG_SQL))
    landed = spark.createDataFrame([("b/R20240131_prof.nc",), ("a/R20240131_prof.nc",), ("D20040201_prof.nc",),
                                    ("D20040131_prof.nc",), ("R20240202_prof.nc",)], "path string")
    got = sorted(tuple(r) for r in listings.daily_file_catalog(landed).collect())
    assert got == [(dt.date(2004, 2, 1), "D", "D20040201_prof.nc", "D20040201_prof.nc"),
                   (dt.date(2024, 1, 31), "R", "R20240131_prof.nc", "a/R20240131_prof.nc")]
