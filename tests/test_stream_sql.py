"""Stream end states and listing links against DuckDB statements of the same rules."""

from __future__ import annotations

import pytest
from seastate.sources import listings


def test_archive_listing_sql_on_made_up_pages():
    import duckdb

    con = duckdb.connect()
    # Made-up listing page for the test.
    con.execute("CREATE TABLE pages AS SELECT 1::BIGINT AS page_id, "
                "'<a href=\"argo_aa1.tgz\">argo_aa1.tgz</a><a href=x>argo_b1.tgz</a>' AS html")
    rows = con.execute(listings.ARCHIVE_LISTING_SQL).fetchall()
    assert rows == [(1, "argo_aa1.tgz", "argo_aa1.tgz")]
