"""Remaining ingest and maintenance jobs against DuckDB statements of the same rules."""

from __future__ import annotations

import pytest

from frames import assert_frames_match, duck
from seastate.operators import maintenance as mops
from seastate.plans import ingest as jobs
from seastate.plans import key_changes as kjobs
from seastate.sources import landed as dec

CASES = [
    ("decode_char_fields", jobs.decode_char_fields, dec.DECODE_CHAR_FIELDS_SQL),
    ("explode_levels", jobs.explode_levels, dec.EXPLODE_LEVELS_SQL),
    ("drop_empty_levels", jobs.drop_empty_levels, dec.DROP_EMPTY_LEVELS_SQL),
    ("archive_completion", jobs.archive_completion, dec.ARCHIVE_COMPLETION_SQL),
    ("load_profiles", jobs.load_profiles, dec.LOAD_PROFILES_SQL),
    ("cascade_changes", kjobs.cascade_changes, mops.CASCADE_CHANGES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["medium", "odd"])
def test_against_sql(spark, request, which, name, job, sql):
    folder = request.getfixturevalue(which)
    assert_frames_match(job(spark, folder), duck(folder, sql))
