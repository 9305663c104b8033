"""Quality-code predicates.

Codes: 0 not checked, 1 good, 2 probably good, 3 bad but perhaps correctable,
4 bad, 5 changed, 8 interpolated, 9 missing.  A NULL code never passes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Codes accepted for a profile's position and time: good, probably good, changed, interpolated.
GOOD_POSITION_TIME = (1, 2, 5, 8)
# Codes accepted for a measurement: good, probably good.
GOOD_MEASURE = (1, 2)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def qc_in(code, accepted=GOOD_MEASURE) -> Column:
    """TRUE when the code is one of ``accepted``.

    A NULL code gives NULL, which a filter treats as failing; kept as a plain
    ``IN`` so the predicate reaches the Parquet scan.  Use ``qc_passes`` where
    the result must be a definite boolean.
    """
    return _col(code).isin(*accepted)


def qc_passes(code, accepted=GOOD_MEASURE) -> Column:
    """Like ``qc_in`` but FALSE, not NULL, for a NULL code."""
    return F.coalesce(qc_in(code, accepted), F.lit(False))


def nan_to_null(c) -> Column:
    """NaN compares above every number in Spark; most jobs want it treated as missing."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)
