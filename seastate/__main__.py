"""Run one job over a data set folder from the command line.

    python -m seastate list
    python -m seastate matchup_report /data/observations --out /data/reports/matchup
    python -m seastate isotherm_depth /data/observations --show 20

Without ``--out`` the job's row count is printed (``--show n`` prints rows as
well).  The session comes from ``spark-submit`` when run there, else a local one.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession

from seastate.plans import archive_load, casts, floats, ingest, key_changes, maintenance, matchup, received_casts, tracks, weather
from seastate.streaming import ingest as stream_ingest
from seastate.streaming import track_speed as stream_speed

JOB_MODULES = [floats, matchup, tracks, maintenance, key_changes, casts, received_casts, ingest, archive_load, weather,
               stream_ingest, stream_speed]


def jobs() -> dict:
    """Every public (spark, folder) job of the job modules that returns rows, by name."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            signature = inspect.signature(fn, eval_str=True)
            params = list(signature.parameters.values())
            if signature.return_annotation is DataFrame and [p.name for p in params[:2]] == ["spark", "folder"] \
                    and all(p.default is not p.empty for p in params[2:]):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m seastate", description=__doc__.split("\n")[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("folder", nargs="?", help="data set folder with one Parquet file per table")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.job == "list":
        print("\n".join(sorted(registry)))
        return 0
    if args.job not in registry or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; 'list' shows the jobs")
    active = SparkSession.getActiveSession()
    if active is None:
        from seastate.session import build_session

        active = build_session()
    df = registry[args.job](active, args.folder)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
        print(f"wrote {args.out}")
    else:
        print(f"{args.job}: {df.count()} rows")
    if args.show:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
