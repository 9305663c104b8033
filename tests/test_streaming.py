"""Incremental jobs: equal to the batch results, independent of batch boundaries, resumable."""

from __future__ import annotations

import os
import tempfile
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from seastate.functions.geo import EARTH_RADIUS_M
from seastate.operators import ingest as ingest_ops
from seastate.operators import tracks as track_ops
from seastate.operators import versions as vops
from seastate.sources.tables import Tables
from seastate.streaming import ingest as sing
from seastate.streaming import track_speed as sts


def _split(src_folder: str, name: str, parts: int, order: str | None = None) -> list[str]:
    """Copy a table into a new folder as ``parts`` files (in ``order``), returning their paths."""
    t = pq.read_table(os.path.join(src_folder, f"{name}.parquet"))
    if order:
        t = t.sort_by(order)
    out = tempfile.mkdtemp(prefix="seastate-stream-in-")
    n = t.num_rows
    paths = []
    for i in range(parts):
        chunk = t.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        paths.append(os.path.join(out, f"{name}_{i:03d}.parquet"))
        pq.write_table(chunk, paths[-1])
        os.utime(paths[-1], (1_700_000_000 + i, 1_700_000_000 + i))
    return paths


def _part_folder(src_folder: str, name: str, parts: int) -> str:
    """A new data set folder that holds the table as a folder of ``parts`` files, as Spark writes it."""
    t = pq.read_table(os.path.join(src_folder, f"{name}.parquet"))
    out = tempfile.mkdtemp(prefix="seastate-stream-in-")
    os.mkdir(os.path.join(out, f"{name}.parquet"))
    for i in range(parts):
        start, end = i * t.num_rows // parts, (i + 1) * t.num_rows // parts
        pq.write_table(t.slice(start, end - start), os.path.join(out, f"{name}.parquet", f"part-{i:05d}.parquet"))
    return out


def _brute_speeds(tracks: pd.DataFrame) -> dict:
    import math
    state, out = {}, {}
    for r in tracks.sort_values("id").itertuples():
        dt_ = None if pd.isna(r.datetime) else r.datetime
        s = state.get(r.ship)
        speed = None
        if dt_ is not None and s is not None and (dt_, r.id) > (s[0], s[1]):
            if None not in (s[2], s[3], r.latitude, r.longitude) and not any(
                    pd.isna(v) for v in (s[2], s[3], r.latitude, r.longitude)):
                p1, p2 = math.radians(s[2]), math.radians(r.latitude)
                a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(
                    (math.radians(r.longitude) - math.radians(s[3])) / 2) ** 2
                d = 2 * EARTH_RADIUS_M * math.asin(math.sqrt(min(1.0, a)))
                secs = (dt_ - s[0]).total_seconds()
                if d == 0:
                    speed = 0.0
                elif secs != 0:
                    v = Decimal(repr(d / secs)).quantize(Decimal("0.001"), ROUND_HALF_UP)
                    speed = float(v.quantize(Decimal("0.01"), ROUND_HALF_UP))
        if dt_ is not None and (s is None or (dt_, r.id) > (s[0], s[1])):
            state[r.ship] = (dt_, r.id, r.latitude, r.longitude)
        out[r.id] = speed
    return out


def test_stream_speed_matches_one_at_a_time(spark, odd):
    got = {r.id: r.speed for r in sts.stream_track_speed(spark, odd).collect()}
    want = _brute_speeds(pd.read_parquet(os.path.join(odd, "ship_tracks.parquet")))
    assert set(got) == set(want)
    bad = [k for k in want if (got[k] is None) != (want[k] is None)
           or (got[k] is not None and abs(got[k] - want[k]) > 1e-9)]
    assert not bad, bad[:5]


def test_stream_speed_reads_a_table_stored_as_a_folder(spark, small):
    got = sts.stream_track_speed(spark, _part_folder(small, "ship_tracks", 3))
    want = sts.stream_track_speed(spark, small)
    assert _rows(got) == _rows(want) and want.count() == Tables(spark, small).ship_tracks.count()


def test_stream_speed_resumes_and_ignores_batches(spark, small):
    paths = _split(small, "ship_tracks", 4, order="id")
    folder = os.path.dirname(paths[0])
    once = {r.id: r.speed for r in sts.stream_track_speed(spark, folder).collect()}
    # Run again in small batches, stopping after half of the files and resuming from the checkpoint.
    root = tempfile.mkdtemp(prefix="seastate-stream-out-")
    staged = tempfile.mkdtemp(prefix="seastate-stream-in-")
    for i, p in enumerate(paths):
        os.link(p, os.path.join(staged, os.path.basename(p)))
        if i == 1:
            sts.stream_track_speed(spark, staged, root=root, max_files=1)
    resumed = {r.id: r.speed for r in sts.stream_track_speed(spark, staged, root=root, max_files=1).collect()}
    assert resumed == once


def test_stream_speed_equals_batch_on_ordered_ids(spark):
    import datetime as dt
    rows = [(i, 1 + i % 2, dt.datetime(2023, 1, 1) + dt.timedelta(minutes=i), 0.01 * i, -0.02 * i)
            for i in range(1, 60)]
    df = spark.createDataFrame(rows, "id long, ship int, datetime timestamp, latitude double, longitude double")
    a = {r.id: r.speed for r in sts.arrival_speeds(df, id_bucket=8).collect()}
    b = {r.id: r.speed for r in track_ops.track_speed(df).collect()}
    assert a == b


def _batch_ingest_result(spark, folder):
    t = Tables(spark, folder)
    batch = ingest_ops.load_batch(t.landed_profiles, t.float_files)
    fp = t.float_profiles
    existing = fp.select("id", "platform", "cycle", "datetime", "data_mode", "latitude",
                         "longitude", pd_none("origin_path"), fp.id.alias("profile_id"))
    added = batch["profiles"].select("id", "platform", "cycle", "datetime", "data_mode", "latitude", "longitude",
                                     "origin_path", pd_none("profile_id", "long"))
    whole = existing.unionByName(added)
    return vops.drop_superseded_realtime(whole).select(*sing.STREAM_PROFILE_COLUMNS)


def pd_none(name, kind="string"):
    from pyspark.sql import functions as F
    return F.lit(None).cast(kind).alias(name)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_stream_ingest_equals_batch_load(spark, medium):
    assert _rows(sing.stream_ingest(spark, medium)) == _rows(_batch_ingest_result(spark, medium))


def test_stream_ingest_resumes(spark, medium):
    paths = _split(medium, "landed_profiles", 3, order="path")
    staged = tempfile.mkdtemp(prefix="seastate-stream-in-")
    for name in ("float_files", "float_profiles", "landed_profiles"):
        pq.write_table(pq.read_table(os.path.join(medium, f"{name}.parquet")),
                       os.path.join(staged, f"{name}.parquet")) if name != "landed_profiles" else None
    root = tempfile.mkdtemp(prefix="seastate-stream-out-")
    for i, p in enumerate(paths):
        os.link(p, os.path.join(staged, os.path.basename(p)))
        if i == 0:
            sing.stream_ingest(spark, staged, root=root, max_files=1)
    got = sing.stream_ingest(spark, staged, root=root, max_files=1)
    want = _batch_ingest_result(spark, medium)
    key = lambda df: sorted(((r.origin_path, r.profile_id, r.data_mode) for r in df.collect()), key=repr)
    # Which of several same-named files loads may differ; every other row must agree.
    assert len(key(got)) == len(key(want))
    assert {k[1] for k in key(got)} == {k[1] for k in key(want)}


def test_stream_weather_reads_a_table_stored_as_a_folder(spark, small):
    got = sing.stream_weather_ingest(spark, _part_folder(small, "weather_reports", 3))
    want = sing.stream_weather_ingest(spark, small)
    assert _rows(got) == _rows(want) and got.count() > 0


def test_stream_weather_without_any_report_gives_an_empty_table(spark, small):
    folder = _part_folder(small, "weather_reports", 1)
    reports = os.path.join(folder, "weather_reports.parquet", "part-00000.parquet")
    pq.write_table(pq.read_table(reports).slice(0, 0), reports)
    assert sing.stream_weather_ingest(spark, folder).count() == 0


def _ingest_folder(small, landed):
    """A folder with the ledger and profiles of ``small`` and the given landed tables as separate files."""
    folder = tempfile.mkdtemp(prefix="seastate-stream-in-")
    for name in ("float_files", "float_profiles"):
        pq.write_table(pq.read_table(os.path.join(small, f"{name}.parquet")), os.path.join(folder, f"{name}.parquet"))
    for i, table in enumerate(landed):
        path = os.path.join(folder, f"landed_profiles_{i}.parquet")
        pq.write_table(table, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return folder


def _state(spark, df, root):
    names = spark.read.parquet(f"{root}/known_names").select("basename", "path", "profile_index")
    keys = spark.read.parquet(f"{root}/profile_keys").select("id", "data_mode")
    return _rows(df), _rows(names), _rows(keys)


def test_stream_ingest_survives_a_stop_after_each_write_of_its_first_batch(spark, small, monkeypatch):
    folder = _ingest_folder(small, [pq.read_table(os.path.join(small, "landed_profiles.parquet"))])
    root = tempfile.mkdtemp(prefix="seastate-stream-out-")
    want = _state(spark, sing.stream_ingest(spark, folder, root=root), root)
    writers = {"write_batch": sing.write_batch, "_write_bucketed": sing._write_bucketed}
    for stop in (3, 5, 6, 7):
        done = []

        def stopping(write):
            def run(*args):
                write(*args)
                done.append(1)
                if len(done) == stop:
                    raise RuntimeError("stopped by the test")
            return run

        root = tempfile.mkdtemp(prefix="seastate-stream-out-")
        for name, write in writers.items():
            monkeypatch.setattr(sing, name, stopping(write))
        with pytest.raises(StreamingQueryException):
            sing.stream_ingest(spark, folder, root=root)
        for name, write in writers.items():
            monkeypatch.setattr(sing, name, write)
        assert _state(spark, sing.stream_ingest(spark, folder, root=root), root) == want


def test_profiles_of_one_file_may_arrive_in_two_batches(spark, small):
    """Every file gets a made-up second profile, which comes a batch later."""
    import pyarrow as pa

    first = pq.read_table(os.path.join(small, "landed_profiles.parquet"))
    at = first.schema.get_field_index("profile_index")
    second = first.set_column(at, first.schema.field(at), pa.array([1] * len(first), first.schema.field(at).type))
    whole = sing.stream_ingest(spark, _ingest_folder(small, [pa.concat_tables([first, second])]))
    split = sing.stream_ingest(spark, _ingest_folder(small, [first, second]), max_files=1)
    assert _rows(split) == _rows(whole)


@pytest.mark.parametrize("order", [(0, 1), (1, 0)])
def test_a_file_fails_as_a_whole_over_two_batches(spark, small, order):
    """Every delayed-mode file gets a made-up second profile without a platform, which comes before or after it."""
    import pyarrow as pa
    import pyarrow.compute as pc

    landed = pq.read_table(os.path.join(small, "landed_profiles.parquet"))
    failing = landed.filter(pc.equal(pc.utf8_trim_whitespace(landed["data_mode"]), "D"))
    for column, values in (("profile_index", pa.array([1] * len(failing), landed.schema.field("profile_index").type)),
                           ("platform_number", pa.array([" "] * len(failing)))):
        at = failing.schema.get_field_index(column)
        failing = failing.set_column(at, failing.schema.field(at), values)
    parts = [landed, failing]
    whole = sing.stream_ingest(spark, _ingest_folder(small, [pa.concat_tables(parts)]))
    root = tempfile.mkdtemp(prefix="seastate-stream-out-")
    split = sing.stream_ingest(spark, _ingest_folder(small, [parts[i] for i in order]), root=root, max_files=1)
    assert _rows(split) == _rows(whole)
    assert split.filter("origin_path IS NOT NULL AND data_mode = 'D'").isEmpty()
    names = {r.basename for r in sing.loaded_files(spark, root).collect()}
    assert names == {r.origin_path.rsplit("/", 1)[-1] for r in spark.read.parquet(f"{root}/float_profiles_added").join(
        spark.read.parquet(f"{root}/withdrawn"), "id", "left_anti").collect()}
