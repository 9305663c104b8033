"""Landed float files: decoders and file selection against DuckDB or plain-Python versions."""

from __future__ import annotations

import datetime as dt
import math
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from frames import assert_frames_match, duck
from seastate.operators import ingest as ops
from seastate.operators import versions
from seastate.plans import ingest as jobs
from seastate.sources import landed as dec
from seastate.sources.tables import Tables

CASES = [
    ("parse_timestamps", jobs.parse_timestamps, dec.PARSE_TIMESTAMPS_SQL),
    ("julian_to_timestamp", jobs.julian_to_timestamp, dec.JULIAN_TO_TIMESTAMP_SQL),
    ("mask_fill_values", jobs.mask_fill_values, dec.MASK_FILL_VALUES_SQL),
    ("quarantine_failed_files", jobs.quarantine_failed_files, dec.QUARANTINE_FAILED_FILES_SQL),
    ("new_files_by_name", jobs.new_files_by_name, ops.NEW_FILES_BY_NAME_SQL),
    ("new_files_by_hash", jobs.new_files_by_hash, ops.NEW_FILES_BY_HASH_SQL),
    ("ledger_duplicates", jobs.ledger_duplicates, ops.LEDGER_DUPLICATES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small", "medium", "odd"])
def test_against_sql(spark, request, which, name, job, sql):
    folder = request.getfixturevalue(which)
    assert_frames_match(job(spark, folder), duck(folder, sql))


def _landed(folder):
    return pd.read_parquet(os.path.join(folder, "landed_profiles.parquet"))


def _digit(ch):
    return int(ch) if ch is not None and len(ch) == 1 and ch.isdigit() else None


def _mask(x):
    if x is None or (isinstance(x, float) and math.isnan(x)) or x == 99999.0:
        return None
    return float(x)


def _arr(a):
    return None if a is None else list(a)


def test_explode_levels_brute_force(spark, odd):
    got = [tuple(r) for r in jobs.explode_levels(spark, odd).collect()]
    want = []
    for r in _landed(odd).itertuples():
        arrs = {m: _arr(getattr(r, m)) for m in ("pres", "temp", "psal")}
        n = max(len(a) if a is not None else 0 for a in arrs.values())
        for i in range(n):
            row = [r.path, r.profile_index, i]
            for m in ("pres", "temp", "psal"):
                a, q = arrs[m], getattr(r, f"{m}_qc")
                row.append(_mask(a[i]) if a is not None and i < len(a) else None)
                row.append(_digit(q[i]) if q is not None and i < len(q) else None)
            want.append(tuple(row))
    assert len(got) == len(want)
    norm = lambda rows: sorted((tuple(None if v is None else (round(v, 3) if isinstance(v, float) else v)
                                      for v in row) for row in rows), key=repr)
    assert norm(got) == norm(want)


def test_decode_char_fields_cases(spark):
    # Made-up landed row with blank and non-digit codes for the test.
    rows = [("a/x.nc", 0, " 6900123 ", "IF ", "1", " ", "1 2x", "12")]
    df = spark.createDataFrame(rows, "path string, profile_index int, platform_number string, data_centre string, "
                                     "position_qc string, juld_qc string, pres_qc string, temp_qc string")
    for c in ("dc_reference", "data_mode", "inst_reference"):
        df = df.withColumn(c, df.data_centre)
    df = df.withColumn("psal_qc", df.temp_qc.substr(1, 0))
    r = dec.decode_char_fields(df).collect()[0]
    assert r.platform == 6900123 and r.data_centre == "IF" and r.position_qc == 1 and r.juld_qc is None
    assert r.pres_qc == [1, None, 2, None] and r.temp_qc == [1, 2] and r.psal_qc == []


def test_julian_example(spark):
    df = spark.createDataFrame([("p", 0, "19500101000000", 27028.75)],
                               "path string, profile_index int, reference_date_time string, juld double")
    assert dec.julian_to_timestamp(df).collect()[0].datetime == dt.datetime(2024, 1, 1, 18, 0, 0)


def test_load_profiles_summary_brute_force(spark, medium):
    got = jobs.load_profiles(spark, medium).toPandas()
    landed = _landed(medium)
    landed = landed.loc[~landed.astype(str).duplicated()]
    ledger = set(pd.read_parquet(os.path.join(medium, "float_files.parquet")).basename.dropna())
    landed["basename"] = landed.path.str.split("/").str[-1]
    new = landed[~landed.basename.isin(ledger)]
    first = new.groupby("basename").path.min()
    take = new[new.path.isin(set(first))]

    def fails(g):
        ref_ok = g.reference_date_time.map(lambda s: s is not None and len(s) == 14 and s.isdigit()
                                           and pd.to_datetime(s, format="%Y%m%d%H%M%S", errors="coerce")
                                           is not pd.NaT)
        plat_ok = g.platform_number.map(lambda s: s is not None and s.strip().lstrip("+-").isdigit())
        return not (ref_ok.all() and plat_ok.all() and g.pres.notna().all())

    bad = {p for p, g in take.groupby("path") if fails(g)}
    ok = take[~take.path.isin(bad)]
    want = {}
    for r in ok.itertuples():
        n = len(r.pres)
        if r.basename.endswith("_prof.nc"):
            t = list(r.temp) if r.temp is not None else []
            n = sum(1 for i in range(n) if i < len(t) and t[i] is not None and t[i] == t[i] and t[i] != 99999.0
                    or (i < len(t) and t[i] is not None and t[i] != t[i]))
        want[(r.path, r.profile_index)] = n
    assert {(r.path, r.profile_index): r.n_levels for r in got.itertuples()} == want


def test_second_load_adds_nothing(spark, medium):
    t = Tables(spark, medium)
    first = ops.load_batch(t.landed_profiles, t.float_files)
    ledger = t.float_files.unionByName(first["files"])
    again = ops.load_batch(t.landed_profiles, ledger)
    assert first["summary"].count() > 0
    assert again["summary"].count() == 0 and again["files"].count() == 0


def test_failed_files_stay_out_of_the_ledger(spark, odd):
    t = Tables(spark, odd)
    batch = ops.load_batch(t.landed_profiles, t.float_files)
    rejected = {r.path for r in batch["rejects"].collect()}
    loaded = {r.path for r in batch["summary"].select("path").distinct().collect()}
    names = {r.basename for r in batch["files"].collect()}
    assert not rejected & loaded
    assert not {p.split("/")[-1] for p in rejected} & names


def test_archive_completion_and_sampling(spark, medium):
    t = Tables(spark, medium)
    res = {r.archive: r for r in ops.archive_completion(t.landed_profiles, t.float_files).collect()}
    landed = _landed(medium)
    for a, g in landed[landed.archive.notna()].groupby("archive"):
        assert res[a].members == g.path.nunique()
        assert res[a].complete == (res[a].failed == 0)
    picked = [r.archive for r in ops.sample_archives(t.landed_profiles, t.float_files, 2, seed=7).collect()]
    again = [r.archive for r in ops.sample_archives(t.landed_profiles, t.float_files, 2, seed=7).collect()]
    assert picked == again and len(set(picked)) == len(picked) <= 2


def test_load_records_superseded_profiles_as_ids(spark, medium):
    from seastate.operators import versions as vops
    from seastate.session import run_folder

    t = Tables(spark, medium)
    root = run_folder(spark, "load_test")
    batch = ops.load_batch(t.landed_profiles, t.float_files)
    jobs.publish_load(spark, root, batch, t.float_profiles)
    current = jobs.current_profiles(spark, root, t.float_profiles)
    whole = t.float_profiles.select(*ops.PROFILE_FIELDS).unionByName(
        spark.read.parquet(f"{root}/float_profiles_added").select(*ops.PROFILE_FIELDS))
    want = vops.drop_superseded_realtime(whole)
    assert sorted(r.id for r in current.select("id").collect()) == sorted(r.id for r in want.select("id").collect())


def test_second_scheduled_load_adds_nothing(spark, small):
    from seastate.session import run_folder

    t = Tables(spark, small)
    root = run_folder(spark, "load_twice")
    first = jobs.load_profiles(spark, small, root=root)
    ledger = t.float_files.unionByName(spark.read.parquet(f"{root}/float_files_added"))
    second = jobs.load_profiles(spark, small, ledger=ledger)
    assert first.count() > 0 and second.count() == 0


def test_loads_continue_by_themselves(spark, medium, tmp_path):
    landed = spark.read.parquet(f"{medium}/landed_profiles.parquet")
    platforms = sorted(r[0] for r in landed.select("platform_number").distinct().collect() if r[0])
    half = platforms[len(platforms) // 2]
    folder = str(tmp_path / "data")
    for name in ("float_files", "float_profiles"):
        spark.read.parquet(f"{medium}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    early = landed.groupBy("path").agg(F.max("platform_number").alias("p")).filter(F.col("p") < half).select("path")
    landed.join(early, "path", "left_semi").write.parquet(f"{folder}/landed_profiles.parquet")
    first = {tuple(r) for r in jobs.load_profiles(spark, folder).collect()}
    landed.join(early, "path", "left_anti").write.mode("append").parquet(f"{folder}/landed_profiles.parquet")
    second = {tuple(r) for r in jobs.load_profiles(spark, folder).collect()}
    store = jobs.profile_store(spark, folder)
    sizes = lambda: {n: store.read(n).count() for n in ("loaded", "float_files_added", "float_levels_added", "rejects")}
    before = sizes()
    again = jobs.load_profiles(spark, folder).collect()
    assert first and first < second and {tuple(r) for r in again} == second and len(again) == len(second)
    assert sizes() == before
    names = [r.basename for r in store.read("float_files_added").collect()]
    assert len(names) == len(set(names))
    # what is superseded is the same as after one load of everything
    stored = spark.read.parquet(f"{folder}/float_profiles.parquet").select(*ops.PROFILE_FIELDS)
    whole = stored.unionByName(store.read("float_profiles_added").select(*ops.PROFILE_FIELDS))
    left = whole.join(store.read("removed_profiles").select("id"), "id", "left_anti")
    want = versions.drop_superseded_realtime(whole)
    assert sorted(r.id for r in left.select("id").collect()) == sorted(r.id for r in want.select("id").collect())
