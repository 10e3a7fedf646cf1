"""Operators checked against brute-force versions and hand-computed rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quakeset.operators import checks, ids, records as R, textmatch
from quakeset.sources.files import read_table


def sf(data_dir, name="sf0.01"):
    return f"{data_dir}/{name}"


def test_textmatch_matches_brute_force(spark, data_dir):
    files = read_table(spark, sf(data_dir), "knet_files").select("path")
    names = [r.path.rsplit("/", 1)[1] for r in files.collect()]
    needles = sorted({n[i:i + L] for n in names[:6] for L in (1, 3, 4, 5, 19) for i in (0, 3)} | {"nothere", "E"})
    got = {r.needle: (r.hits, r.path) for r in
           textmatch.match_needles(spark.createDataFrame([(x,) for x in needles], "needle string"), files).collect()}
    paths = [r.path for r in files.collect()]
    for needle in needles:
        hits = [p for p in paths if needle in p.rsplit("/", 1)[1]]
        assert got[needle][0] == len(hits), needle
        assert got[needle][1] == (hits[0] if len(hits) == 1 else None)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_dense_ids_match_sorted_rank(spark, data_dir, scale):
    a = read_table(spark, f"{data_dir}/{scale}", "archive_metadata").select("dataset", "id", "event_id", "station_id")
    out = ids.assign_dense_ids(a, ["event_id", "station_id", "id"], by="dataset", id_col="new_id").collect()
    rows = sorted(out, key=lambda r: (r.dataset, r.event_id is not None, r.event_id or "",
                                      r.station_id is not None, r.station_id or "", r.id))
    expected = {}
    counter = {}
    for r in rows:
        counter[r.dataset] = counter.get(r.dataset, 0) + 1
        expected[(r.dataset, r.id)] = counter[r.dataset]
    assert {(r.dataset, r.id): r.new_id for r in out} == expected


def test_pga_and_time_checks(spark):
    df = spark.createDataFrame([(1.0, 1.2, True), (1.0, 1.5, False), (None, 1.0, False), (1.0, None, False),
                                (float("nan"), 1.0, False)], "c double, s double, want boolean")
    for r in df.select(checks.pga_ok(F.col("c"), F.col("s")).alias("ok"), "want").collect():
        assert r.ok == r.want
    t = dt.datetime
    rows = spark.createDataFrame([(t(2020, 1, 1), t(2020, 1, 2), t(2020, 1, 3), True),
                                  (t(2020, 1, 1), t(2020, 1, 1), None, False),
                                  (None, t(2020, 1, 2), t(2020, 1, 1), False),
                                  (t(2020, 1, 5), None, t(2020, 1, 1), True)],
                                 "o timestamp_ntz, p timestamp_ntz, s timestamp_ntz, want boolean")
    for r in rows.select(checks.time_order_ok(F.col("o"), F.col("p"), F.col("s")).alias("ok"), "want").collect():
        assert r.ok == r.want


def test_sampling_rate_is_whole_or_zero(spark):
    df = spark.createDataFrame([(0.01,), (0.005,), (0.003,), (None,)], "dt double")
    got = [r.r for r in df.select(R.sampling_rate(F.col("dt")).alias("r")).collect()]
    assert got == [100, 200, 0, 0]


def test_conform_schema_casts(spark):
    df = spark.createDataFrame([("E1", "S1", "4.0", "yes", "1.5"), ("E2", "S2", "2.5", "True", ""),
                                ("E3", "S3", None, "0", "x")],
                               "event_id string, station_id string, filter_order string, vs30measured string, vs30 string")
    rows = {r.event_id: r for r in checks.conform_schema(df).collect()}
    assert rows["E1"].filter_order == 4 and rows["E1"].field == "vs30measured"
    assert rows["E2"].field == "filter_order" and rows["E2"].vs30measured is True and rows["E2"].vs30 is None
    assert rows["E3"].filter_order == 0 and rows["E3"].vs30measured is False and rows["E3"].field == "vs30"


def test_header_consensus_matches_brute_force(spark, data_dir):
    from quakeset.plans import runs
    root = f"{data_dir}/sf0.01"
    comps = {r.path: r for r in runs.ingest_dyna(spark, root).collect()}
    entries = runs.esm_headers(spark, root).collect()
    per_file = {}
    for e in entries:
        per_file.setdefault(e.path, {})[e.key] = e.value
    by_record = {}
    for path, c in comps.items():
        by_record.setdefault(c.record_key, []).append((path, c.error))
    want = set()
    for rk, files in by_record.items():
        if any(err is not None for _, err in files):
            continue
        maps = [per_file.get(p, {}) for p, _ in files]
        for k, v in maps[0].items():
            if all(m.get(k) == v for m in maps):
                want.add((rk, k, v))
    got = {(r.record_key, r.key, r.value) for r in runs.header_consensus_esm(spark, root).collect()}
    assert got == want and got


def test_map_columns_keeps_and_renames_exact_names(spark):
    from quakeset.operators.catalogs import map_columns
    df = spark.createDataFrame([("a", "b", "c")], "`evLat._Meta` string, `VS30  ` string, extra string")
    out = map_columns(df, {"evLat._Meta": "event_latitude", "VS30  ": None})
    assert out.columns == ["event_latitude", "VS30  "] and out.first()[0] == "a"
