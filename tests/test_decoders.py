"""Golden files for the three text formats and the zip expansion.

All file contents below are made up for the tests.
"""

import datetime as dt
import io
import re
import time
import zipfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quakeset.plans import runs
from quakeset.sources import decoders
from quakeset.sources.files import scan_archives

SCHEMA = T.StructType([T.StructField("path", T.StringType()), T.StructField("modified", T.TimestampNTZType()),
                       T.StructField("length", T.LongType()), T.StructField("content", T.BinaryType())])
NOW = dt.datetime(2024, 1, 1)


def files(spark, items):
    return spark.createDataFrame([(p, NOW, len(c), bytearray(c)) for p, c in items], SCHEMA)


ESM_OK = (b"EVENT_ID: EV-1\r\nSTREAM: HNN\r\nUNITS: cm/s^2\r\nUNITS: cm/s^2\r\n"
          b"SAMPLING_INTERVAL_S: 0.005\r\nDATA_CITATION: x\r\nLOCATION: \r\n"
          b"0.5\r\n-200.0\r\n100\r\n")


def test_dyna_keeps_first_sample_and_scales(spark):
    df = files(spark, [("/a/EV-1/XX.AAA.00.HNN.D.EV-1.ACC.MP.ASC", ESM_OK)])
    row = decoders.ingest_dyna(df).collect()[0]
    assert row.error is None and row.component == "h1"
    assert row.dt == 0.005 and row.n_samples == 3
    assert row.peak == pytest.approx(2.0)
    assert row.record_key == "/a/EV-1/XX.AAA.00.HN.D.EV-1.ACC.MP.ASC"
    assert "DATA_CITATION" not in row.header and row.header["LOCATION"] == ""


@pytest.mark.parametrize("body", [
    b"UNITS: furlongs\nSAMPLING_INTERVAL_S: 0.01\n1\n",
    b"DATA_TYPE: VELOCITY\nSAMPLING_INTERVAL_S: 0.01\n1\n",
    b"UNITS: g\n1\n2\n",
    b"SAMPLING_INTERVAL_S: 0.01\n1\nx2\n",
    b"SAMPLING_INTERVAL_S: 0.01\n1\nnan\n",
])
def test_dyna_parse_errors(spark, body):
    df = files(spark, [("/a/EV/XX.B..HGZ.D.EV.ACC.MP.ASC", body)])
    row = decoders.ingest_dyna(df).collect()[0]
    assert row.error == "parse_error" and row.dt is None and row.peak is None


def test_dyna_units_g_and_empty(spark):
    df = files(spark, [("/a/EV/XX.B..HGE.D.EV.ACC.MP.ASC", b"UNITS: g\nSAMPLING_INTERVAL_S: 0.01\n-1\n"),
                       ("/a/EV/XX.B..HGZ.D.EV.ACC.MP.ASC", b"SAMPLING_INTERVAL_S: 0.01\n")])
    rows = {r.component: r for r in decoders.ingest_dyna(df).collect()}
    assert rows["h2"].peak == pytest.approx(9.80665)
    assert rows["v"].n_samples == 0 and rows["v"].peak is None and rows["v"].error is None


KNET = (b"Origin Time       2022/03/21 15:45:16\nStation Code      ABC001\n"
        b"Sampling Freq(Hz) 100Hz\nScale Factor      3920(gal)/6182761\nMemo.\n"
        b"   -451    121\n   10\n")


def test_knet_scaling_and_keys(spark):
    df = files(spark, [("/k/20220321154516/ABCH012203211545.NS2", KNET),
                       ("/k/20220321154516/ABCH012203211545.ps.gz", b"junk")])
    rows = decoders.ingest_knet(df).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.dt == pytest.approx(0.01) and r.n_samples == 3 and r.sensor == "2" and r.component == "h2"
    assert r.peak == pytest.approx(451 * 3920 / 6182761 / 100)
    assert r.record_key == "/k/20220321154516/ABCH012203211545.2"


def test_knet_missing_scale_is_parse_error(spark):
    bad = KNET.replace(b"Scale Factor", b"Scale Fctr")
    r = decoders.ingest_knet(files(spark, [("/k/E/ABC0012203211545.UD", bad)])).collect()[0]
    assert r.error == "parse_error"


AT2 = b"TITLE\nEVENT, STA, DWN\nACCELERATION IN G\nNPTS=    3, DT=   .0050 SEC\n  1.0E-1 -2.0E-1\n 0.05\n"


def test_at2(spark):
    df = files(spark, [("/n/RSN12_QUAKE_STADWN.AT2", AT2), ("/n/RSN12_QUAKE_STADWN.VT2", AT2),
                       ("/n/RSN13_QUAKE_STA-UD.AT2", AT2.replace(b"NPTS=    3", b"NPTS= x"))])
    rows = {r.path: r for r in decoders.ingest_at2(df).collect()}
    assert set(rows) == {"/n/RSN12_QUAKE_STADWN.AT2", "/n/RSN13_QUAKE_STA-UD.AT2"}
    ok = rows["/n/RSN12_QUAKE_STADWN.AT2"]
    assert ok.rsn == 12 and ok.dt == 0.005 and ok.n_samples == 3
    assert ok.peak == pytest.approx(0.2 * 9.80665)
    assert rows["/n/RSN13_QUAKE_STA-UD.AT2"].error == "parse_error"


def _zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in members:
            z.writestr(name, data)
    return buf.getvalue()


def test_scan_archives_and_zipped_equals_loose(spark):
    member = "XX.AAA.00.HNN.D.EV-1.ACC.MP.ASC"
    good = _zip([(member, ESM_OK), ("note.xml", b"<x/>")])
    df = files(spark, [("/a/EV-1.zip", good), ("/a/EV-2.zip", b"PK\x03\x04 damaged"),
                       (f"/a/EV-1/{member}", ESM_OK)])
    rows = {r.path: r for r in scan_archives(df).collect()}
    assert rows["/a/EV-2.zip"].error == "bad_archive" and rows["/a/EV-2.zip"].length is None
    assert rows[f"/a/EV-1.zip/{member}"].archive == "/a/EV-1.zip"
    assert rows[f"/a/EV-1.zip/{member}"].length == len(ESM_OK)
    assert "/a/EV-1.zip/note.xml" in rows
    comps = {r.path: r for r in decoders.ingest_dyna(scan_archives(df)).collect()}
    z, loose = comps[f"/a/EV-1.zip/{member}"], comps[f"/a/EV-1/{member}"]
    assert (z.dt, z.n_samples, z.peak, z.event_id) == (loose.dt, loose.n_samples, loose.peak, loose.event_id)


@pytest.mark.parametrize("name", ["esm_files", "knet_files", "nga_files"])
def test_peak_equals_largest_decoded_sample(spark, data_dir, name):
    from pyspark.sql import functions as F
    from quakeset.sources.files import read_table
    files = read_table(spark, f"{data_dir}/sf0.01", name)
    decode = {"esm_files": lambda f: decoders.ingest_dyna(scan_archives(f), with_samples=True),
              "knet_files": lambda f: decoders.ingest_knet(f, with_samples=True),
              "nga_files": lambda f: decoders.ingest_at2(f, with_samples=True)}[name]
    rows = decode(files).select(
        "peak", "n_samples", F.array_max(F.transform("samples", lambda x: F.abs(x))).alias("brute"),
        F.size("samples").alias("size")).collect()
    assert rows
    for r in rows:
        if r.peak is not None and r.peak == r.peak:
            assert r.peak == r.brute and r.n_samples == r.size


def test_scan_catalog_with_preamble(spark, tmp_path):
    from quakeset.sources.catalogs import scan_catalog
    # a made-up site table: two preamble lines, a header, one unit row to drop, then data
    text = ("Site Database,,\nversion 1,,\nSite Code,VS30,VS30  \n-,m/s,m/s\n"
            "ABC001,300.5,NA\nABC002,,250\n")
    p = tmp_path / "sites.csv"
    p.write_text(text)
    df = scan_catalog(spark, str(p), sep=",", skip_before=2, skip_after=1)
    assert df.columns == ["Site Code", "VS30", "VS30  "]
    rows = sorted(tuple(r) for r in df.collect())
    assert rows == [("ABC001", "300.5", "NA"), ("ABC002", None, "250")]


def test_header_lines_are_read_once(spark):
    lines = [f"KEY_{k % 2900}: value {k}" for k in range(3000)] + ["DATA_CITATION: none"]
    table = spark.createDataFrame([("\n".join(lines),)], "head string").repartition(1)
    start = time.perf_counter()
    found = table.select(decoders.esm_header_map(F.col("head")).alias("header")).first().header
    assert found == {f"KEY_{k % 2900}": f"value {k}" for k in range(3000)}
    assert time.perf_counter() - start < 20


def test_durations_decode_no_file_twice(spark, tmp_path):
    for name in ("esm", "knet", "nga"):
        files(spark, [("/archive/e1/made-up.txt", b"")]).write.parquet(str(tmp_path / f"{name}_files.parquet"))
    plan = runs.record_durations(spark, str(tmp_path))._jdf.queryExecution().optimizedPlan().toString()
    nodes = re.split(r"\n[ :]*[+:]- ", plan)
    assert len(nodes) > 10 and not [node for node in nodes if node.startswith("Filter") and ("regexp_extract_all" in node or "parts(" in node)]


def test_looking_for_other_characters_takes_less_than_reading_the_numbers(spark, tmp_path):
    body = "-12.5e-3 \n" * 100_000
    spark.createDataFrame([(body,)] * 20, "body string").repartition(1).write.parquet(str(tmp_path / "bodies"))
    table = spark.read.parquet(str(tmp_path / "bodies"))

    def seconds(value):
        taken = []
        for _ in range(3):
            start = time.perf_counter()
            assert table.select(F.count_if(value)).first()[0] == 20
            taken.append(time.perf_counter() - start)
        return min(taken)

    words = F.size(F.regexp_extract_all("body", F.lit(r"\S+"), 0)) == 100_000
    assert seconds(decoders.only_numbers(F.col("body"))) < 1.5 * seconds(words)


def test_blanks_of_any_kind_part_numbers(spark):
    heads = {"esm": "SAMPLING_INTERVAL_S: 0.5\n", "knet": "Sampling Freq(Hz) 2Hz\nScale Factor 100(gal)/1\nMemo.\n"}
    names = {"esm": "/a/e{}/IT.AAA..HNN.D.ASC", "knet": "/a/e{}/AAA001.EW"}
    decode = {"esm": lambda f: decoders.ingest_dyna(f, with_samples=True), "knet": lambda f: decoders.ingest_knet(f, with_samples=True)}
    # made-up bodies: those with None can't be read
    bodies = {" 1\t-2 \x0b.5\f\r\n+3. \n": [1.0, -2.0, 0.5, 3.0], "": [], " \n ": [], "-0.0": [0.0], "1 - 2": None, "1d 2": None,
              "NaN 1": None, "1\x002": None, "1\u00a02": None}
    for kind, head in heads.items():
        found = decode[kind](files(spark, [(names[kind].format(k), (head + body).encode()) for k, body in enumerate(bodies)])).collect()
        assert {row.path: row.samples for row in found} == {names[kind].format(k): want for k, want in enumerate(bodies.values())}
        for row in found:
            assert row.peak == (max(map(abs, row.samples)) if row.samples else None)
            assert (row.error == "parse_error") == (row.samples is None)


@pytest.mark.parametrize("decode", [decoders.ingest_dyna, decoders.ingest_knet, decoders.ingest_at2])
def test_numbers_are_read_once_and_in_arrow_batches(spark, decode):
    plan = decode(files(spark, [])).select("path", "peak", "error")._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp_extract_all" not in plan and plan.count("parts(") == 1


def test_reading_numbers_makes_no_object_for_each(monkeypatch):
    monkeypatch.setattr(decoders, "float", None, raising=False)
    assert decoders.read_numbers(" 1.5\n-2e-3 .25\t7\r\n").tolist() == [1.5, -0.002, 0.25, 7.0]


@pytest.mark.parametrize("decode", [decoders.ingest_dyna, decoders.ingest_knet, decoders.ingest_at2])
def test_largest_number_comes_with_the_numbers(spark, decode):
    plan = decode(files(spark, []))._jdf.queryExecution().optimizedPlan().toString()
    assert not re.search("array_(max|min|contains)\\(_?(values|parts)", plan)
