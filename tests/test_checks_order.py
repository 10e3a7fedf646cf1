"""First-failure order of the validation chain, on made-up records."""

import datetime as dt

from pyspark.sql import functions as F

from quakeset.operators import checks

FILE = "struct<path:string,dt:double,n_samples:bigint,peak:double,error:string>"
T0 = dt.datetime(2020, 1, 1, 0, 0, 0)


def record(key, h1=(0.01, 10, 1.0, None), h2=(0.01, 10, 1.0, None), v=(0.01, 10, 1.0, None), **fields):
    base = dict(record_key=key, join_status=None, source_error=None, event_id="E", station_id=key,
                epicentral_distance=10.0, origin_time=T0, origin_time_resolution="s", event_latitude=1.0,
                event_longitude=1.0, magnitude=5.0, magnitude_type="Mw", event_depth=5.0,
                station_latitude=1.0, station_longitude=1.0, PGA=1.0,
                p_wave_arrival_time=T0 + dt.timedelta(seconds=5), s_wave_arrival_time=T0 + dt.timedelta(seconds=9))
    base.update(fields)
    comps = {}
    for name, c in (("h1", h1), ("h2", h2), ("v", v)):
        comps[name] = None if c is None else (f"{key}.{name}",) + c
    base.update(comps)
    return base


SCHEMA = ("record_key string, join_status string, source_error string, event_id string, station_id string, "
          "epicentral_distance double, origin_time timestamp_ntz, origin_time_resolution string, "
          "event_latitude double, event_longitude double, magnitude double, magnitude_type string, "
          "event_depth double, station_latitude double, station_longitude double, PGA double, "
          f"p_wave_arrival_time timestamp_ntz, s_wave_arrival_time timestamp_ntz, h1 {FILE}, h2 {FILE}, v {FILE}")


def first_reasons(spark, rows):
    cols = [c.split()[0] for c in SCHEMA.split(", ")]
    df = spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], SCHEMA)
    checked = checks.resolve_duplicates(checks.validate(df))
    out = {}
    for r in checked.select("record_key", F.get("errors", 0).alias("e")).collect():
        out[r.record_key] = None if r.e is None else (r.e.reason, r.e.field)
    return out


def test_first_failure_order(spark):
    bad_file = (None, None, None, "parse_error")
    rows = [
        record("ok"),
        record("join", join_status="no_catalog_row", h1=bad_file),
        record("parse", h1=bad_file, PGA=100.0),
        record("none", h1=None, h2=None, v=None),
        record("dt", v=(0.02, 10, 1.0, None)),
        record("source", source_error="bad_source_value", epicentral_distance=None),
        record("early_missing", epicentral_distance=None, magnitude_type="MW"),
        record("invalid", magnitude_type="MW", station_latitude=None),
        record("pga", PGA=2.0, p_wave_arrival_time=T0),
        record("time", p_wave_arrival_time=T0),
        record("empty", v=(0.01, 0, None, None)),
        record("okdup", station_id="ok"),
    ]
    got = first_reasons(spark, rows)
    assert got == {
        "ok": None,
        "join": ("no_catalog_row", None),
        "parse": ("parse_error", None),
        "none": ("no_waveform", None),
        "dt": ("dt_mismatch", None),
        "source": ("bad_source_value", None),
        "early_missing": ("missing_mandatory", "epicentral_distance"),
        "invalid": ("invalid_value", "magnitude_type"),
        "pga": ("pga_mismatch", None),
        "time": ("time_order", None),
        "empty": ("empty_waveform", None),
        "okdup": ("duplicate_key", None),
    }
