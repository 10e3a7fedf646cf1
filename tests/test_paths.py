"""File-name rules and NGA sibling matching on made-up paths."""

from pyspark.sql import functions as F

from quakeset.operators import paths, records as R


def table(spark, items):
    return spark.createDataFrame([(p,) for p in items], "path string")


def test_acceptance_rules(spark):
    items = {
        "/a/EV/XX.STA.00.HNN.D.EV.ACC.MP.ASC": ("esm", True),
        "/a/EV/README.txt": ("esm", False),
        "/k/20200101000000/ABC0012001010000.EW": ("knet", True),
        "/k/20200101000000/ABCH012001010000.UD2": ("knet", True),
        "/k/20200101000000/ABC0012001010000.EW3": ("knet", False),
        "/k/20200101000000/ABC0012001010000.ps.gz": ("knet", False),
        "/n/RSN12_QUAKE_STA-UD.AT2": ("nga", True),
        "/n/RSN12_QUAKE_STADWN.AT2": ("nga", True),
        "/n/RSN12_QUAKE_STA-NS.AT2": ("nga", False),
        "/n/RSN12_QUAKE_STA-UD.VT2": ("nga", False),
        "/n/RSN_QUAKE_STA-UD.AT2": ("nga", False),
        "/n/rsn12_QUAKE_STA-UD.AT2": ("nga", False),
    }
    for source in ("esm", "knet", "nga"):
        mine = [p for p, (s, _) in items.items() if s == source]
        got = {r.path: r.accepted for r in paths.filter_files(table(spark, mine), source).collect()}
        assert got == {p: items[p][1] for p in mine}


def test_keys(spark):
    df = table(spark, ["/a/EV-1.zip/XX.STA..HNE.D.EV-1.ACC.MP.ASC", "/k/20200101000000/ABCH012001010000.NS1"])
    esm = paths.with_keys(df.limit(1), "esm").first()
    assert (esm.event_id, esm.station_id, esm.orientation, esm.component) == ("EV-1", "XX.STA..HN", "E", "h2")
    assert esm.record_key == "/a/EV-1.zip/XX.STA..HN.D.EV-1.ACC.MP.ASC"
    kn = paths.with_keys(df.filter(F.col("path").startswith("/k")), "knet").first()
    assert (kn.event_id, kn.station_id, kn.sensor, kn.component) == ("20200101000000", "ABCH01", "1", "h2")
    assert kn.record_key == "/k/20200101000000/ABCH012001010000.1"


def test_nga_siblings(spark):
    files = table(spark, [
        "/n/RSN1_Q_STADWN.AT2", "/n/RSN1_Q_STA180.AT2", "/n/RSN1_Q_STA90.AT2",      # numeric order 90 < 180
        "/n/RSN2_Q_TWODWN.AT2", "/n/RSN2_Q_TWO000.AT2", "/n/RSN2_Q_TWO090.AT2", "/n/RSN2_Q_TWO270.AT2",
        "/n/RSN3_Q_S-UD.AT2", "/n/RSN3_Q_S-NS.AT2",                                  # EW missing
        "/n/RSN4_Q_S4DWN.AT2", "/n/RSN4_Q_S4DWNX.AT2", "/n/RSN4_Q_S4090.VT2",        # nothing matches
        "/n/RSN5_Q_P1DWN.AT2", "/n/RSN5_Q_P1045.AT2",                                 # prefix ends in a digit
    ])
    got = {r.record_key: r for r in R.match_nga_siblings(files).collect()}
    assert set(got) == {"/n/RSN1_Q_STADWN.AT2", "/n/RSN2_Q_TWODWN.AT2", "/n/RSN3_Q_S-UD.AT2",
                        "/n/RSN4_Q_S4DWN.AT2", "/n/RSN5_Q_P1DWN.AT2"}
    one = got["/n/RSN1_Q_STADWN.AT2"]
    assert (one.h1_path, one.h2_path, one.v_path, one.skipped) == (
        "/n/RSN1_Q_STA90.AT2", "/n/RSN1_Q_STA180.AT2", "/n/RSN1_Q_STADWN.AT2", False)
    two = got["/n/RSN2_Q_TWODWN.AT2"]
    assert two.skipped and two.h1_path is None and two.v_path is None
    three = got["/n/RSN3_Q_S-UD.AT2"]
    assert (three.h1_path, three.h2_path) == ("/n/RSN3_Q_S-NS.AT2", None)
    four = got["/n/RSN4_Q_S4DWN.AT2"]
    assert (four.h1_path, four.h2_path, four.skipped) == (None, None, False)
    five = got["/n/RSN5_Q_P1DWN.AT2"]
    assert five.h1_path == "/n/RSN5_Q_P1045.AT2"
