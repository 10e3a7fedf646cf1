"""Catalogs with awkward cells, sources with their own corrections, and reports over dataset folders."""

import json

import pytest
from pyspark.sql import functions as F

from quakeset.plans import adapter, reports, runs
from quakeset.sources import store
from quakeset.sources.catalogs import scan_catalog

#: Made-up cells that a careless reader would cut or change.
CELLS = ["007", "a,b", 'say "x"', "two\nlines", "\n", "three\r\nlines\nhere", "", None, " b ", "name", "a;b"]


def as_csv(rows):
    return "".join(",".join("" if c is None else '"' + c.replace('"', '""') + '"' for c in row) + "\n" for row in rows)


@pytest.mark.parametrize("cells", [CELLS, [c for c in CELLS if c is None or "\n" not in c]])
@pytest.mark.parametrize("before, after", [("", 0), ("about\n\nthis file, and more\n", 1)])
def test_catalog_cells_keep_their_content(spark, tmp_path, cells, before, after):
    rows = [(str(k), c, "end") for k, c in enumerate(cells)] + [("name", "name ", "last")]
    (tmp_path / "catalog.csv").write_bytes((before + "name,name ,last\n" + "units\n" * after + as_csv(rows)).encode())
    found = scan_catalog(spark, str(tmp_path / "catalog.csv"), skip_before=before.count("\n"), skip_after=after)
    assert found.columns == ["name", "name ", "last"]
    assert [tuple(r) for r in found.collect()] == [tuple(c or None for c in row) for row in rows]


def test_own_correction_comes_before_checks_and_storage(spark, data_dir, tmp_path):
    """A constant added to every sample changes nothing once the source takes its mean away."""
    root = f"{data_dir}/sf0.001"
    flatfile, sites, files = (runs._t(spark, root, f"knet_{t}") for t in ("flatfile", "sites", "files"))

    def shifted(path, content):
        dt, samples = adapter.knet_text_reader(path, content)
        return dt, samples + 5.0

    found = {}
    for name, reader in (("plain", adapter.knet_text_reader), ("shifted", shifted)):
        own = runs.knet_adapter(sites, correct=adapter.without_mean, read_waveform=reader)
        store.publish(adapter.harmonize(own, flatfile, files), str(tmp_path / name))
        found[name] = {(r.event_id, r.station_id): r for r in store.read_part(spark, str(tmp_path / name), "waveforms").collect()}
        for r in store.waveform_peaks(spark, str(tmp_path / name)).collect():
            wave = found[name][r.event_id, r.station_id]
            assert r.n_h1 == len(wave.h1) and r.peak_h1 == max(map(abs, wave.h1), default=None)
    assert found["plain"].keys() == found["shifted"].keys() and found["plain"]
    for key, wave in found["plain"].items():
        for component in store.COMPONENTS:
            assert wave[component] == pytest.approx(found["shifted"][key][component], abs=1e-9)
            assert sum(wave[component]) == pytest.approx(0, abs=1e-6)


def test_mean_of_odd_arrays(spark):
    rows = spark.createDataFrame([([1.0, 3.0, 8.0],), ([],), (None,)], "a array<double>")
    assert [r.a for r in rows.select(adapter.without_mean(F.col("a")).alias("a")).collect()] == [[-3.0, -1.0, 4.0], [], None]


def test_report_names_damaged_datasets_and_maps_the_others(spark, tmp_path):
    rows = [("e1", "s1", 1.0, "HHV"), ("e1", "S1", 1.0, "H"), ("E1", "s1", 2.0, "HV")]
    names = ["plain", "a/b c", "..", "_ü%2F{x}", "(damaged)"]
    for name in names:
        table = spark.createDataFrame(rows[:1 + len(name) % 3], "event_id string, station_id string, x double, available_components string")
        places = [F.lit(x).alias(c) for c, x in (("event_latitude", 1.0), ("event_longitude", 2.0), ("magnitude", 5.0),
                                                 ("station_latitude", 3.0), ("station_longitude", 4.0), ("id", 1))]
        with store.new_version(spark, f"{tmp_path}/root/{store.folder_name(name)}") as version:
            table.select("*", *places).write.parquet(f"{version}/metadata")
    broken = next((tmp_path / "root" / store.folder_name("(damaged)")).glob("versions/*/metadata/*.parquet"))
    data = bytearray(broken.read_bytes())
    data[4:40] = bytes(36)  # the footer stays whole, so only reading the values shows the damage
    broken.write_bytes(data)
    (broken.parent / f".{broken.name}.crc").unlink(missing_ok=True)
    found = {r.dataset: tuple(r)[1:] for r in reports.report_folders(spark, f"{tmp_path}/root", f"{tmp_path}/map").collect()}
    assert found.keys() == set(names) and found.pop("(damaged)") == (False, None, None, None, None)
    for name, counts in found.items():
        own = rows[:1 + len(name) % 3]
        assert counts == (True, len(own), len({r[0] for r in own}), len({r[1] for r in own}), sum(len(r[3]) for r in own))
        maps = [json.loads(line) for p in (tmp_path / "map" / store.folder_name(name)).glob("*.txt") for line in p.read_text().splitlines()]
        assert len(maps) == len({r[0] for r in own}) and maps[0][:3] == [1, 2, 5]
    assert not (tmp_path / "map" / store.folder_name("(damaged)")).exists()
