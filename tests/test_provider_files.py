"""Jobs that start from delimited catalogs and folders give what they give on Parquet tables."""

import csv

import pytest

from quakeset.plans import provider_files, runs


def write_csv(rows, path, heads=None, sep=",", before=0, after=0):
    """Write a table under the column heads of its provider, with made-up lines around the head."""
    names = heads or {name: name for name in rows.columns}
    with open(path, "w", newline="") as out:
        out.write("about this file\n" * before)
        lines = csv.writer(out, delimiter=sep)
        lines.writerow(names)
        out.write("units\n" * after)
        lines.writerows([row[name] for name in names.values()] for row in rows.collect())
    return str(path)


@pytest.mark.parametrize("source", ["esm", "knet", "nga"])
def test_provider_files_give_the_same_metadata(spark, data_dir, tmp_path, source):
    root = f"{data_dir}/sf0.001"
    for row in runs._t(spark, root, f"{source}_files").select("path", "content").toLocalIterator():
        file = tmp_path / "tree" / row.path.lstrip("/")
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(row.content or b"")
    folder, flatfile = str(tmp_path / "tree"), runs._t(spark, root, f"{source}_flatfile")
    if source == "esm":
        found = provider_files.esm_from_files(spark, write_csv(flatfile, tmp_path / "esm.csv", sep=";"), folder)
    elif source == "knet":
        sites = write_csv(runs._t(spark, root, "knet_sites").orderBy("row_no"), tmp_path / "sites.csv",
                          provider_files.SITE_COLUMNS, before=2, after=1)
        catalog = write_csv(flatfile, tmp_path / "knet.csv", provider_files.KNET_COLUMNS, before=3)
        found = provider_files.knet_from_files(spark, catalog, sites, folder)
    else:
        found = provider_files.nga_from_files(
            spark, write_csv(flatfile, tmp_path / "nga.csv", provider_files.NGA_COLUMNS), folder)
    job = {"esm": runs.esm_job, "knet": runs.knet_job, "nga": runs.nga_job}[source]
    wanted = [tuple(r) for r in job(spark, root).metadata.drop("record_key").orderBy("id").collect()]
    assert wanted and [tuple(r) for r in found.metadata.drop("record_key").orderBy("id").collect()] == wanted
