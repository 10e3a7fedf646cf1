"""Source jobs end to end: invariants over the sample folders, including the odd one."""

import pytest
from pyspark.sql import functions as F

from quakeset import contract as C
from quakeset.plans import nga, runs
from quakeset.plans.common import Harmonized


def check_invariants(h: Harmonized, records_total: int):
    checked = h.checked
    acc = h.accepted.count()
    rej = h.rejects.filter(F.col("record_key").isNotNull()).count()
    assert acc + rej == records_total == checked.count()
    meta = h.metadata
    assert meta.columns[:48] == list(C.FIELD_NAMES)
    got = sorted(r.id for r in meta.collect())
    assert got == list(range(1, acc + 1))
    keys = meta.groupBy("event_id", "station_id").count().filter("count > 1").count()
    assert keys == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_knet_job(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    h = runs.knet_job(spark, root)
    n_records = runs._knet_records(spark, root).count()
    check_invariants(h, n_records)
    meta = h.metadata
    assert meta.filter(~F.col("available_components").isin("H", "HH", "HV", "V", "HHV")).count() == 0
    assert meta.filter((F.col("filter_type") != "A") | (F.col("filter_order") != 4)).count() == 0
    reasons = {r.reason for r in h.rejects.collect()}
    assert reasons <= {"no_catalog_row", "ambiguous_catalog_row", "parse_error", "no_waveform", "dt_mismatch",
                       "bad_source_value", "invalid_value", "missing_mandatory", "pga_mismatch", "time_order",
                       "empty_waveform", "duplicate_key"}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_esm_job(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    h = runs.esm_job(spark, root)
    n_records = runs._esm_records(spark, root).count()
    check_invariants(h, n_records)
    assert "no_catalog_row" not in {r.reason for r in h.rejects.collect()}


def test_nga_job_and_duplicate_rsn(spark, data_dir):
    h = runs.nga_job(spark, f"{data_dir}/sf0.01")
    recs = nga.nga_records(runs._t(spark, f"{data_dir}/sf0.01", "nga_files"))
    skipped = h.skipped.count()
    check_invariants(h, recs.count() - skipped)
    with pytest.raises(nga.DuplicateRSNError):
        runs.nga_job(spark, f"{data_dir}/odd")


def test_manifest_job(spark, data_dir):
    meta = runs.harmonize_manifest(spark, f"{data_dir}/sf0.01").collect()
    assert meta and sorted(r.id for r in meta) == list(range(1, len(meta) + 1))
    assert all(r.available_components in ("H", "HH", "HV", "V", "HHV") for r in meta)


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    a = sorted(runs.harmonize_knet(spark, root).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = sorted(runs.harmonize_knet(spark, root).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b


def test_custom_adapter_with_python_reader_equals_builtin_knet(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    assert sorted(runs.harmonize_custom_source(spark, root).collect()) == \
        sorted(runs.harmonize_knet(spark, root).collect())


@pytest.mark.parametrize("job", ["harmonize_esm", "harmonize_nga"])
def test_other_sources_do_not_depend_on_partitioning(spark, data_dir, job):
    root = f"{data_dir}/sf0.01"
    a = sorted(getattr(runs, job)(spark, root).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = sorted(getattr(runs, job)(spark, root).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b


def test_repeated_update_stores_no_samples(spark, data_dir, monkeypatch):
    root, job, kept = f"{data_dir}/sf0.001", runs.esm_job, []
    monkeypatch.setattr(runs, "esm_job", lambda *args, keep_samples=True: kept.append(keep_samples) or job(*args, keep_samples=keep_samples))
    runs.incremental_update_esm(spark, root)
    assert kept == [True, False]


def test_samples_decoded_again_equal_those_kept(spark, data_dir):
    kept, again = (runs.esm_job(spark, f"{data_dir}/sf0.01", keep_samples=keep).samples for keep in (True, False))
    expected = {row.path: row for row in kept(None).collect()}
    assert {row.path: row for row in again(None).where("samples IS NOT NULL").collect()} == expected
    # loose files and members of archives
    some = sorted(expected, key=lambda path: (".zip/" not in path, path))[:3] + sorted(expected)[-3:]
    wanted = spark.createDataFrame([(path,) for path in some], "path string")
    assert {row.path: row for row in again(wanted).collect()} == {path: expected[path] for path in some}


@pytest.mark.parametrize("job", [runs.esm_job, runs.knet_job, runs.nga_job])
def test_samples_come_from_the_first_decoding(spark, data_dir, job):
    read = job(spark, f"{data_dir}/sf0.001").samples(None).inputFiles()
    assert read and not [path for path in read if "_files.parquet" in path]


def test_esm_records_are_stored_before_their_keys_are_checked(spark, data_dir):
    read = runs._esm_backfilled(spark, f"{data_dir}/sf0.001").inputFiles()
    assert any("/esm-records-" in path for path in read)
