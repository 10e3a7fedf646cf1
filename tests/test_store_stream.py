"""Publishing round trips, incremental reruns and the streaming ingestion."""

from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from quakeset.plans import runs
from quakeset.sources import store
from quakeset.streaming import arrivals


def test_publish_round_trip_and_rerun(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.01"
    dest = str(tmp_path / "knet")
    h = runs.knet_job(spark, root)
    first = store.publish(h, dest)
    meta = store.read_part(spark, dest, "metadata")
    before = sorted(meta.collect())
    assert len(before) == first.records - first.rejected
    wav = store.read_part(spark, dest, "waveforms")
    assert wav.count() == len(before)
    for r in wav.collect():
        assert len(r.h1) > 0 or len(r.h2) > 0 or len(r.v) > 0
    again = store.publish(runs.knet_job(spark, root), dest, mode="update")
    assert again.added_waveforms == 0
    assert sorted(store.read_part(spark, dest, "metadata").collect()) == before


def test_budget_blocks_publish(spark, data_dir, tmp_path):
    h = runs.knet_job(spark, f"{data_dir}/sf0.01")
    with pytest.raises(store.BudgetExceeded):
        store.publish(h, str(tmp_path / "x"), min_success=1.01)
    assert not (tmp_path / "x").exists()


def test_stream_equals_batch(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    streamed = sorted(runs.ingest_knet(spark, root).collect())
    assert sorted(arrivals.stream_ingest_knet_files(spark, root).collect()) == streamed


def test_arrival_counts_cover_every_row(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = arrivals.stream_file_arrivals(spark, root)
    total = sum(runs._t(spark, root, f"{s}_files").count() for s in ("esm", "knet", "nga"))
    assert got.agg(F.sum("n_files")).first()[0] == total


def test_manifest_publish_writes_csv(spark, data_dir, tmp_path):
    import csv
    import glob
    dest = str(tmp_path / "manifest")
    out = store.publish_manifest(runs.manifest_job(spark, f"{data_dir}/sf0.01"), dest)
    parts = glob.glob(f"{dest}/versions/*/metadata_csv/*.csv")
    rows = [r for p in parts for r in csv.DictReader(open(p))]
    assert len(rows) == out.records - out.rejected
    assert all(len(r["origin_time"]) in (0, 19) and "T" in (r["origin_time"] or "T") for r in rows)
    assert list(rows[0].keys())[:2] == ["id", "epicentral_distance"]
    assert any(r["rupture_distance"] == "" for r in rows)


def test_stream_restart_neither_repeats_nor_loses(spark, data_dir, tmp_path):
    import pyarrow.parquet as pq
    table = pq.read_table(f"{data_dir}/sf0.01/knet_files.parquet")
    landing = tmp_path / "landing"
    landing.mkdir()
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), landing / "knet_files.parquet.1")
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    first = arrivals.ingest_knet_arrivals(spark, str(landing), sink, ckpt).count()
    assert 0 < first <= half
    pq.write_table(table.slice(half), landing / "knet_files.parquet.2")
    out = arrivals.ingest_knet_arrivals(spark, str(landing), sink, ckpt)
    again = arrivals.ingest_knet_arrivals(spark, str(landing), sink, ckpt)
    rows = sorted(again.collect())
    assert sorted(out.collect()) == rows
    assert len({r.path for r in rows}) == len(rows)
    assert rows == sorted(runs.ingest_knet(spark, f"{data_dir}/sf0.01").collect())


def test_archive_round_trip_labels_datasets(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.01"
    out = str(tmp_path / "archive")
    store.publish_archive({"knet": runs.knet_job(spark, root), "ngawest2": runs.nga_job(spark, root)}, out)
    back = store.scan_datasets(spark, out)
    got = sorted(tuple(r) for r in back.collect())
    want = sorted(tuple(r) for r in runs.harmonize_all_sources(spark, root)
                  .filter("dataset IN ('knet', 'ngawest2')").collect())
    assert got == want


def waveforms(spark, dest):
    return {(r.event_id, r.station_id): r for r in store.read_part(spark, dest, "waveforms").collect()}


def test_update_decodes_only_new_records_and_stores_their_samples(spark, data_dir, tmp_path):
    """The first version lacks one record; the update must add exactly its samples, and only once."""
    dest = str(tmp_path / "knet")
    job = runs.knet_job(spark, f"{data_dir}/sf0.001")
    store.publish(job, str(tmp_path / "full"))
    full = waveforms(spark, str(tmp_path / "full"))
    gone = min(full)
    less = replace(job, checked=job.checked.filter(~((F.col("event_id") == gone[0]) & (F.col("station_id") == gone[1]))))
    store.publish(less, dest)
    assert waveforms(spark, dest) == {key: r for key, r in full.items() if key != gone}
    asked = []

    def samples(wanted=None):
        asked.extend(r.path for r in wanted.collect())
        return decode(wanted)

    decode, job.samples = job.samples, samples
    assert store.publish(job, dest, mode="update").added_waveforms == 1
    assert 1 <= len([path for path in asked if path]) <= 3
    assert waveforms(spark, dest) == full
    assert store.publish(job, dest, mode="update").added_waveforms == 0
    assert waveforms(spark, dest) == full and len(store.waveform_batches(spark, dest)) == 2


@pytest.mark.parametrize("stopped_at, mode", [("contract_table", "rebuild"), ("write_waveforms", "update"), ("_list_batches", "rebuild")])
def test_a_stopped_run_leaves_the_dataset_and_a_retry_completes_it(spark, data_dir, tmp_path, monkeypatch, stopped_at, mode):
    dest = str(tmp_path / "knet")
    job = runs.knet_job(spark, f"{data_dir}/sf0.001")
    first = job.checked.filter("size(errors) = 0").agg(F.min("record_key")).first()[0]
    store.publish(replace(job, checked=job.checked.filter(F.col("record_key") == first)), dest)
    before = waveforms(spark, dest), store.read_part(spark, dest, "metadata").collect()
    assert len(before[0]) == 1
    real = getattr(store, stopped_at)

    def stop(*args, **kw):
        if stopped_at != "contract_table":
            real(*args, **kw)  # stopped right after the tables were written
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(store, stopped_at, stop)
        with pytest.raises(KeyboardInterrupt):
            store.publish(job, dest, mode=mode)
    assert (waveforms(spark, dest), store.read_part(spark, dest, "metadata").collect()) == before
    done = store.publish(job, dest, mode=mode)
    rows = store.read_part(spark, dest, "waveforms").count()
    assert rows == len(waveforms(spark, dest)) == done.records - done.rejected
    assert done.added_waveforms == rows - (mode == "update")


def test_what_a_run_counts_while_it_writes(spark, data_dir):
    """Against counts of the source tables themselves."""
    root = f"{data_dir}/sf0.01"
    found = {r.source: r for r in runs.run_summary(spark, root).collect()}
    names = [r.path.rsplit("/", 1)[1] for r in runs._t(spark, root, "knet_files").select("path").collect()]
    assert found["knet"].files_found == sum(name.rstrip("12").endswith((".EW", ".NS", ".UD")) for name in names)
    catalog = runs._t(spark, root, "knet_flatfile").collect()
    assert found["knet"].catalog_rows == len(catalog)
    assert found["knet"].catalog_dropped == sum(not (r.eq_code or "").strip() or not (r.station_code or "").strip() for r in catalog)
    numbers = {int(float(r.record_sequence_number)) for r in runs._t(spark, root, "nga_flatfile").collect()}
    job = runs.nga_job(spark, root)
    anchors = [r.rsn for r in job.checked.select("rsn").collect()] + [r.rsn for r in job.skipped.select("rsn").collect()]
    assert found["nga"].skipped == sum(rsn not in numbers for rsn in anchors)
    assert found["nga"].records == sum(rsn in numbers for rsn in anchors)
    for r in found.values():
        assert r.saved + r.rejected == r.records and r.errors == r.rejected


def test_custom_source_publishes_the_same_metadata(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    assert sorted(map(tuple, runs.harmonize_custom_source(spark, root).collect()), key=str) == sorted(
        map(tuple, runs.harmonize_knet(spark, root).collect()), key=str)


def test_arrivals_are_counted_in_one_batch(spark, tmp_path):
    start, rows = datetime(2020, 1, 1), 12
    for source in ("esm", "knet", "nga"):
        files = [(f"/{source}/e{k % 2}/f{k}_1", start, k, b"") for k in range(rows)]
        spark.createDataFrame(files, "path string, modified timestamp, length long, content binary").repartition(6) \
            .write.parquet(str(tmp_path / f"{source}_files.parquet"))
    counts = arrivals.stream_file_arrivals(spark, str(tmp_path))
    commits = Path(counts.inputFiles()[0].removeprefix("file:")).parents[1] / "checkpoint" / "commits"
    written = [p.name for p in commits.iterdir() if p.name.isdigit()]
    assert sum(r.n_files for r in counts.collect()) == 3 * rows and len(written) == 1
