"""Runnable jobs over an archive folder: ``job(spark, root) -> DataFrame``.

``root`` is a folder holding the archive's Parquet tables (file tables
``esm_files``, ``knet_files``, ``nga_files``; catalogs ``esm_flatfile``,
``knet_flatfile``, ``knet_sites``, ``nga_flatfile``, ``manifest``; and a
previously harmonized ``archive_metadata``).  Each function reads what it
needs and returns the DataFrame of one job or one step of a job, so every
intermediate of the source jobs can be inspected on its own.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import catalogs, checks, event_terms, events, headers as H, paths, records as R
from ..session import scratch_folder
from ..sources import decoders, store
from ..sources.files import read_table, scan_archives
from . import archive, esm, knet, manifest, nga, reports
from .adapter import Adapter, harmonize, knet_text_reader
from .common import Harmonized

DATASET_NAMES = {"esm": "esm", "knet": "knet", "nga": "ngawest2"}


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


# ------------------------------------------------------------------ whole jobs

def knet_job(spark: SparkSession, root: str) -> Harmonized:
    return knet.harmonize_knet(_t(spark, root, "knet_flatfile"), _t(spark, root, "knet_sites"),
                               _t(spark, root, "knet_files"))


def esm_job(spark: SparkSession, root: str, keep_samples: bool = True) -> Harmonized:
    return esm.harmonize_esm(_t(spark, root, "esm_flatfile"), _t(spark, root, "esm_files"), keep_samples=keep_samples)


def nga_job(spark: SparkSession, root: str) -> Harmonized:
    return nga.harmonize_nga(_t(spark, root, "nga_flatfile"), _t(spark, root, "nga_files"))


def manifest_job(spark: SparkSession, root: str) -> Harmonized:
    return manifest.harmonize_manifest(_t(spark, root, "manifest"), _t(spark, root, "knet_files"))


def _stored(spark: SparkSession, h: Harmonized) -> DataFrame:
    """Publish a source to a fresh folder and return its stored metadata."""
    dest = scratch_folder(spark, f"{h.source}-dataset")
    store.publish(h, dest)
    return store.read_part(spark, dest, "metadata")


def harmonize_knet(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, knet_job(spark, root))


def harmonize_esm(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, esm_job(spark, root))


def harmonize_nga(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, nga_job(spark, root))


def harmonize_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Publish the manifest job whatever its share of errors, and return the stored metadata."""
    dest = scratch_folder(spark, "manifest-dataset")
    store.publish_manifest(manifest_job(spark, root), dest, max_error_ratio=None)
    return store.read_part(spark, dest, "metadata")


def harmonize_all_sources(spark: SparkSession, root: str) -> DataFrame:
    dest = scratch_folder(spark, "datasets")
    store.publish_archive({DATASET_NAMES[source]: job(spark, root) for source, job in
                           (("esm", esm_job), ("knet", knet_job), ("nga", nga_job))}, dest)
    return store.scan_datasets(spark, dest)


def knet_adapter(sites: DataFrame, **own) -> Adapter:
    """K-NET and KiK-net as a user-defined source: path rules, catalog, join and a Python reader.

    ``own`` replaces or adds settings of the source.
    """
    def catalog(flat: DataFrame) -> DataFrame:
        return knet.knet_catalog(flat, sites).withColumnRenamed("station_code", "station_id")

    def keys(p):
        k = paths.knet_keys(p)
        return {name: k[name] for name in ("record_key", "component", "event_id", "station_id", "sensor")}

    def add_sensor(recs: DataFrame) -> DataFrame:
        sid = F.when(F.col("sensor") != "", F.concat("station_id", F.lit("_"), "sensor")).otherwise(F.col("station_id"))
        return recs.withColumn("station_id", sid)

    return Adapter(**{"name": "knet-custom", "accept": paths.knet_accepted, "keys": keys, "catalog": catalog,
                      "join_keys": ("event_id", "station_id"), "join_policy": "required",
                      "read_waveform": knet_text_reader, "post_process": add_sensor} | own)


def harmonize_custom_source(spark: SparkSession, root: str) -> DataFrame:
    """K-NET files through a user-style adapter: path rules, column map and a Python reader."""
    flatfile = _t(spark, root, "knet_flatfile")
    # provider column -> name used below (None keeps the name)
    adapter = knet_adapter(_t(spark, root, "knet_sites"), column_map={c: None for c in flatfile.columns})
    return _stored(spark, harmonize(adapter, flatfile, _t(spark, root, "knet_files")))


def harmonize_rejects_esm(spark: SparkSession, root: str) -> DataFrame:
    return esm_job(spark, root).rejects


def quarantine_knet(spark: SparkSession, root: str) -> DataFrame:
    return knet_job(spark, root).rejects


def reject_reasons(spark: SparkSession, root: str) -> DataFrame:
    out = None
    for source, job in (("esm", esm_job), ("knet", knet_job), ("nga", nga_job)):
        df = job(spark, root).rejects.filter(F.col("record_key").isNotNull()).groupBy("reason").agg(
            F.count(F.lit(1)).alias("n")).select(F.lit(source).alias("source"), "reason", "n")
        out = df if out is None else out.unionByName(df)
    return out


def sampling_rate_profile(spark: SparkSession, root: str) -> DataFrame:
    out = None
    for source, job in (("esm", esm_job), ("knet", knet_job), ("nga", nga_job)):
        df = job(spark, root).accepted.groupBy("sampling_rate", "available_components").agg(
            F.count(F.lit(1)).alias("n")).select(F.lit(source).alias("source"), "sampling_rate",
                                                 "available_components", "n")
        out = df if out is None else out.unionByName(df)
    return out


def _summary(spark: SparkSession, source: str, h: Harmonized) -> DataFrame:
    """Publish a source and return, as one row, what was counted while it read and wrote."""
    found = store.publish(h, scratch_folder(spark, f"{source}-dataset")).summary
    names = ("files_found", "catalog_rows", "catalog_dropped", "records", "saved", "rejected")
    row = (source, *(found[k] for k in names), found["rejected"], found.get("skipped", 0))
    return spark.createDataFrame([row], f"source string, {', '.join(f'{k} long' for k in names)}, errors long, skipped long")


def run_summary_knet(spark: SparkSession, root: str) -> DataFrame:
    return _summary(spark, "knet", knet_job(spark, root)).drop("source", "skipped")


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    """What the run of each source saw and did, also NGA anchors that were skipped for want of a catalog row."""
    jobs = {"esm": esm_job, "knet": knet_job, "nga": nga_job}
    return reduce(DataFrame.unionByName, [_summary(spark, name, job(spark, root)) for name, job in jobs.items()])


def error_budget_knet(spark: SparkSession, root: str) -> DataFrame:
    from ..sources.store import budget
    return budget(knet_job(spark, root).checked)


def incremental_update_esm(spark: SparkSession, root: str) -> DataFrame:
    """Update an ESM dataset twice, with an archive's records stored elsewhere, and list what the first run added."""
    dest = scratch_folder(spark, "esm-dataset")
    stored = _t(spark, root, "archive_metadata").filter(F.col("dataset") == "esm")
    first = store.publish(esm_job(spark, root), dest, mode="update", stored=stored)
    again = store.publish(esm_job(spark, root, keep_samples=False), dest, mode="update", stored=stored)
    if again.added_waveforms:
        raise RuntimeError(f"a repeated update added {again.added_waveforms} records")
    added = spark.read.parquet(f"{dest}/waveforms/{first.batch}")
    return added.select("event_id", "station_id", "dt", *[F.size(c).cast("long").alias(f"n_{c}") for c in store.COMPONENTS])


def write_waveforms_esm(spark: SparkSession, root: str) -> DataFrame:
    dest = scratch_folder(spark, "esm-waveforms")
    store.write_waveforms(esm_job(spark, root), dest)
    return spark.read.parquet(dest)


def read_back_waveforms(spark: SparkSession, root: str) -> DataFrame:
    """Publish K-NET records and read the waveforms of all accepted keys back."""
    dest = scratch_folder(spark, "knet-dataset")
    store.publish(knet_job(spark, root), dest)
    return store.scan_waveforms(spark, dest, store.read_part(spark, dest, "metadata"))


# ------------------------------------------------------------------ files and decoders

def scan_archives_esm(spark: SparkSession, root: str) -> DataFrame:
    return scan_archives(_t(spark, root, "esm_files")).select("path", "archive", "length", "error")


def ingest_dyna(spark: SparkSession, root: str) -> DataFrame:
    return decoders.ingest_dyna(scan_archives(_t(spark, root, "esm_files"))).select(
        "path", "record_key", "component", "dt", "n_samples", "peak", "error")


def ingest_knet(spark: SparkSession, root: str) -> DataFrame:
    return decoders.ingest_knet(_t(spark, root, "knet_files")).select(
        "path", "record_key", "component", "dt", "n_samples", "peak", "error", "sensor")


def ingest_at2(spark: SparkSession, root: str) -> DataFrame:
    return decoders.ingest_at2(_t(spark, root, "nga_files"))


def _source_files(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    esm_f = scan_archives(_t(spark, root, "esm_files"))
    esm_f = esm_f.filter(F.col("error").isNull()).select("path")
    return {"esm": esm_f, "knet": _t(spark, root, "knet_files").select("path"),
            "nga": _t(spark, root, "nga_files").select("path")}


def filter_waveform_files(spark: SparkSession, root: str) -> DataFrame:
    out = None
    for source, files in _source_files(spark, root).items():
        df = paths.filter_files(files, source).select("path", F.lit(source).alias("source"), "accepted")
        out = df if out is None else out.unionByName(df)
    return out


def parse_path_keys(spark: SparkSession, root: str) -> DataFrame:
    return paths.parse_path_keys(_source_files(spark, root))


def record_durations(spark: SparkSession, root: str) -> DataFrame:
    comps = {"esm": decoders.ingest_dyna(scan_archives(_t(spark, root, "esm_files"))),
             "knet": decoders.ingest_knet(_t(spark, root, "knet_files")),
             "nga": decoders.ingest_at2(_t(spark, root, "nga_files"))}
    out = None
    for source, c in comps.items():
        dur = F.col("n_samples") * F.col("dt")
        # no filter on the error, which Spark would decode every file once more for: bad files have no duration
        df = c.agg(
            F.count_if(F.col("error").isNull()).cast("bigint").alias("n_files"), F.min(dur).alias("min_s"), F.max(dur).alias("max_s"),
            F.avg(dur).alias("mean_s"), F.coalesce(F.sum("n_samples"), F.lit(0)).cast("bigint").alias("total_samples"))
        df = df.select(F.lit(source).alias("source"), "*")
        out = df if out is None else out.unionByName(df)
    return out


# ------------------------------------------------------------------ records

def _esm_records(spark, root):
    return esm.esm_records(scan_archives(_t(spark, root, "esm_files")))


def _knet_records(spark, root):
    return knet.knet_records(_t(spark, root, "knet_files"))


def _nga_records(spark, root):
    files = _t(spark, root, "nga_files")
    return R.nga_records(R.match_nga_siblings(files), decoders.ingest_at2(files))


def assemble_records(spark: SparkSession, root: str) -> DataFrame:
    out = None
    for source, recs in (("esm", _esm_records(spark, root)), ("knet", _knet_records(spark, root))):
        df = R.record_paths(recs).select("record_key", F.lit(source).alias("source"), "event_id", "station_id",
                                         "h1_path", "h2_path", "v_path", "n_files")
        out = df if out is None else out.unionByName(df)
    return out


def _all_records(spark, root) -> DataFrame:
    parts = [_esm_records(spark, root).select("record_key", *R.COMPONENTS),
             _knet_records(spark, root).select("record_key", *R.COMPONENTS),
             _nga_records(spark, root).select("record_key", *R.COMPONENTS)]
    # union over the shared file fields (ESM structs also carry the header map)
    def cols(df: DataFrame) -> list:
        return [F.col("record_key")] + [
            F.col(c).dropFields("header").alias(c) if "header" in df.schema[c].dataType.names else F.col(c)
            for c in R.COMPONENTS]
    out = parts[0].select(*cols(parts[0]))
    for p in parts[1:]:
        out = out.unionByName(p.select(*cols(p)))
    return out


def check_components(spark: SparkSession, root: str) -> DataFrame:
    return R.check_components(_all_records(spark, root))


def peak_acceleration(spark: SparkSession, root: str) -> DataFrame:
    return R.peak_acceleration(_all_records(spark, root))


def component_profile(spark: SparkSession, root: str) -> DataFrame:
    return R.component_profile(_knet_records(spark, root))


def match_nga_siblings(spark: SparkSession, root: str) -> DataFrame:
    return R.match_nga_siblings(_t(spark, root, "nga_files"))


def header_consensus_esm(spark: SparkSession, root: str) -> DataFrame:
    return H.consensus_entries(_esm_records(spark, root))


def esm_headers(spark: SparkSession, root: str) -> DataFrame:
    comps = decoders.ingest_dyna(scan_archives(_t(spark, root, "esm_files")))
    return H.header_entries(comps)


# ------------------------------------------------------------------ joins

def join_catalog_esm(spark: SparkSession, root: str) -> DataFrame:
    cat = catalogs.normalize_esm(_t(spark, root, "esm_flatfile"))
    return esm.join_catalog(_esm_records(spark, root), cat).select(
        "record_key", "event_id", "station_id", "n_rows", "status")


def join_catalog_knet(spark: SparkSession, root: str) -> DataFrame:
    cat = catalogs.normalize_knet(_t(spark, root, "knet_flatfile"))
    j = knet.join_catalog(_knet_records(spark, root), cat)
    station = F.when(F.col("sensor") != "", F.concat("station_id", F.lit("_"), "sensor")) \
        .otherwise(F.col("station_id"))
    return j.select("record_key", "event_id", station.alias("station_id"), "n_rows", "status")


def join_catalog_nga(spark: SparkSession, root: str) -> DataFrame:
    return nga.join_catalog(_t(spark, root, "nga_files"), _t(spark, root, "nga_flatfile"))


def match_manifest_files(spark: SparkSession, root: str) -> DataFrame:
    return manifest.match_manifest_files(_t(spark, root, "manifest"), _t(spark, root, "knet_files"))


# ------------------------------------------------------------------ ESM catalog and headers

def _esm_cat(spark, root):
    return catalogs.esm_station_ids(_t(spark, root, "esm_flatfile"))


def esm_station_ids(spark: SparkSession, root: str) -> DataFrame:
    return _esm_cat(spark, root).select("event_id", "station_id")


def esm_magnitude(spark: SparkSession, root: str) -> DataFrame:
    return _esm_cat(spark, root).select("event_id", "station_id",
                                        *[v.alias(k) for k, v in catalogs.esm_magnitude().items()])


def esm_fault_vs30(spark: SparkSession, root: str) -> DataFrame:
    return _esm_cat(spark, root).select("event_id", "station_id",
                                        *[v.alias(k) for k, v in catalogs.esm_fault_vs30().items()])


def esm_corner_frequencies(spark: SparkSession, root: str) -> DataFrame:
    cols = catalogs.esm_corner_frequencies()
    order = ["lower_cutoff_frequency_h1", "lower_cutoff_frequency_h2", "upper_cutoff_frequency_h1",
             "upper_cutoff_frequency_h2", "lowest_usable_frequency_h1", "lowest_usable_frequency_h2"]
    return _esm_cat(spark, root).select("event_id", "station_id", *[cols[k].alias(k) for k in order])


def esm_catalog_pga_time(spark: SparkSession, root: str) -> DataFrame:
    c = catalogs.esm_pga_time()
    return _esm_cat(spark, root).select("event_id", "station_id", c["PGA"].alias("PGA"),
                                        c["origin_time"].alias("origin_time"),
                                        c["origin_time_resolution"].alias("origin_time_resolution"),
                                        c["source_error"].alias("error"))


def _esm_backfilled(spark, root):
    recs, _, _ = esm.esm_backfilled(_t(spark, root, "esm_flatfile"), _t(spark, root, "esm_files"))
    return recs


def esm_header_backfill(spark: SparkSession, root: str) -> DataFrame:
    cols = ["event_id", "station_id", "event_latitude", "event_longitude", "event_depth",
            "station_latitude", "station_longitude", "epicentral_distance", "hypocentral_distance", "vs30"]
    # a flag no source sets takes the contract default (true), as in the published record
    return _esm_backfilled(spark, root).select(
        "record_key", *cols, F.coalesce("vs30measured", F.lit(True)).alias("vs30measured"),
        F.when(F.col("event_id").isNull(), F.lit("missing_mandatory")).alias("error"))


def esm_header_event(spark: SparkSession, root: str) -> DataFrame:
    return _esm_backfilled(spark, root).select("record_key", "magnitude", "magnitude_type", "fault_type",
                                               "origin_time", "origin_time_resolution")


def esm_header_signal(spark: SparkSession, root: str) -> DataFrame:
    recs = _esm_backfilled(spark, root)
    ok = R.component_failure().isNull() | (R.component_failure() != "parse_error")
    return recs.filter(ok).select(
        "record_key", "PGA", "filter_type", "filter_order",
        "lower_cutoff_frequency_h1", "lower_cutoff_frequency_h2", "upper_cutoff_frequency_h1",
        "upper_cutoff_frequency_h2", "lowest_usable_frequency_h1", "lowest_usable_frequency_h2",
        "start_time", F.col("start_time_error").alias("error"))


def esm_key_domain(spark: SparkSession, root: str) -> DataFrame:
    cat = _esm_cat(spark, root).select("event_id", "station_id")
    return esm.key_domain(cat, esm.path_keys(scan_archives(_t(spark, root, "esm_files"))))


def check_key_domain(spark: SparkSession, root: str) -> DataFrame:
    recs = _esm_backfilled(spark, root)
    return recs.filter(F.col("event_id").isNotNull() & F.col("station_id").isNotNull()).select(
        "record_key", "event_id", "station_id", "event_known", "station_known",
        (F.col("event_known") & F.col("station_known")).alias("ok"))


def esm_key_overlap(spark: SparkSession, root: str) -> DataFrame:
    d = esm_key_domain(spark, root).filter("in_catalog AND in_files")
    return d.agg(F.count_if(F.col("kind") == "station").cast("bigint").alias("shared_stations"),
                 F.count_if(F.col("kind") == "event").cast("bigint").alias("shared_events")) \
        .withColumn("valid", F.col("shared_stations") > 0)


def resolve_duplicates(spark: SparkSession, root: str) -> DataFrame:
    checked = esm_job(spark, root).checked
    passing = checked.filter((F.size("errors") == 0) | (F.get("errors", 0)["reason"] == "duplicate_key"))
    return passing.select("record_key", "event_id", "station_id", F.col("n_sets").cast("bigint"), "keep")


# ------------------------------------------------------------------ K-NET and NGA catalogs

def knet_catalog_fields(spark: SparkSession, root: str) -> DataFrame:
    c = catalogs.normalize_knet(_t(spark, root, "knet_flatfile"))
    return c.select("event_id", "station_code", "origin_time", "start_time", "p_wave_arrival_time",
                    "s_wave_arrival_time", "magnitude", "magnitude_type", "fault_type",
                    "lower_cutoff_frequency_h1", "upper_cutoff_frequency_h1", "lowest_usable_frequency_h1",
                    "PGA", F.col("source_error").alias("error"))


def knet_site_enrichment(spark: SparkSession, root: str) -> DataFrame:
    codes = _t(spark, root, "knet_flatfile").filter(catalogs.non_blank("station_code")) \
        .select("station_code").distinct()
    return catalogs.enrich_sites(codes, _t(spark, root, "knet_sites")).select(
        "station_code", "vs30", "vs30measured", "z1", "z2pt5")


def knet_site_flags(spark: SparkSession, root: str) -> DataFrame:
    return catalogs.site_flags(_t(spark, root, "knet_sites"))


def check_time_order(spark: SparkSession, root: str) -> DataFrame:
    c = catalogs.normalize_knet(_t(spark, root, "knet_flatfile")).filter(F.col("source_error").isNull())
    return c.select("event_id", "station_code", "origin_time", "p_wave_arrival_time", "s_wave_arrival_time",
                    checks.time_order_ok(F.col("origin_time"), F.col("p_wave_arrival_time"),
                                         F.col("s_wave_arrival_time")).alias("ok"))


def check_pga(spark: SparkSession, root: str) -> DataFrame:
    cat = catalogs.normalize_knet(_t(spark, root, "knet_flatfile"))
    j = knet.join_catalog(_knet_records(spark, root), cat)
    j = j.filter((F.col("status") == "matched") & R.component_failure().isNull())
    computed = R.peaks()["pga"]
    stated = F.col("_row")["PGA"]
    return j.select("record_key", computed.alias("computed"), stated.alias("stated"),
                    checks.pga_ok(computed, stated).alias("ok"))


def nga_origin_time(spark: SparkSession, root: str) -> DataFrame:
    c = catalogs.normalize_nga(_t(spark, root, "nga_flatfile"))
    return c.select("rsn", "origin_time", "origin_time_resolution", F.col("source_error").alias("error"))


def nga_catalog_fields(spark: SparkSession, root: str) -> DataFrame:
    c = catalogs.normalize_nga(_t(spark, root, "nga_flatfile"))
    return c.select("rsn", "event_id", "station_id", "fault_type", "magnitude_type", "vs30", "vs30measured",
                    "filter_type", "filter_order", "z1", "z2pt5", "PGA")


def nga_duplicate_rsn(spark: SparkSession, root: str) -> DataFrame:
    return catalogs.duplicate_rsn(_t(spark, root, "nga_flatfile"))


def catalog_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    e = _esm_cat(spark, root).groupBy("event_id", "station_id").agg(F.count(F.lit(1)).alias("n")) \
        .select(F.lit("esm").alias("source"), "event_id", "station_id", "n")
    k = _t(spark, root, "knet_flatfile").filter(catalogs.knet_keys_present()) \
        .groupBy(F.col("eq_code").alias("event_id"), F.col("station_code").alias("station_id")) \
        .agg(F.count(F.lit(1)).alias("n")).select(F.lit("knet").alias("source"), "event_id", "station_id", "n")
    return e.unionByName(k).filter("n >= 2")


def catalog_coverage(spark: SparkSession, root: str) -> DataFrame:
    ej = join_catalog_esm(spark, root)
    ek = _esm_cat(spark, root).select("event_id", "station_id").distinct()
    kj = knet.join_catalog(_knet_records(spark, root), catalogs.normalize_knet(_t(spark, root, "knet_flatfile")))
    kk = catalogs.normalize_knet(_t(spark, root, "knet_flatfile")).select(
        "event_id", F.col("station_code").alias("station_id")).distinct()
    nj = join_catalog_nga(spark, root)
    nk = catalogs.normalize_nga(_t(spark, root, "nga_flatfile")).select("rsn").filter("rsn IS NOT NULL").distinct()

    def cover(source, keys, joined, on, matched_col):
        with_files = keys.join(joined.filter(matched_col).select(*on).distinct(), on, "left_semi")
        k = keys.agg(F.count(F.lit(1)).alias("catalog_keys"))
        w = with_files.agg(F.count(F.lit(1)).alias("keys_with_files"))
        r = joined.agg(F.count(F.lit(1)).alias("records"), F.count_if(~matched_col).alias("records_without_row"))
        return k.crossJoin(w).crossJoin(r).select(F.lit(source).alias("source"), *[
            F.col(c).cast("bigint") for c in ("catalog_keys", "keys_with_files", "records", "records_without_row")])

    return cover("esm", ek, ej, ["event_id", "station_id"], F.col("n_rows") > 0) \
        .unionByName(cover("knet", kk, kj, ["event_id", "station_id"], F.col("n_rows") > 0)) \
        .unionByName(cover("nga", nk, nj, ["rsn"], F.col("matched")))


def conform_schema(spark: SparkSession, root: str) -> DataFrame:
    return checks.conform_schema(_t(spark, root, "manifest"))


# ------------------------------------------------------------------ archive reports

def _archive(spark, root):
    return _t(spark, root, "archive_metadata")


def count_events(spark, root):
    return reports.count_events(_archive(spark, root))


def event_station_summary(spark, root):
    return reports.event_station_summary(_archive(spark, root))


def event_map_json(spark, root):
    return reports.event_map_json(_archive(spark, root))


def column_completeness(spark, root):
    return reports.column_completeness(_archive(spark, root))


def rank_complete_columns(spark, root):
    return reports.rank_complete_columns(reports.column_completeness(_archive(spark, root)))


def approx_distinct_stations(spark, root):
    return reports.approx_distinct_stations(_archive(spark, root))


def pga_percentiles_by_magnitude(spark, root):
    return reports.pga_percentiles_by_magnitude(_archive(spark, root))


def records_rollup(spark, root):
    return reports.records_rollup(_archive(spark, root))


def top_stations(spark, root):
    return reports.top_stations(_archive(spark, root))


def cross_dataset_events(spark, root):
    return reports.cross_dataset_events(_archive(spark, root))


def match_events_across_datasets(spark, root):
    return events.match_events(_archive(spark, root))


def pga_event_terms(spark, root):
    return event_terms.pga_event_terms(_archive(spark, root))


def republish_archive(spark, root):
    return archive.republish(spark, _archive(spark, root), scratch_folder(spark, "archive"))


def merge_datasets(spark, root):
    return archive.merge_datasets(spark, _archive(spark, root), scratch_folder(spark, "merged"))


def check_domains(spark, root):
    return reports.check_domains(_archive(spark, root))


def check_mandatory(spark, root):
    return reports.check_mandatory(_archive(spark, root))


def assign_record_ids(spark, root):
    from ..operators.ids import assign_dense_ids
    a = _archive(spark, root).select("dataset", "id", "event_id", "station_id")
    return assign_dense_ids(a, ["event_id", "station_id", "id"], by="dataset", id_col="new_id")
