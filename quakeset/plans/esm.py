"""ESM job: flatfile + loose or zipped DYNA ASCII files -> contract records.

Records group the files of one directory (or archive) that differ only in the
orientation letter (h1 = N, h2 = E, v = Z).  A record without a catalog row
continues on the values its file headers agree on; catalog values always
win over headers.  Final ids must be known: the catalog ids united with the
ids taken from file paths.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from ..functions import times
from ..functions.values import to_whole
from ..operators import catalogs, headers as H, paths, records as R
from ..operators.checks import left_join_skipping_nulls
from ..session import materialize
from ..sources import decoders
from ..sources.files import only_files, scan_archives
from .common import Harmonized, counted, finish
from .knet import catalog_matches


def esm_files(files: DataFrame) -> DataFrame:
    return scan_archives(files)


def esm_components(expanded: DataFrame) -> DataFrame:
    return decoders.ingest_dyna(expanded)


def esm_records(expanded: DataFrame) -> DataFrame:
    recs = R.assemble_components(esm_components(expanded), keys=("event_id", "station_id"))
    return recs.withColumn("consensus", H.consensus())


def join_catalog(recs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Left-join on (event_id, station_id) from the path; 0 rows is header-only."""
    matches = catalog_matches(catalog, ["event_id", "station_id"])
    out = recs.join(matches, ["event_id", "station_id"], "left")
    n = F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint")
    status = F.when(n == 1, "matched").when(n == 0, "header_only").otherwise("ambiguous_catalog_row")
    return out.withColumn("n_rows", n).withColumn("status", status)


def _cat(name: str) -> Column:
    return F.when(F.col("status") == "matched", F.col("_row")[name])


def backfill(joined: DataFrame) -> DataFrame:
    """Contract fields: catalog first, then agreed headers, then per-component headers."""
    a = H.agreed_number
    in_catalog = F.col("status") != "header_only"
    vs30_cat = _cat("vs30")
    vs30_hdr = a("VS30_M/S")
    vs30_ec8 = H.ec8_vs30()
    vs30 = F.coalesce(vs30_cat, vs30_hdr, vs30_ec8)
    vs30_flag = F.when(vs30_cat.isNotNull(), _cat("vs30measured")) \
        .when(vs30_hdr.isNotNull(), _cat("vs30measured")) \
        .when(vs30_ec8.isNotNull(), F.lit(False)).otherwise(_cat("vs30measured"))
    mag_w, mag_l = a("MAGNITUDE_W"), a("MAGNITUDE_L")
    mag = F.coalesce(_cat("magnitude"), mag_w, mag_l)
    mag_type = F.when(_cat("magnitude").isNotNull(), _cat("magnitude_type")) \
        .when(mag_w.isNotNull(), "Mw").when(mag_l.isNotNull(), "ML")
    ot_hdr, res_hdr = H.header_origin_time()
    ot = F.coalesce(_cat("origin_time"), ot_hdr)
    ot_res = F.when(_cat("origin_time").isNotNull(), _cat("origin_time_resolution")).otherwise(res_hdr)
    butter = F.coalesce(H.agreed("FILTER_TYPE") == "BUTTERWORTH", F.lit(False))
    order = H.agreed("FILTER_ORDER")
    order_n = to_whole(order)
    start_txt = H.agreed("DATE_TIME_FIRST_SAMPLE_YYYYMMDD_HHMMSS")
    start = times.parse_underscore(start_txt)
    epi = F.coalesce(_cat("epicentral_distance"), a("EPICENTRAL_DISTANCE_KM"))
    depth = F.coalesce(_cat("event_depth"), a("EVENT_DEPTH_KM"))
    source_error = F.when(_cat("source_error").isNotNull(), _cat("source_error")) \
        .when(times.unparseable(start_txt, start), F.lit("bad_source_value"))
    cols = {
        "event_id": F.when(in_catalog, F.col("event_id")).otherwise(H.agreed("EVENT_ID")),
        "station_id": F.when(in_catalog, F.col("station_id")).otherwise(H.header_station_id()),
        "event_latitude": F.coalesce(_cat("event_latitude"), a("EVENT_LATITUDE_DEGREE")),
        "event_longitude": F.coalesce(_cat("event_longitude"), a("EVENT_LONGITUDE_DEGREE")),
        "event_depth": depth,
        "station_latitude": F.coalesce(_cat("station_latitude"), a("STATION_LATITUDE_DEGREE")),
        "station_longitude": F.coalesce(_cat("station_longitude"), a("STATION_LONGITUDE_DEGREE")),
        "epicentral_distance": epi,
        "hypocentral_distance": F.sqrt(epi * epi + depth * depth),
        "joyner_boore_distance": _cat("joyner_boore_distance"),
        "rupture_distance": _cat("rupture_distance"),
        "fault_normal_distance": _cat("fault_normal_distance"),
        "depth_to_top_of_fault_rupture": _cat("depth_to_top_of_fault_rupture"),
        "fault_rupture_width": _cat("fault_rupture_width"),
        "strike": _cat("strike"), "dip": _cat("dip"), "rake": _cat("rake"),
        "vs30": vs30, "vs30measured": vs30_flag,
        "magnitude": mag, "magnitude_type": mag_type,
        "fault_type": F.coalesce(_cat("fault_type"), H.header_fault_type()),
        "origin_time": ot, "origin_time_resolution": ot_res,
        "PGA": F.coalesce(_cat("PGA"), H.header_pga()),
        "filter_type": F.when(butter, F.lit("A")),
        "filter_order": F.when(butter & order_n.isNotNull(), order_n).otherwise(F.lit(0)).cast("bigint"),
        "start_time": start,
        "region": F.lit(0).cast("bigint"),
        "source_error": source_error,
        "start_time_error": F.when(times.unparseable(start_txt, start), F.lit("bad_source_value")),
    }
    for comp in ("h1", "h2"):
        low = H.own_number(comp, "LOW_CUT_FREQUENCY_HZ")
        high = H.own_number(comp, "HIGH_CUT_FREQUENCY_HZ")
        cols[f"lower_cutoff_frequency_{comp}"] = F.coalesce(_cat(f"lower_cutoff_frequency_{comp}"), low)
        cols[f"lowest_usable_frequency_{comp}"] = F.coalesce(_cat(f"lowest_usable_frequency_{comp}"), low)
        cols[f"upper_cutoff_frequency_{comp}"] = F.coalesce(_cat(f"upper_cutoff_frequency_{comp}"), high)
    join_status = F.when(F.col("status") == "ambiguous_catalog_row", F.col("status"))
    return joined.select("record_key", "h1", "h2", "v", "n_files", "n_rows", "status",
                         F.col("event_id").alias("path_event_id"),
                         F.col("station_id").alias("path_station_id"),
                         join_status.alias("join_status"),
                         *[v.alias(k) for k, v in cols.items()])


def key_domain(catalog: DataFrame, components: DataFrame) -> DataFrame:
    """Known ids: ``kind`` ('event' | 'station'), ``id``, ``in_catalog``, ``in_files``."""
    cat = catalog.select(F.explode(F.array(
        F.struct(F.lit("event").alias("kind"), F.col("event_id").alias("id")),
        F.struct(F.lit("station").alias("kind"), F.col("station_id").alias("id")))).alias("k")) \
        .select("k.*", F.lit(True).alias("c"), F.lit(False).alias("f"))
    fil = components.select(F.explode(F.array(
        F.struct(F.lit("event").alias("kind"), F.col("event_id").alias("id")),
        F.struct(F.lit("station").alias("kind"), F.col("station_id").alias("id")))).alias("k")) \
        .select("k.*", F.lit(False).alias("c"), F.lit(True).alias("f"))
    return cat.unionByName(fil).filter(F.col("id").isNotNull()).groupBy("kind", "id").agg(
        F.bool_or("c").alias("in_catalog"), F.bool_or("f").alias("in_files"))


def path_keys(expanded: DataFrame) -> DataFrame:
    """Event and station ids of accepted ESM file paths (whatever their content)."""
    p = F.col("path")
    k = paths.esm_keys(p)
    return expanded.filter(paths.esm_accepted(p)).select(
        k["event_id"].alias("event_id"), k["station_id"].alias("station_id"))


def check_key_domain(recs: DataFrame, domain: DataFrame) -> DataFrame:
    """Add ``event_known``, ``station_known`` and ``unknown_keys`` for the final ids."""
    ev = domain.filter("kind = 'event'").select(F.col("id").alias("event_id"), F.lit(True).alias("event_known"))
    st = domain.filter("kind = 'station'").select(F.col("id").alias("station_id"), F.lit(True).alias("station_known"))
    out = left_join_skipping_nulls(left_join_skipping_nulls(recs, ev, ["event_id"]), st, ["station_id"])
    ek = F.coalesce("event_known", F.lit(False))
    sk = F.coalesce("station_known", F.lit(False))
    unknown = F.array_compact(F.array(
        F.when(F.col("event_id").isNotNull() & ~ek, F.lit("event_id")),
        F.when(F.col("station_id").isNotNull() & ~sk, F.lit("station_id"))))
    return out.withColumn("event_known", ek).withColumn("station_known", sk) \
        .withColumn("unknown_keys", unknown)


def bad_archives(expanded: DataFrame) -> DataFrame:
    return expanded.filter(F.col("error") == "bad_archive").select(
        F.lit(None).cast("string").alias("record_key"), "path", F.lit("scan").alias("stage"),
        F.lit("bad_archive").alias("reason"), F.lit(None).cast("string").alias("field"),
        F.lit(None).cast("string").alias("value"))


def esm_backfilled(flatfile: DataFrame, files: DataFrame, materialized: bool = True,
                   observed: list[Observation] | None = None, with_samples: bool = False) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(records with final fields and key checks, expanded file index, normalized catalog).

    With ``materialized`` the archives are expanded and decoded once: the
    components, the path keys and the bad-archive rows are written to
    the shared checkpoint folder and every later branch reads that copy.
    ``with_samples`` adds the ``samples`` of each file and its ``record_key`` to the file index.
    """
    expanded = esm_files(files)
    # one pass over the expanded archive serves the file index and the components
    observed = [] if observed is None else observed
    decoded = counted(H.keep_used_keys(decoders.ingest_dyna(expanded, with_samples=with_samples, keep_all=True)), "files", observed,
                      files_found=F.count_if("decoded"))
    if materialized:
        decoded = materialize(decoded, "esm-decoded")
    index = decoded.select("path", F.col("archive_error").alias("error"), "accepted", *["record_key", "samples"] * with_samples)
    comps = decoded.filter("decoded").drop("accepted", "archive_error", "decoded", "samples")
    catalog = catalogs.normalize_esm(flatfile)
    listed = counted(flatfile, "catalog", observed, catalog_rows=F.count(F.lit(1)),
                     catalog_dropped=F.count_if(~catalogs.esm_keys_present()))
    recs = R.assemble_components(comps, keys=("event_id", "station_id")).withColumn("consensus", H.consensus())
    joined = join_catalog(recs, catalogs.normalize_esm(listed))
    recs = backfill(joined)
    if materialized:  # the checks below read the records several times
        recs = materialize(recs, "esm-records")
    domain = key_domain(catalog, path_keys(index))
    return check_key_domain(recs, domain), index, catalog


def harmonize_esm(flatfile: DataFrame, files: DataFrame, rtol: float = 0.25, keep_samples: bool = True) -> Harmonized:
    """Build checked ESM records; see ``Harmonized`` for the outputs.

    The samples of all files are kept as they are decoded.  Without ``keep_samples``, files whose
    samples are asked for are decoded again, which suits an update that adds few records.
    Raises ``ValueError`` when catalog and files have no station in common.
    """
    observed: list[Observation] = []
    recs, index, catalog = esm_backfilled(flatfile, files, observed=observed, with_samples=keep_samples)
    if catalog.join(path_keys(index), "station_id", "left_semi").isEmpty():
        raise ValueError("the catalog and the files have no station in common")

    def samples(wanted: DataFrame | None = None) -> DataFrame:
        if not keep_samples:
            archives = None if wanted is None else wanted.select(F.explode(F.array(
                "path", F.regexp_extract("path", r"(?i)^(.*?\.zip)/", 1))).alias("path"))
            members = only_files(esm_files(only_files(files, archives)), wanted)
            return decoders.ingest_dyna(members, with_samples=True).select("record_key", "path", "samples")
        return only_files(index.filter("samples IS NOT NULL").select("record_key", "path", "samples"), wanted)

    return finish(recs, "esm", rtol=rtol, samples=samples, extra_rejects=bad_archives(index), observed=observed)
