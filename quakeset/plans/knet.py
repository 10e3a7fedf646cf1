"""K-NET / KiK-net job: catalog + site table + raw ASCII files -> contract records.

A record is the set of files of one event directory sharing base name and
sensor digit; h1 = EW, h2 = NS, v = UD.  It must match exactly one catalog
row on (event directory, six-character station code); the KiK-net sensor
suffix (``_1`` borehole, ``_2`` surface) is added to the station id after
the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import catalogs, paths, records as R
from ..session import materialize
from ..sources import decoders
from ..sources.files import only_files
from .common import Harmonized, counted, finish


def knet_components(files: DataFrame) -> DataFrame:
    return decoders.ingest_knet(files)


def knet_records(files: DataFrame, materialized: bool = False) -> DataFrame:
    comps = knet_components(files)
    if materialized:
        comps = materialize(comps, "knet-components")
    return R.assemble_components(comps, keys=("event_id", "station_id", "sensor"))


def catalog_matches(catalog: DataFrame, keys: list[str]) -> DataFrame:
    """One row per catalog key with the number of rows and (when unique) the row itself."""
    fields = [c for c in catalog.columns if c not in keys]
    return catalog.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.first(F.struct(*fields)).alias("_row"))


def join_catalog(recs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Left-join records to catalog keys; ``join_status`` and ``n_rows`` per record."""
    matches = catalog_matches(catalog, ["event_id", "station_code"]).withColumnRenamed(
        "station_code", "station_id")
    out = recs.join(matches, ["event_id", "station_id"], "left")
    n = F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint")
    status = F.when(n == 1, "matched").when(n == 0, "no_catalog_row").otherwise("ambiguous_catalog_row")
    return out.withColumn("n_rows", n).withColumn("status", status)


def knet_catalog(flatfile: DataFrame, sites: DataFrame) -> DataFrame:
    return catalogs.enrich_sites(catalogs.normalize_knet(flatfile), sites)


def harmonize_knet(flatfile: DataFrame, sites: DataFrame, files: DataFrame,
                   rtol: float = 0.25) -> Harmonized:
    """Build checked K-NET records; see ``Harmonized`` for the outputs.

    Raises ``ValueError`` when the site table lacks measured or inferred Vs30 rows.
    """
    if not catalogs.site_flags(sites).first()["valid"]:
        raise ValueError("the site table must hold both measured and inferred Vs30 rows")
    observed = []
    seen = counted(files, "files", observed, files_found=F.count_if(paths.knet_accepted(F.col("path"))))
    listed = counted(flatfile, "catalog", observed, catalog_rows=F.count(F.lit(1)),
                     catalog_dropped=F.count_if(~catalogs.knet_keys_present()))
    comps = materialize(decoders.ingest_knet(seen, with_samples=True), "knet-components")
    records = R.assemble_components(comps.drop("samples"), keys=("event_id", "station_id", "sensor"))
    joined = join_catalog(records, knet_catalog(listed, sites))
    station = F.when(F.col("sensor") != "", F.concat("station_id", F.lit("_"), "sensor")) \
        .otherwise(F.col("station_id"))
    row_fields = [c for c in joined.schema["_row"].dataType.names]
    recs = joined.select(
        "record_key", "h1", "h2", "v", "n_files",
        F.when(F.col("status") == "matched", None).otherwise(F.col("status")).alias("join_status"),
        "event_id", station.alias("station_id"),
        *[F.col("_row")[c].alias(c) for c in row_fields])

    def samples(wanted: DataFrame | None = None) -> DataFrame:
        return only_files(comps, wanted).select("record_key", "path", "samples")

    return finish(recs, "knet", rtol=rtol, samples=samples, observed=observed)
