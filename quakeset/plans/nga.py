"""NGA-West2 job: flatfile + PEER AT2 files -> contract records.

A record is anchored on a vertical file (``...UD`` or ``...DWN``) and joined
to the flatfile on its integer record sequence number (RSN).  Anchors with
no flatfile row are skipped: counted, but neither published nor rejected.
A repeated RSN in the flatfile fails the run before anything is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import catalogs, paths, records as R
from ..operators.paths import nga_anchor
from ..session import materialize
from ..sources import decoders
from ..sources.files import only_files
from .common import Harmonized, counted, finish


class DuplicateRSNError(ValueError):
    pass


def nga_records(files: DataFrame, materialized: bool = False) -> DataFrame:
    comps = decoders.ingest_at2(files)
    if materialized:
        comps = materialize(comps, "nga-components")
    return R.nga_records(R.match_nga_siblings(files), comps)


def check_unique_rsn(flatfile: DataFrame) -> None:
    dups = catalogs.duplicate_rsn(flatfile)
    if dups.limit(1).count() > 0:
        raise DuplicateRSNError("record sequence numbers repeat in the NGA flatfile")


def join_catalog(files: DataFrame, flatfile: DataFrame) -> DataFrame:
    """``path, rsn, matched`` for every anchor."""
    anchors = files.filter(nga_anchor(F.col("path"))).select(
        "path", decoders.paths.nga_keys(F.col("path"))["rsn"].alias("rsn"))
    known = catalogs.normalize_nga(flatfile).select("rsn").filter("rsn IS NOT NULL").distinct() \
        .withColumn("matched", F.lit(True))
    return anchors.join(known, "rsn", "left").select(
        "path", "rsn", F.coalesce("matched", F.lit(False)).alias("matched"))


def harmonize_nga(flatfile: DataFrame, files: DataFrame, rtol: float = 0.25,
                  check_rsn: bool = True) -> Harmonized:
    """Build checked NGA records; raises ``DuplicateRSNError`` on a repeated RSN."""
    if check_rsn:
        check_unique_rsn(flatfile)
    observed = []
    seen = counted(files, "files", observed, files_found=F.count_if(paths.nga_candidate(F.col("path"))))
    comps = materialize(decoders.ingest_at2(seen, with_samples=True), "nga-components")
    recs = materialize(R.nga_records(R.match_nga_siblings(files), comps.drop("samples")), "nga-records")
    listed = counted(catalogs.normalize_nga(flatfile), "catalog", observed, catalog_rows=F.count(F.lit(1)),
                     catalog_dropped=F.count_if(F.col("rsn").isNull()))
    catalog = listed.filter(F.col("rsn").isNotNull()).withColumn("listed", F.lit(True))
    joined = counted(recs.join(catalog, "rsn", "left"), "anchors", observed, skipped=F.count_if(F.col("listed").isNull()))
    joined = joined.filter("listed").drop("listed")
    skipped = recs.join(catalog.select("rsn"), "rsn", "left_anti")

    def samples(wanted: DataFrame | None = None) -> DataFrame:
        return only_files(comps, wanted).select("path", "samples")

    return finish(joined, "nga", rtol=rtol, samples=samples, skipped=skipped, observed=observed)
