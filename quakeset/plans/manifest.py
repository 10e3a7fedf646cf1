"""Catalog-driven job: manifest rows already in contract names, naming their own files.

Each manifest row gives, per component, a piece of text that the base name
of its K-NET file contains.  Exactly one matching file gives that component;
zero or several leave it absent.  Only casts and value lists are checked.
The metadata is exported as CSV as well as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import contract as C
from ..operators import checks, records as R, textmatch
from ..sources import decoders
from ..sources.files import only_files
from .common import Harmonized

NEEDLES = {"h1": "fpath_h1", "h2": "fpath_h2", "v": "fpath_v"}


def match_manifest_files(manifest: DataFrame, files: DataFrame) -> DataFrame:
    """One row per (manifest row, component): needle, hits and the unique path."""
    long = manifest.select(F.col("event_id").cast("string").alias("event_id"),
                           F.col("station_id").cast("string").alias("station_id"),
                           F.explode(F.array(*[F.struct(F.lit(c).alias("component"),
                                                        F.col(n).cast("string").alias("needle"))
                                               for c, n in NEEDLES.items()])).alias("m")) \
        .select("event_id", "station_id", "m.component", "m.needle")
    found = textmatch.match_needles(long, files)
    return long.join(found, "needle", "left").select(
        "event_id", "station_id", "component", "needle",
        F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits"), "path")


def harmonize_manifest(manifest: DataFrame, files: DataFrame) -> Harmonized:
    """Contract records of manifest rows with at least one readable component.

    Rows that match no file stay among the checked records and are rejected as
    ``no_waveform``, so that the error budget counts them.
    """
    fields = [f.name for f in C.FIELDS if f.name in manifest.columns]
    row = F.struct(*[F.col(c) for c in manifest.columns])
    keyed = manifest.select(F.xxhash64(F.to_json(row)).alias("_h"), "*")
    # identical manifest rows stay separate records: number copies within a hash
    keyed = keyed.select("*", F.row_number().over(Window.partitionBy("_h").orderBy("_h")).alias("_copy"))
    keyed = keyed.withColumn("record_key", F.concat_ws("#", "_h", "_copy"))
    long = keyed.select("record_key", F.explode(F.array(*[
        F.struct(F.lit(c).alias("component"), F.col(n).cast("string").alias("needle"))
        for c, n in NEEDLES.items()])).alias("m")).select("record_key", "m.component", "m.needle")
    found = textmatch.match_needles(long, files)
    paths = long.join(found.filter(F.col("hits") == 1), "needle", "inner").select(
        "record_key", "component", "path")
    comps = decoders.ingest_knet(files).drop("record_key", "component", "event_id", "station_id")
    comp_rows = paths.join(comps, "path", "left")
    recs = R.assemble_components(comp_rows, keys=())
    conformed = checks.conform_schema(keyed.select("record_key", *fields), keep=("record_key",))
    joined = conformed.join(recs, "record_key", "left").withColumn("n_files", F.coalesce("n_files", F.lit(0)))
    joined = joined.withColumnRenamed("error", "_cast_error").withColumnRenamed("field", "_cast_field")
    cast_err = F.when(F.col("_cast_error").isNotNull(),
                      checks.error("conform", "invalid_value", F.col("_cast_field")))
    checked = checks.validate(joined, check_pga=False, check_times=False, check_mandatory=False)
    parse = R.component_failure() == "parse_error"
    errs = F.array_compact(F.array(
        F.when(parse, checks.error("parse", "parse_error"))
         .when(F.col("n_files") == 0, checks.error("components", "no_waveform")).cast(checks.ERROR_TYPE),
        cast_err.cast(checks.ERROR_TYPE),
        *[F.when(checks.out_of_list(f.name), checks.error("conform", "invalid_value", f.name, F.col(f.name)))
          .cast(checks.ERROR_TYPE) for f in C.value_list_fields()]))
    checked = checked.withColumn("errors", errs).withColumn("keep", F.size("errors") == 0)

    def samples(wanted: DataFrame | None = None) -> DataFrame:
        return decoders.ingest_knet(only_files(files, wanted), with_samples=True).select("path", "samples")

    return Harmonized(source="manifest", checked=checked, samples=samples)


def incomplete_rows(h: Harmonized) -> DataFrame:
    """Output rows without all three components: they count as errors in the budget."""
    return h.accepted.filter(F.col("n_files") < 3)
