"""User-defined sources run through the shared validation and publishing chain.

An ``Adapter`` describes a source as data plus a few functions:

* ``accept``   - path -> BOOLEAN column: which files start or join a record
* ``keys``     - path -> columns ``record_key``, ``component`` ('h1', 'h2' or
  'v') and the join keys, all derived from the path
* ``catalog``  - catalog DataFrame -> contract-named columns plus the join keys
  (and optionally ``source_error``); ``column_map`` (source -> contract name,
  or None to keep a helper column) is applied first when given
* ``csv_options`` - how ``harmonize_files`` reads the catalog: ``sep``,
  ``skip_before``, ``skip_after`` and ``names`` of ``scan_catalog``
* ``join_policy`` - 'required' (exactly one row), 'optional' (zero rows keep
  the record) or 'inner' (records without a row are skipped)
* a decoder: either ``decoder`` (files -> ``path, dt, n_samples, peak,
  error, samples``, best written with native expressions) or ``read_waveform``,
  a plain Python function ``(path, content) -> (dt, samples)`` that runs per
  file inside ``mapInArrow``; raising marks the file as a parse error.  Samples
  are in m/s^2
* ``correct`` - samples column -> corrected samples, such as ``without_mean``; it comes
  before every check, so peaks are those of the corrected and stored samples
* ``rtol`` and ``min_success`` - how far a peak may be from the catalog's PGA,
  and the least share of accepted records with which the source is published

``harmonize`` then assembles records, joins, validates, resolves duplicates
and numbers the accepted records exactly like the built-in sources; its result
can be published like theirs.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass, field
from typing import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import records as R
from ..operators.catalogs import map_columns
from ..sources.catalogs import scan_catalog
from ..sources.files import only_files, scan_files
from ..sources.store import MIN_SUCCESS_RATIO
from .common import Harmonized, finish

METRICS_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("dt", T.DoubleType()),
    T.StructField("n_samples", T.LongType()), T.StructField("peak", T.DoubleType()),
    T.StructField("error", T.StringType())])


@dataclass
class Adapter:
    name: str
    accept: Callable[[Column], Column]
    keys: Callable[[Column], dict[str, Column]]
    catalog: Callable[[DataFrame], DataFrame]
    join_keys: tuple[str, ...]
    join_policy: str = "required"
    decoder: Callable[[DataFrame], DataFrame] | None = None
    read_waveform: Callable[[str, bytes], tuple[float, Sequence[float]]] | None = None
    post_process: Callable[[DataFrame], DataFrame] | None = None
    column_map: dict[str, str | None] | None = None
    correct: Callable[[Column], Column] | None = None
    rtol: float = 0.25
    min_success: float = MIN_SUCCESS_RATIO
    csv_options: dict = field(default_factory=dict)


def python_decoder(read_waveform: Callable[[str, bytes], tuple[float, Sequence[float]]], with_samples: bool = False):
    """Wrap a per-file Python reader into an Arrow-batched decoder of files."""
    types = [("path", pa.string()), ("dt", pa.float64()), ("n_samples", pa.int64()), ("peak", pa.float64()),
             ("error", pa.string())] + [("samples", pa.list_(pa.float64()))] * with_samples

    def run(batches):
        # a few files at a time, so that their samples aren't all held at once
        for batch in (whole.slice(k, 16) for whole in batches for k in range(0, whole.num_rows, 16)):
            paths = batch.column("path").to_pylist()
            contents = batch.column("content")
            rows = []
            for i, path in enumerate(paths):
                try:
                    dt, samples = read_waveform(path, contents[i].as_py() or b"")
                    arr = np.asarray(samples, dtype=float)
                    vals = (float(dt), int(arr.size), float(np.max(np.abs(arr))) if arr.size else None, None, arr)
                except Exception:  # a reader that cannot read the file marks it unreadable
                    vals = (None, None, None, "parse_error", None)
                rows.append((path, *vals))
            yield pa.RecordBatch.from_arrays([pa.array([row[k] for row in rows], kind)
                                              for k, (_, kind) in enumerate(types)], schema=pa.schema(types))

    def decode_files(files: DataFrame) -> DataFrame:
        cloudpickle.register_pickle_by_value(sys.modules[__name__])
        schema = METRICS_SCHEMA.simpleString()[len("struct<"):-1] + ", samples array<double>" * with_samples
        return files.select("path", "content").mapInArrow(run, schema)

    return decode_files


def without_mean(samples: Column) -> Column:
    """Samples minus their mean, which removes any constant offset."""
    # bound to a variable, so that the mean isn't computed anew for every sample
    pair = F.struct(samples.alias("samples"), (F.aggregate(samples, F.lit(0.0), lambda s, a: s + a) / F.greatest(F.size(samples), F.lit(1))).alias("mean"))
    return F.get(F.transform(F.array(pair), lambda p: F.transform(p["samples"], lambda a: a - p["mean"])), 0)


def decode(adapter: Adapter, files: DataFrame, with_samples: bool = False) -> DataFrame:
    """Decoded files of a source, with its own correction applied."""
    read = adapter.decoder or python_decoder(adapter.read_waveform, with_samples=with_samples or adapter.correct is not None)
    found = read(files.select("path", "content"))
    if adapter.correct is not None:
        found = found.withColumn("samples", adapter.correct(F.col("samples")))
        found = found.withColumn("peak", F.array_max(F.transform("samples", F.abs)))
    return found


def harmonize(adapter: Adapter, catalog: DataFrame, files: DataFrame) -> Harmonized:
    """Run a user-defined source through the shared chain."""
    p = F.col("path")
    accepted = files.filter(adapter.accept(p))
    metrics = decode(adapter, accepted)
    key_cols = adapter.keys(p)
    carried = [k for k in key_cols if k not in ("record_key", "component")]
    keyed = accepted.select("path", *[v.alias(k) for k, v in key_cols.items()])
    comps = keyed.join(metrics.drop("samples"), "path", "left").filter(F.col("component").isNotNull())
    recs = R.assemble_components(comps, keys=tuple(carried))
    if adapter.column_map:
        catalog = map_columns(catalog, adapter.column_map)
    cat = adapter.catalog(catalog)
    fields = [c for c in cat.columns if c not in adapter.join_keys]
    matches = cat.groupBy(*adapter.join_keys).agg(F.count(F.lit(1)).alias("n_rows"),
                                                  F.first(F.struct(*fields)).alias("_row"))
    how = "inner" if adapter.join_policy == "inner" else "left"
    joined = recs.join(matches, list(adapter.join_keys), how)
    n = F.coalesce(F.col("n_rows"), F.lit(0))
    status = F.when(n > 1, "ambiguous_catalog_row")
    if adapter.join_policy == "required":
        status = status.when(n == 0, "no_catalog_row")
    out = joined.select("record_key", *R.COMPONENTS, "n_files", *carried,
                        status.alias("join_status"), *[F.col("_row")[c].alias(c) for c in fields])
    if adapter.post_process is not None:
        out = adapter.post_process(out)

    def samples(wanted: DataFrame | None = None) -> DataFrame:
        return decode(adapter, only_files(accepted, wanted), with_samples=True).select(
            key_cols["record_key"].alias("record_key"), "path", "samples")

    return finish(out, adapter.name, rtol=adapter.rtol, samples=samples, min_success=adapter.min_success)


def harmonize_files(spark: SparkSession, adapter: Adapter, catalog: str, folder: str) -> Harmonized:
    """Run a user-defined source from its delimited catalog and its folder of waveform files."""
    return harmonize(adapter, scan_catalog(spark, catalog, **adapter.csv_options), scan_files(spark, folder))


# ------------------------------------------------------------------ an example reader

def knet_text_reader(path: str, content: bytes) -> tuple[float, np.ndarray]:
    """A small per-file K-NET reader, as a user would write one for ``read_waveform``."""
    text = content.decode("utf-8").replace("\r", "")
    head, sep, body = text.partition("\nMemo")
    if not sep:
        raise ValueError("no Memo line")
    fields = {}
    for line in head.split("\n"):
        if line.startswith("Sampling Freq(Hz)"):
            fields["rate"] = float(line[len("Sampling Freq(Hz)"):].strip().lower().removesuffix("hz"))
        elif line.startswith("Scale Factor"):
            a, b = line[len("Scale Factor"):].strip().split("(gal)/")
            fields["a"], fields["b"] = float(a), float(b)
    counts = np.array([float(t) for t in body.split("\n", 1)[1].split()] if "\n" in body else [], dtype=float)
    return 1.0 / fields["rate"], counts * fields["a"] / fields["b"] / 100.0
