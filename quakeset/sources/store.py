"""Parquet stores of a harmonized dataset, and the rules for publishing one.

A dataset folder holds numbered versions and batches of waveforms::

    versions/000002-.../metadata   the 48 contract fields, contract kept in the schema too
                        rejects, contract, batches
                        _PUBLISHED
    waveforms/<batch>/             event_id, station_id, dt, h1, h2, v

Nothing that exists is ever written over.  A run writes its batch of waveforms and
its version, and only then the empty file ``_PUBLISHED``, which switches all readers
to it in one step.  What a stopped run left behind is never read.  An update lists the batches
of the version before it and adds one for new records, so a retry adds nothing twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import reduce
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from .. import contract as C
from ..session import file_system, materialize

MIN_SUCCESS_RATIO = 0.01
COMPONENTS = ("h1", "h2", "v")
#: A version counts from the moment that this file exists in its folder.
MARK = "_PUBLISHED"


class BudgetExceeded(RuntimeError):
    pass


def budget(checked: DataFrame, min_success: float = MIN_SUCCESS_RATIO) -> DataFrame:
    """One row: records, rejected, success_ratio = 1 - rejected/records, publish."""
    agg = checked.agg(F.count(F.lit(1)).cast("bigint").alias("records"),
                      F.count_if(F.size("errors") > 0).cast("bigint").alias("rejected"))
    ratio = F.when(F.col("records") > 0, 1.0 - F.col("rejected") / F.col("records"))
    return agg.select("records", "rejected", ratio.alias("success_ratio"),
                      F.coalesce(ratio >= F.lit(min_success), F.lit(False)).alias("publish"))


def template_budget(n_rows: int, n_errors: int, max_error_ratio: float = 0.05,
                    after: int = 100) -> bool:
    """Manifest rule: fail when errors exceed 5% once more than 100 rows were seen."""
    return not (n_rows > after and n_errors / n_rows > max_error_ratio)


def waveform_rows(h, keys: DataFrame | None = None) -> DataFrame:
    """``event_id, station_id, dt, h1, h2, v`` of accepted records (empty array when absent).

    When the decoded samples carry their ``record_key`` (files grouped by
    path), they are joined to the accepted records on it and grouped by it,
    so the arrays cross the network once and the grouping reuses the join's
    partitioning.  Otherwise (NGA, whose records are matched by name) the
    samples are joined on ``path`` first.
    """
    rec = h.accepted.select("record_key", "event_id", "station_id",
                            *[F.col(c)["path"].alias(f"{c}_path") for c in COMPONENTS],
                            F.get(F.array_compact(F.array(*[F.col(c)["dt"] for c in COMPONENTS])), 0).alias("dt"))
    if keys is not None:
        rec = rec.join(keys, ["event_id", "station_id"], "left_semi")
    wanted = None if keys is None else rec.select(F.explode(F.array(*[f"{c}_path" for c in COMPONENTS])).alias("path"))
    samples = h.samples(wanted)
    if "record_key" in samples.columns:
        joined = samples.select("record_key", "path", "samples").join(rec, "record_key")
        joined = joined.withColumn("component", F.when(F.col("path") == F.col("h1_path"), "h1")
                                   .when(F.col("path") == F.col("h2_path"), "h2")
                                   .when(F.col("path") == F.col("v_path"), "v"))
    else:
        long = rec.select("record_key", F.explode(F.array(*[
            F.struct(F.lit(c).alias("component"), F.col(f"{c}_path").alias("path")) for c in COMPONENTS
        ])).alias("m")).select("record_key", "m.component", "m.path").filter(F.col("path").isNotNull())
        joined = long.join(samples.select("path", "samples"), "path").join(
            rec.select("record_key", "event_id", "station_id", "dt"), "record_key")
    empty = F.array().cast("array<double>")
    out = joined.groupBy("record_key").agg(
        F.first("event_id").alias("event_id"), F.first("station_id").alias("station_id"),
        F.first("dt").alias("dt"),
        *[F.first(F.when(F.col("component") == c, F.col("samples")), ignorenulls=True).alias(c)
          for c in COMPONENTS])
    return out.select("event_id", "station_id", "dt",
                      *[F.coalesce(F.col(c), empty).alias(c) for c in COMPONENTS])


def write_waveforms(h, dest: str, keys: DataFrame | None = None, mode: str = "overwrite") -> None:
    """Write waveform rows sorted by (event_id, station_id), within each file and over all."""
    rows = waveform_rows(h, keys)
    rows.repartitionByRange("event_id", "station_id").sortWithinPartitions("event_id", "station_id") \
        .write.mode(mode).parquet(dest)


def published_versions(spark: SparkSession, dest: str) -> list[str]:
    """Folders of the published versions of a dataset, oldest first."""
    system, pattern = file_system(spark, f"{dest.rstrip('/')}/versions/*/{MARK}")
    return sorted(status.getPath().getParent().toString() for status in system.globStatus(pattern) or [])


@contextmanager
def new_version(spark: SparkSession, dest: str) -> Iterator[str]:
    """A folder for the next version of a dataset, which is published when the block ends without an error."""
    last = [int(path.rsplit("/", 1)[1].split("-")[0]) for path in published_versions(spark, dest)[-1:]]
    version = f"{dest.rstrip('/')}/versions/{sum(last) + 1:06d}-{uuid.uuid4().hex[:12]}"
    yield version
    system, mark = file_system(spark, f"{version}/{MARK}")
    system.create(mark).close()


def read_part(spark: SparkSession, dest: str, part: str) -> DataFrame:
    """``metadata``, ``rejects``, ``contract`` or ``waveforms`` of the newest published version."""
    versions = published_versions(spark, dest)
    if not versions:
        raise FileNotFoundError(f"no published dataset in {dest}")
    if part != "waveforms":
        return spark.read.parquet(f"{versions[-1]}/{part}")
    return spark.read.parquet(*(f"{dest.rstrip('/')}/waveforms/{name}" for name in waveform_batches(spark, dest)))


def waveform_batches(spark: SparkSession, dest: str) -> list[str]:
    """Names of the batches that make up the waveforms of the newest version, one per run that added records."""
    rows = read_part(spark, dest, "batches").orderBy("place").collect()
    return [row.batch for row in rows]


def scan_waveforms(spark: SparkSession, dest: str, keys: DataFrame | None = None) -> DataFrame:
    """Read stored waveforms back, optionally only those of the given keys."""
    df = read_part(spark, dest, "waveforms")
    if keys is not None:
        df = df.join(keys.select("event_id", "station_id").distinct(), ["event_id", "station_id"], "left_semi")
    return df


def waveform_peaks(spark: SparkSession, dest: str) -> DataFrame:
    """Sampling interval, sample counts, largest amplitudes and stated PGA of every stored record.

    An absent component has count 0 and a null peak; a NaN sample makes the peak NaN.
    """
    keys = ["event_id", "station_id"]
    waves = read_part(spark, dest, "waveforms").select(
        *keys, "dt", *[F.size(c).cast("long").alias(f"n_{c}") for c in COMPONENTS],
        *[F.array_max(F.transform(c, F.abs)).alias(f"peak_{c}") for c in COMPONENTS])
    return waves.join(read_part(spark, dest, "metadata").select(*keys, "PGA"), keys, "full")


def contract_table(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(C.as_records())


def metadata_for_write(metadata: DataFrame) -> DataFrame:
    """Contract columns in contract order, each carrying its contract metadata."""
    schema = C.schema()
    return metadata.select(*[F.col(f.name).cast(f.dataType).alias(f.name, metadata=f.metadata)
                             for f in schema.fields])


def export_metadata_csv(metadata: DataFrame, dest: str) -> None:
    """CSV with a header, ISO timestamps to the second and empty cells for missing values."""
    out = metadata_for_write(metadata)
    (out.write.mode("overwrite").option("header", True)
     .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss").option("nullValue", "")
     .option("emptyValue", "").csv(dest))


@dataclass
class Published:
    """What a run did: ``summary`` holds what was counted while its tables were written."""
    dest: str
    records: int
    rejected: int
    added_waveforms: int
    batch: str | None = None
    summary: dict = field(default_factory=dict)


def _staged(h, name: str, **counts) -> tuple:
    """Write the checked records to the checkpoint folder once, counting them on the way."""
    spark = h.checked.sparkSession
    seen = Observation(name)
    counts = {"records": F.count(F.lit(1)), "rejected": F.count_if(F.size("errors") > 0), **counts}
    kept = h.checked.drop("consensus").observe(seen, *[v.alias(k) for k, v in counts.items()])
    checked = materialize(kept, f"{name}-checked")
    return type(h)(source=h.source, checked=checked, samples=h.samples, skipped=h.skipped,
                   extra_rejects=h.extra_rejects), {k: seen.get.get(k, 0) for k in counts}


def publish(h, dest: str, mode: str = "rebuild", min_success: float | None = None,
            stored: DataFrame | None = None) -> Published:
    """Publish a harmonized source as the next version of the dataset in ``dest``.

    ``mode`` 'rebuild' writes everything anew; 'update' writes the metadata and
    rejects anew and adds waveforms only for keys that the dataset lacks, decoding no
    other files.  ``stored`` names keys (``event_id, station_id``) whose waveforms are kept
    elsewhere and are not to be added either.  The checked records are written once
    to the shared checkpoint folder, and every table is derived from that copy.
    Below a share of ``min_success`` accepted records (or else that of the source)
    nothing is written at ``dest``.
    """
    spark = h.checked.sparkSession
    staged, counts = _staged(h, f"publish-{h.source}")
    min_success = h.min_success if min_success is None else min_success
    ratio = 1 - counts["rejected"] / counts["records"] if counts["records"] else None
    if ratio is None or ratio < min_success:
        raise BudgetExceeded(f"{h.source}: success ratio {ratio} below {min_success}")
    with new_version(spark, dest) as version:
        metadata_for_write(staged.metadata).write.parquet(f"{version}/metadata")
        staged.rejects.write.parquet(f"{version}/rejects")
        contract_table(spark).coalesce(1).write.parquet(f"{version}/contract")
        batches = waveform_batches(spark, dest) if mode == "update" and published_versions(spark, dest) else []
        keys = ["event_id", "station_id"]
        known = [] if stored is None else [stored.select(keys)]
        if batches:
            known.append(read_part(spark, dest, "waveforms").select(keys))
        new = None
        if known:
            new = materialize(spark.read.parquet(f"{version}/metadata").select(keys).join(
                reduce(DataFrame.unionByName, known).distinct(), keys, "left_anti"), "new-keys")
        batch, added = None, 0
        if not batches or not new.isEmpty():
            batch = uuid.uuid4().hex
            write_waveforms(staged, f"{dest.rstrip('/')}/waveforms/{batch}", keys=new)
            added = spark.read.parquet(f"{dest.rstrip('/')}/waveforms/{batch}").count()
        _list_batches(spark, version, batches + [batch] * bool(batch))
    seen = {name: value for observed in h.observed for name, value in observed.get.items()}
    return Published(dest=dest, records=counts["records"], rejected=counts["rejected"], added_waveforms=added, batch=batch,
                     summary={**seen, **counts, "saved": counts["records"] - counts["rejected"]})


def _list_batches(spark: SparkSession, version: str, batches: list[str]) -> None:
    spark.createDataFrame(list(enumerate(batches)), "place int, batch string").coalesce(1).write.parquet(f"{version}/batches")


def folder_name(dataset: str) -> str:
    """The folder of a dataset under a common root, whatever characters its name holds."""
    return "".join(c if c.isascii() and c.isalnum() or c == "-" else f"%{ord(c):02X}" if c.isascii() else quote(c) for c in dataset)


def dataset_folders(spark: SparkSession, root: str) -> dict[str, str]:
    """Datasets found under ``root`` by their published versions: name to folder."""
    system, pattern = file_system(spark, f"{root.rstrip('/')}/*/versions/*/{MARK}")
    found = {status.getPath().getParent().getParent().getParent() for status in system.globStatus(pattern) or []}
    return {unquote(path.getName()): path.toString() for path in sorted(found, key=str)}


def check_readable(table: DataFrame) -> None:
    """Read every value of a table; raises if one can't be read."""
    table.write.format("noop").mode("overwrite").save()


def scan_datasets(spark: SparkSession, root: str, columns: list[str] | None = None,
                  damaged: dict[str, str] | None = None) -> DataFrame:
    """The metadata of every published dataset under ``root``, labelled by its name.

    Each table is read once beforehand.  One that cannot be read whole is left
    out whole and named in ``damaged`` with the reason; without ``damaged`` it
    raises.
    """
    out = None
    for name, folder in dataset_folders(spark, root).items():
        try:
            df = read_part(spark, folder, "metadata")
            df = df.select(F.lit(name).alias("dataset"), *(columns or df.columns))
            check_readable(df)
        except Exception as problem:
            if damaged is None:
                raise
            damaged[name] = str(problem).split("\n")[0]
            continue
        out = df if out is None else out.unionByName(df, allowMissingColumns=True)
    if out is None:
        raise FileNotFoundError(f"no readable dataset under {root}")
    return out


def publish_manifest(h, dest: str, max_error_ratio: float | None = 0.05, after: int = 100) -> Published:
    """Publish the manifest job: metadata as CSV and Parquet, waveforms, rejects.

    Rows without all three components count as errors, as do rejected rows;
    the run fails when errors exceed ``max_error_ratio`` once more than
    ``after`` rows were read, and nothing is written at the destination then.
    None sets no limit.
    """
    spark = h.checked.sparkSession
    staged, counts = _staged(h, "publish-manifest", errors=F.count_if((F.size("errors") > 0) | (F.col("n_files") < 3)))
    if max_error_ratio is not None and not template_budget(counts["records"], counts["errors"], max_error_ratio, after):
        raise BudgetExceeded(f"manifest: {counts['errors']} errors in {counts['records']} rows")
    with new_version(spark, dest) as version:
        metadata_for_write(staged.metadata).write.parquet(f"{version}/metadata")
        export_metadata_csv(spark.read.parquet(f"{version}/metadata"), f"{version}/metadata_csv")
        staged.rejects.write.parquet(f"{version}/rejects")
        batch = uuid.uuid4().hex
        write_waveforms(staged, f"{dest.rstrip('/')}/waveforms/{batch}")
        _list_batches(spark, version, [batch])
    return Published(dest=dest, records=counts["records"], rejected=counts["rejected"], batch=batch, summary=counts,
                     added_waveforms=read_part(spark, dest, "waveforms").count())


def publish_archive(jobs: dict, root: str, mode: str = "rebuild") -> dict[str, Published]:
    """Publish several source jobs as datasets of one root folder.

    ``jobs`` maps a dataset name to its ``Harmonized`` result.  Each dataset
    keeps its own ids and rejects; ``scan_datasets(root)`` reads the metadata
    back as one table labelled by dataset.
    """
    return {name: publish(h, f"{root.rstrip('/')}/{folder_name(name)}", mode=mode) for name, h in jobs.items()}
