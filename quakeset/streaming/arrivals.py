"""Streaming jobs over arriving files.

Files arrive in a landing area (a folder read with the ``binaryFile`` source,
or Parquet file tables) and are picked up in modification order.  Decoding is
stateless, so the component stream goes straight to a Parquet sink whose
commit log makes every file appear exactly once, also after a restart from
the checkpoint.  Arrival counts are a keyed streaming aggregation without a
watermark: no row is ever dropped as late, and its state is one row per
(source, event, day).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import paths
from ..session import is_folder, require_checkpoint_dir, scratch_folder
from ..sources import decoders

KNET_COMPONENT_COLUMNS = ("path", "record_key", "component", "dt", "n_samples", "peak", "error", "sensor")


def file_stream(spark: SparkSession, folder: str, table: str, files_per_batch: int | None = 100,
                schema=None) -> DataFrame:
    """A Parquet table read as a stream, oldest files first; None puts all files that have arrived in one batch.

    ``<folder>/<table>.parquet`` may be a folder of part files; else the table
    is all files ``<table>.parquet*`` in ``folder``.
    """
    own = f"{folder.rstrip('/')}/{table}.parquet"
    files, glob = (own, "*.parquet") if is_folder(spark, own) else (folder, f"{table}.parquet*")
    if schema is None:
        schema = spark.read.option("pathGlobFilter", glob).parquet(files).schema
    reader = spark.readStream.schema(schema).option("latestFirst", "false").option("pathGlobFilter", glob)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(files)


def landing_stream(spark: SparkSession, folder: str, glob: str | None = None) -> DataFrame:
    """Raw files dropped into ``folder`` as a stream of file-table rows."""
    reader = spark.readStream.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(folder).select(
        F.regexp_replace("path", "^file:", "").alias("path"),
        F.col("modificationTime").alias("modified"), "length", "content")


def knet_component_stream(files: DataFrame) -> DataFrame:
    return decoders.ingest_knet(files).select(*KNET_COMPONENT_COLUMNS)


def run_to_parquet(stream: DataFrame, sink: str, checkpoint: str) -> None:
    """Drain everything available now into an exactly-once Parquet sink."""
    q = (stream.writeStream.format("parquet").option("checkpointLocation", checkpoint)
         .outputMode("append").trigger(availableNow=True).start(sink))
    q.awaitTermination()


def ingest_knet_arrivals(spark: SparkSession, folder: str, sink: str, checkpoint: str,
                         table: str = "knet_files") -> DataFrame:
    """Decode every K-NET file table that has landed in ``folder`` and not been seen yet.

    Rerunning with the same ``checkpoint`` picks up only new files; the
    Parquet sink's commit log keeps each row exactly once across restarts.
    """
    stream = knet_component_stream(file_stream(spark, folder, table))
    run_to_parquet(stream, sink, checkpoint)
    return spark.read.parquet(sink)


def stream_ingest_knet_files(spark: SparkSession, root: str) -> DataFrame:
    """Decode ``knet_files`` read as a stream; the sink ends up equal to the batch decode."""
    require_checkpoint_dir(spark)
    base = scratch_folder(spark, "knet-stream")
    return ingest_knet_arrivals(spark, root, f"{base}/components", f"{base}/checkpoint")


def arrival_keys(files: DataFrame, source: str) -> DataFrame:
    p = F.col("path")
    name = paths.base_name(p)
    if source == "nga":
        event = F.substring_index(name, "_", 1)
    elif source == "esm":
        event = F.when(F.lower(p).endswith(".zip"), F.regexp_replace(name, r"(?i)\.zip$", "")) \
            .otherwise(paths.parent_name(p))
    else:
        event = paths.parent_name(p)
    return files.select(F.lit(source).alias("source"), event.alias("event_id"),
                        F.to_date("modified").alias("day"), "length")


def arrival_counts(streams: dict[str, DataFrame]) -> DataFrame:
    keyed = None
    for source, s in streams.items():
        k = arrival_keys(s, source)
        keyed = k if keyed is None else keyed.unionByName(k)
    return keyed.groupBy("source", "event_id", "day").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_files"),
        F.coalesce(F.sum("length"), F.lit(0)).cast("bigint").alias("bytes"))


def stream_file_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Count arriving files per source, event and day over three file streams."""
    require_checkpoint_dir(spark)
    base = scratch_folder(spark, "arrivals")
    # every batch writes all counts anew, so there must not be one for every few files
    streams = {s: file_stream(spark, root, f"{s}_files", files_per_batch=None).select("path", "modified", "length")
               for s in ("esm", "knet", "nga")}
    counts = arrival_counts(streams)
    table = f"{base}/counts"

    def write_snapshot(batch: DataFrame, batch_id: int) -> None:
        # complete mode hands over the whole aggregate each time: overwrite is idempotent
        batch.write.mode("overwrite").parquet(table)

    q = (counts.writeStream.outputMode("complete").option("checkpointLocation", f"{base}/checkpoint")
         .foreachBatch(write_snapshot).trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(table)
