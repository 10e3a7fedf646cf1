"""Zip archives of any size, each unpacked by many tasks.

A whole archive fits neither in a row nor, often, in a task.  Here it is read
like text whose lines end at the signature that every member starts with, so
Spark splits it into ranges.  Packed data may hold that signature too: the
archive's own directory says where members really start, and all pieces up to
the next start are joined again.
"""

from __future__ import annotations

import bz2
import io
import sys
import zipfile
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import materialize
from .files import raw_member_name, scan_files

#: Starts the header of every member.
SIGNATURE = "PK\x03\x04"
#: Bytes at the end of an archive among which its directory is looked for, besides the last piece.
TAIL = 8 << 20
PLACE = ["archive", "block", "place"]
#: Names that don't end in .zip, in either case.
LOOSE = "{?,??,???,*[!pP],*[!iI][pP],*[!zZ][iI][pP],*[!.][zZ][iI][pP]}"
#: How members may be packed: not at all, or by one of two methods.
METHODS = {zipfile.ZIP_STORED: bytes, zipfile.ZIP_DEFLATED: lambda data: zlib.decompress(data, -15), zipfile.ZIP_BZIP2: bz2.decompress}


def _so_far(rows: DataFrame, name: str, value: Column, total: Callable[[Column], Column], current: bool) -> DataFrame:
    """Add the running total of a value over the pieces of each archive, from block to block."""
    inside = Window.partitionBy("archive", "block").orderBy("place").rowsBetween(Window.unboundedPreceding, 0 if current else -1)
    earlier = Window.partitionBy("archive").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("value", value)
    blocks = rows.groupBy("archive", "block").agg(total("value").alias("all")).select(
        "archive", "block", total("all").over(earlier).alias("earlier"))
    both = F.coalesce(F.col("inside") + F.col("earlier"), "inside", "earlier") if total is F.sum else F.greatest("inside", "earlier")
    return rows.withColumn("inside", total("value").over(inside)).join(blocks, ["archive", "block"]) \
        .withColumn(name, both).drop("value", "inside", "earlier")


def _directories(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The end of each archive -> one row per member with its start, or one without a start if it can't be read."""
    for batch in batches:
        rows = []
        for archive, begin, tail in zip(*(batch.column(c).to_pylist() for c in ("archive", "begin", "tail"))):
            try:
                with zipfile.ZipFile(io.BytesIO(tail)) as found:  # counts from the start of the tail
                    rows += [(archive, begin + info.header_offset, raw_member_name(info), info.compress_type, info.compress_size,
                              info.file_size, info.CRC) for info in found.infolist()]
            except Exception:  # whatever the damage
                rows.append((archive, None, None, None, None, None, None))
        columns = list(zip(*rows)) or [()] * 7
        types = [pa.string(), pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                         ["archive", "start", "name", "method", "packed", "length", "crc"])


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Members as they lie in their archives -> their content, null where it can't be read or fails its checksum."""
    for batch in batches:
        for row in range(batch.num_rows):
            archive, name, method, packed, length, crc, data = (batch.column(c)[row].as_py() for c in (
                "archive", "name", "method", "packed", "length", "crc", "data"))
            try:
                # behind its fixed part, the name and extra fields of the header
                skip = 30 + int.from_bytes(data[26:28], "little") + int.from_bytes(data[28:30], "little")
                content = METHODS[method](data[skip:skip + packed])
                if len(content) != length or zlib.crc32(content) != crc:
                    content = None
            except Exception:
                content = None
            yield pa.RecordBatch.from_arrays([pa.array([archive]), pa.array([name]), pa.array([length], pa.int64()),
                                              pa.array([content], pa.binary())], ["archive", "name", "length", "content"])


def unpack_archives(spark: SparkSession, root: str) -> DataFrame:
    """All members of all ``.zip`` files under a folder as a file table: ``path, modified, length, content``.

    A member's path is ``<archive>/<member name>``.  An archive that can't be read whole gives
    one row with its own path and null content instead.  Folders inside archives are left out, and
    archives inside archives stay closed.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    pieces = materialize(
        spark.read.option("lineSep", SIGNATURE).option("recursiveFileLookup", "true").option("pathGlobFilter", "*.[zZ][iI][pP]").text(root)
        .select(F.regexp_replace("_metadata.file_path", "^file:/*", "/").alias("archive"), F.col("_metadata.file_block_start").alias("block"),
                F.monotonically_increasing_id().alias("place"), F.col("_metadata.file_modification_time").alias("modified"),
                F.col("value").cast("binary").alias("piece")), "zip-pieces")
    sizes = pieces.select(*PLACE, F.octet_length("piece").cast("long").alias("size"))
    placed = materialize(_so_far(sizes, "before", F.col("size") + len(SIGNATURE), F.sum, current=False)
                         .withColumn("begin", F.coalesce("before", F.lit(0))).drop("before"), "zip-places")
    ends = placed.groupBy("archive").agg(F.max(F.col("begin")).alias("last"), F.max(F.col("begin") + F.col("size")).alias("end"))

    near_end = placed.join(ends, "archive").where((F.col("begin") == F.col("last")) | (F.col("begin") >= F.col("end") - TAIL))
    parts = F.transform(F.array_sort(F.collect_list(F.struct("begin", "text"))), lambda p: p["text"])
    tails = pieces.join(near_end.select(*PLACE, "begin"), PLACE).withColumn("text", F.col("piece").cast("string")).groupBy("archive").agg(
        F.min("begin").alias("begin"), F.array_join(parts, SIGNATURE).cast("binary").alias("tail"))
    members = materialize(tails.mapInArrow(
        _directories, "archive string, start long, name string, method int, packed long, length long, crc long"), "zip-members")

    # a piece starts behind its signature
    starts = members.select("archive", (F.col("start") + len(SIGNATURE)).alias("begin"), F.lit(True).alias("real")).dropDuplicates()
    owned = _so_far(placed.join(starts, ["archive", "begin"], "left"), "owner", F.when(F.col("real"), F.col("begin")), F.max, current=True)
    data = pieces.join(owned.where("owner is not null").select(*PLACE, "begin", "owner"), PLACE) \
        .withColumn("text", F.col("piece").cast("string")).groupBy("archive", "owner").agg(
        F.concat(F.lit(SIGNATURE), F.array_join(parts, SIGNATURE)).cast("binary").alias("data"))
    listed = members.withColumn("owner", F.col("start") + len(SIGNATURE)).where(~F.col("name").endswith("/"))
    content = materialize(listed.join(data, ["archive", "owner"], "left").mapInArrow(
        _unpacked, "archive string, name string, length long, content binary"), "zip-contents")

    broken = members.where("start is null").select("archive").unionByName(content.where("content is null").select("archive")).distinct()
    times = pieces.groupBy("archive").agg(F.max("modified").alias("modified"))
    whole = content.join(broken, "archive", "left_anti").select("archive", F.concat_ws("/", "archive", "name").alias("path"), "length", "content")
    lost = broken.select("archive", F.col("archive").alias("path"), F.lit(None).cast("long").alias("length"), F.lit(None).cast("binary").alias("content"))
    return whole.unionByName(lost).join(times, "archive").select("path", "modified", "length", "content")


def scan_unpacked(spark: SparkSession, root: str) -> DataFrame:
    """All files under a folder, with the members of archives of any size in place of these."""
    return scan_files(spark, root, glob=LOOSE, archives=unpack_archives(spark, root))
