"""File tables: listing an archive tree and expanding zip archives.

A *file table* has the columns ``path`` (absolute, unique), ``modified``,
``length`` and ``content``.  It is what Spark's ``binaryFile`` source returns
for a recursive scan, so an archive on shared storage and a pre-built Parquet
copy of one are interchangeable inputs to every ingestion job.
"""

from __future__ import annotations

import io
import sys
import zipfile

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FILE_COLUMNS = ("path", "modified", "length", "content")


def archive_schema(modified_type: T.DataType) -> T.StructType:
    """Output of scan_archives: loose files pass through, zip members are added."""
    return T.StructType([
        T.StructField("path", T.StringType()),
        T.StructField("archive", T.StringType()),
        T.StructField("modified", modified_type),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
        T.StructField("error", T.StringType()),
    ])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def scan_files(spark: SparkSession, root: str, glob: str | None = None, archives: DataFrame | None = None) -> DataFrame:
    """List and read every file under ``root`` recursively as a file table.

    ``archives`` adds a file table of what was unpacked before.  Finding no file
    at all is an error: a run over an empty or wrong folder must not publish an
    empty dataset.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.load(root).select(
        F.col("path"), F.col("modificationTime").alias("modified"),
        F.col("length"), F.col("content"))
    df = df.withColumn("path", F.regexp_replace("path", r"^file:", ""))
    if archives is not None:
        df = df.unionByName(archives)
    if df.select("path").isEmpty():
        raise FileNotFoundError(f"no file found under {root}")
    return df


def raw_member_name(info: zipfile.ZipInfo) -> str:
    """The member name as stored: UTF-8 when the archive flags it, else its bytes as UTF-8."""
    if info.flag_bits & 0x800:
        return info.filename
    raw = info.filename.encode("cp437")
    try:
        return raw.decode("utf-8")
    except UnicodeDecodeError:
        return info.filename


#: Unpacked bytes after which the members read so far are sent on.
MEMBER_BATCH_BYTES = 32 << 20


def _archive_members(path: str, data: bytes):
    """Lists of member rows of one archive; checks every member before the first list."""
    try:
        with zipfile.ZipFile(io.BytesIO(data)) as zf:
            if zf.testzip() is not None:
                raise zipfile.BadZipFile(path)
            rows, size = [], 0
            for info in zf.infolist():
                if info.is_dir():
                    continue
                rows.append((f"{path}/{raw_member_name(info)}", path, info.file_size, zf.read(info), None))
                size += info.file_size
                if size >= MEMBER_BATCH_BYTES:
                    yield rows
                    rows, size = [], 0
            yield rows
    except Exception:  # any damage makes the whole archive unreadable
        yield [(path, path, None, None, "bad_archive")]


def _expand_batches(batches):
    """Arrow batches of zip archives -> bounded batches of their members."""
    for batch in batches:
        modified = batch.column("modified")
        contents = batch.column("content")
        schema = pa.schema([("path", pa.string()), ("archive", pa.string()), ("modified", modified.type),
                            ("length", pa.int64()), ("content", pa.binary()), ("error", pa.string())])
        for i, path in enumerate(batch.column("path").to_pylist()):
            for rows in _archive_members(path, contents[i].as_py() or b""):
                names, archives, lengths, datas, errors = zip(*rows) if rows else ((),) * 5
                yield pa.RecordBatch.from_arrays([
                    pa.array(names, pa.string()), pa.array(archives, pa.string()),
                    pa.array([modified[i].value] * len(rows), modified.type), pa.array(lengths, pa.int64()),
                    pa.array(datas, pa.binary()), pa.array(errors, pa.string())], schema=schema)


def only_files(files: DataFrame, wanted: DataFrame | None) -> DataFrame:
    """The files whose ``path`` is in ``wanted``; all of them where that is None."""
    return files if wanted is None else files.join(wanted.select("path"), "path", "left_semi")


def is_archive(path_col: str = "path"):
    return F.lower(F.col(path_col)).endswith(".zip")


def scan_archives(files: DataFrame) -> DataFrame:
    """Expand every ``.zip`` row into one row per member.

    Loose files keep their row (``archive`` NULL).  A member's path is
    ``<archive path>/<member name>``, its length the uncompressed size.  An
    archive that cannot be read gives exactly one row with ``error`` =
    'bad_archive' and no content; archives inside archives stay closed.
    Only the archives go through Python (``mapInArrow``), a few members at a time.
    Rows keep the partitions that the file table has; repartition a table that
    holds many files in few row groups before passing it in.
    """
    base = files.select(*FILE_COLUMNS)
    loose = base.filter(~is_archive()).select(
        "path", F.lit(None).cast("string").alias("archive"), "modified", "length", "content",
        F.lit(None).cast("string").alias("error"))
    zips = base.filter(is_archive()).select("path", "modified", "content")
    # Ship this module's code with the task so executors need no installed copy.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    members = zips.mapInArrow(_expand_batches, archive_schema(files.schema["modified"].dataType))
    return loose.unionByName(members)
