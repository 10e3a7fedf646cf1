"""Delimited provider catalogs read as text, every column a STRING.

Some catalogs carry lines before their header (and a row to drop after it).
The first ``skip_before + 1 + skip_after`` lines (a bounded handful) are fetched
to learn the column names and left out by their position.  The rest is parsed
line by line, by many tasks, unless a quoted cell goes on over several lines:
then Spark's reader of such files takes over.  Column names are kept exactly as
written, trailing spaces included, and can be renamed by position.
"""

from __future__ import annotations

import csv
import io

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def scan_catalog(spark: SparkSession, path: str, sep: str = ",", skip_before: int = 0,
                 skip_after: int = 0, names: list[str] | None = None) -> DataFrame:
    """Read a delimited catalog from one file; ``names`` replaces the header names by position."""
    lines = spark.read.text(path)
    head = [r.value for r in lines.limit(skip_before + 1 + skip_after).collect()]
    if len(head) <= skip_before:
        raise ValueError(f"{path}: no header line")
    header = next(csv.reader(io.StringIO(head[skip_before]), delimiter=sep))
    cols = names or header
    schema = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(len(cols))])
    options = {"sep": sep, "escape": '"', "quote": '"', "multiLine": "true"}
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    if lines.where(quotes % 2 == 1).isEmpty():
        # the first block of a file opens a partition, and ids count up from its first line
        placed = lines.select("value", F.col("_metadata.file_block_start").alias("block"),
                              (F.monotonically_increasing_id() % (1 << 33)).alias("place"))
        body = placed.where(~((F.col("block") == 0) & (F.col("place") < len(head))) & (F.length(F.trim("value")) > 0))
        parsed = body.select(F.from_csv("value", schema.simpleString(), options).alias("r")).select("r.*")
    else:
        # one task reads the file, in order and without blank lines
        rows = spark.read.schema(schema).options(**options, mode="PERMISSIVE").csv(path)
        skipped = sum(bool(line.strip()) for line in head)
        parsed = rows.select("*", F.monotonically_increasing_id().alias("place")).where(F.col("place") >= skipped)
    return parsed.select(*[F.col(f"c{i}").alias(name) for i, name in enumerate(cols)])
