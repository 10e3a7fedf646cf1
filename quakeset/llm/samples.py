"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_column: Column) -> Column:
    """Whether a document is set aside for judging a classifier: one in five, by the CRC-32 of its id."""
    return F.coalesce(F.crc32(id_column.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int,
                    id_column: str = "doc_id", text_column: str = "text", window: int = 20_000) -> pd.DataFrame:
    """At most ``per_class`` labelled documents of each class, as a local table ``text, label``.

    Held-out documents and null labels are left out.  Of a text over ``window``
    characters, a part of that length is taken that starts where the hash of the
    id says, which bounds the table.  The choice of documents goes by the same
    hash, so it is the same on every run.
    """
    wanted = labels.select(F.col(id_column).alias("id"), F.col(label).cast("int").alias("label")).where(
        ~held_out(F.col("id"))).distinct()
    order = [F.xxhash64("id"), F.col("id")]
    chosen = wanted.where("label = 1").orderBy(*order).limit(per_class).unionByName(
        wanted.where("label = 0").orderBy(*order).limit(per_class))
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    start = F.pmod(F.xxhash64("id"), F.greatest(F.length("text") - window, F.lit(0)) + 1).cast("int") + 1
    found = texts.join(F.broadcast(chosen), "id").withColumn("text", F.substring("text", start, F.lit(window)))
    return found.toPandas().drop_duplicates("id").sort_values("id", ignore_index=True)[["text", "label"]]
