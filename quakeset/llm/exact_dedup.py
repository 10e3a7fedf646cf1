"""Exact de-duplication of documents by content hash."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakeset.session import materialize

#: Space and the control characters tab to carriage return, which do not count as content.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def content_hash(text: Column) -> Column:
    """The 128-bit MD5 digest of a text, as 16 bytes."""
    return F.unhex(F.md5(text))


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     digest: Callable[[Column], Column] = content_hash) -> DataFrame:
    """Find documents whose texts are equal once white space is deleted.

    Returns one row per input row: ``doc_id, keep_id, group_size, kept,
    text_sha256``.  Of equal texts the one with the most characters stays, then
    the smallest id.  A null text counts as empty, and all empty texts are
    equal.  Repeated rows share their decision and each counts in
    ``group_size``; an empty table gives an empty result; other columns are
    ignored.

    Rows are grouped by ``digest`` on a narrow table.  Texts with the same
    digest are then compared byte by byte: grouping by digest and text sends
    each distinct text of a task once, however many copies there are.  Where a
    digest turns out to stand for several texts, its rows are grouped by the
    text itself.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    bare = F.translate(text, WHITE_SPACE, "")
    source = docs.select(F.col(id_column).alias("doc_id"), F.length(text).alias("n_chars"), bare.alias("bare"))
    hashed = source.withColumn("digest", digest(F.col("bare")))
    rows = materialize(hashed.select("doc_id", "n_chars", "digest",
                                     F.unhex(F.sha2("bare", 256)).alias("sha")), "digests")

    texts = hashed.groupBy("digest", "bare").agg(F.count("*").alias("n"))
    collisions = materialize(texts.groupBy("digest").agg(F.count("*").alias("texts"))
                             .where("texts > 1").select("digest"), "collisions")
    if collisions.isEmpty():
        rows = rows.withColumn("bare", F.lit(None).cast("string"))
    else:
        apart = hashed.join(collisions, "digest", "left_semi").withColumn("sha", F.unhex(F.sha2("bare", 256)))
        rows = materialize(
            rows.join(collisions, "digest", "left_anti").withColumn("bare", F.lit(None).cast("string"))
            .unionByName(apart), "digests")

    # the first in this order is the row that stays
    order = F.struct((-F.col("n_chars")).alias("longest"), F.col("doc_id").alias("keep_id"))
    groups = materialize(rows.groupBy("digest", "bare").agg(F.min(order).alias("best"), F.count("*").alias("group_size"))
                         .select(F.col("digest").alias("d"), F.col("bare").alias("b"), "best.keep_id", "group_size"),
                         "groups")
    same = (rows.digest == groups.d) & rows.bare.eqNullSafe(groups.b)
    return rows.join(groups, same).select(
        "doc_id", "keep_id", F.col("group_size").cast("long"), rows.doc_id.eqNullSafe(groups.keep_id).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"))
