"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)``, works on all documents that the
stage before it kept, and returns a DataFrame; all but the last return the
columns of the documents.  ``run`` stores the result of each stage under the
shared checkpoint folder, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakeset.llm import exact_dedup, jobs, mixing, packing, simhash, toxicity
from quakeset.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score is below 0.5."""
    model = toxicity.fit_toxicity(docs, jobs.table(spark, folder, "labels"))
    return docs.where(toxicity.toxicity_score(model, F.col("text")) < 0.5)


def _only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The documents whose id is in the first column of ``kept``, each once even where its row is repeated.

    The key is a struct, so that null ids match too; the join already brings
    equal keys together, and the second step reuses that.
    """
    rows = docs.select(F.struct("doc_id").alias("key"), F.struct("*").alias("doc"))
    kept = kept.toDF("doc_id").select(F.struct("doc_id").alias("key")).distinct()
    text = F.translate(F.coalesce("doc.text", F.lit("")), exact_dedup.WHITE_SPACE, "")
    return (rows.join(kept, "key", "left_semi").withColumn("content", exact_dedup.content_hash(text))
            .dropDuplicates(["key", "content"]).select("doc.*"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that is equal but for white space."""
    return _only(docs, exact_dedup.exact_duplicates(docs).where("kept").select("doc_id"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    found = simhash.near_duplicates(docs, shingle=3, max_bits=3)
    return _only(docs, found.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select("doc_id"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document as often as its source's target share asks for."""
    return mixing.emit_copies(mixing.mix_sources(docs, mixing.word_count(F.col("text"))))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of 2048 tokens."""
    pieces = packing.tokenize(docs, jobs.tokenizer_file(), added=jobs.added_tokens())
    return packing.pack(pieces, packing.most_pieces(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = jobs.table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
