"""One job per operator over a folder of tables, each returning its full result."""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakeset.llm import (embeddings, exact_dedup, lines, mixing, packing, quality, search, secrets, sharding, simhash,
                          toxicity, warc)
from quakeset.llm.samples import held_out
from quakeset.session import scratch_folder

#: Shards that the corpus is spread over.
SHARDS = tuple(f"shard-{k:03d}" for k in range(64))


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(folder: str | None = None) -> str:
    """Path of the byte-level BPE vocabulary in ``folder``, or else in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def added_tokens(folder: str | None = None) -> dict[str, int]:
    """Tokens that the vocabulary takes whole wherever a text holds them, with their ids."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts of the fixed kinds, a digest of their spans, and all spans."""
    docs = table(spark, folder, "documents")
    found = secrets.scan_secrets(docs, secrets.learn_formats(docs))
    base = F.filter("spans", lambda s: s.kind != "format")

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"), count("format"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are equal but for white space, and which one of each group stays."""
    return exact_dedup.exact_duplicates(table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where the tokens of every document lie in training sequences of 2048 tokens."""
    docs = table(spark, folder, "documents")
    pieces = packing.tokenize(docs, tokenizer_file(), added=added_tokens()).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(pieces, packing.most_pieces(docs))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors with a cosine of 0.95 or more, and one representative of each."""
    return embeddings.near_duplicate_vectors(table(spark, folder, "embeddings"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four documents in five."""
    docs = table(spark, folder, "documents")
    model = toxicity.fit_toxicity(docs, table(spark, folder, "labels"))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                       toxicity.toxicity_score(model, F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in 3 bits or fewer."""
    found = simhash.near_duplicates(table(spark, folder, "documents"), shingle=3, max_bits=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document from its text and from the record of its source and language there."""
    docs = table(spark, folder, "documents")
    model = quality.fit_quality(docs, table(spark, folder, "labels"))
    return quality.score_quality(docs, model, host=F.col("source"), path=F.col("lang"))


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that at least 10 sources share."""
    return lines.remove_shared_lines(table(spark, folder, "documents"), min_sites=10)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix takes for its source to reach its share."""
    docs = table(spark, folder, "documents").withColumn("words", mixing.word_count(F.col("text"))).drop("text")
    mixed = mixing.mix_sources(docs, F.col("words"))
    return mixed.select("doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its slot and the shard that holds it, in place of any such columns before."""
    placed = sharding.place_on_shards(table(spark, folder, "documents").drop("slot", "shard"), SHARDS)
    return placed.select("doc.*", "slot", "shard")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC archives, read these back, and list what they say of every page."""
    pages = table(spark, folder, "pages")
    archives = scratch_folder(spark, "warc")
    warc.write_pages(pages, archives)
    ids = pages.schema["page_id"].dataType
    return warc.read_pages(spark, archives).withColumns({c: F.col(c).cast(ids) for c in ("page_id", "refers_to")})


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to see what the corpus gives away of it."""
    return search.rank_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
