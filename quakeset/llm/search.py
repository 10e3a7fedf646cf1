"""Ranked lexical search turned round: documents stream through an index of the queries."""

from __future__ import annotations

import math
from bisect import insort
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Bytes of query text whose index is sent to the tasks at a time.
BLOCK_BYTES = 8 << 20
#: Bytes of a document whose terms are split off at a time.
CHUNK = 1 << 20
#: Lowers A-Z, keeps digits and all bytes beyond ASCII, and makes the rest blanks.
LETTERS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()
#: Keys under which the corpus totals travel beside the document frequencies of terms.
DOCUMENTS, TERMS = -1, -2


def count_terms(text: bytes | None) -> Counter[bytes]:
    """How often each term occurs in a UTF-8 text; a term is a longest run of letters, digits and non-ASCII characters."""
    clean, counts, start = (text or b"").translate(LETTERS), Counter(), 0
    while start < len(clean):
        end = clean.find(b" ", start + CHUNK)
        end = len(clean) if end < 0 else end
        counts.update(clean[start:end].split())
        start = end
    return counts


class QueryIndex:
    """For each term, the queries that hold it and how often."""

    def __init__(self, queries: Sequence[bytes | None]) -> None:
        lists = defaultdict(list)
        for place, text in enumerate(queries):
            for term, repeats in count_terms(text).items():
                lists[term].append((place, repeats))
        self.size = len(queries)
        self.number = {term: k for k, term in enumerate(lists)}
        self.length = np.array([len(pairs) for pairs in lists.values()], np.int64)
        self.start = np.cumsum(self.length) - self.length
        pairs = np.array([pair for pairs in lists.values() for pair in pairs], np.int64).reshape(-1, 2)
        self.query, self.weight = pairs[:, 0], pairs[:, 1]

    def weigh(self, documents: int, terms: int, frequency: dict[int, int]) -> None:
        """Give every term its weight in a corpus, by the number of documents that hold it."""
        self.documents, self.terms = documents, terms
        rare = [math.floor(1000 * math.log((2 * documents + 2) / (2 * frequency.get(k, 0) + 1)))
                for k in range(len(self.length))]
        self.weight = self.weight * np.repeat(np.array(rare, np.int64), self.length)

    def score(self, counts: Counter[bytes]) -> np.ndarray | None:
        """Score of a document for every query, or None where they share no term."""
        found = [(self.number[term], n) for term, n in counts.items() if term in self.number]
        if not found:
            return None
        term, n = np.array(found, np.int64).T
        damping = 25 + 75 * counts.total() * self.documents // self.terms
        length = self.length[term]
        at = np.repeat(self.start[term] - np.cumsum(length) + length, length) + np.arange(length.sum())
        scores = np.zeros(self.size, np.int64)
        np.add.at(scores, self.query[at], self.weight[at] * np.repeat(1_000_000_000 * n // (1000 * n + 8 * damping), length))
        return scores


class BestDocuments:
    """The highest-scoring documents of every query seen so far, at most ``top`` of each."""

    def __init__(self, queries: int, top: int) -> None:
        self.top = top
        self.lists: list[list[tuple]] = [[] for _ in range(queries)]
        self.least = np.ones(queries, np.int64)  # scores below this can't enter

    def add(self, doc_id: object, scores: np.ndarray) -> None:
        """Enter a document where its score, or else its smaller id, puts it among the best."""
        for query in np.flatnonzero(scores >= self.least):
            best = self.lists[query]
            insort(best, (-int(scores[query]), doc_id is None, doc_id))
            if len(best) > self.top:
                best.pop()
            if len(best) == self.top:
                self.least[query] = -best[-1][0]


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 10, id_column: str = "doc_id",
                   text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text",
                   block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``top`` best documents for the text of each item: ``item_id, rank, doc_id, score``.

    A term is rated by how few documents hold it, by its occurrences in the
    document and by the document's length; terms that an item repeats count
    each time.  Only scores above 0 are listed, equal ones by ascending id,
    null ids last.  Null and empty texts have no terms.  Repeated documents and
    repeated items are ranked each for itself; an empty table on either side
    gives an empty result; other columns are ignored.

    The items are taken in blocks of about ``block_bytes`` of text, so that
    an index never outgrows a task.  Each document meets the index of a block
    twice: once to count how many documents hold its terms, once to be scored.
    A task keeps ``top`` documents an item, and these are merged at the end.
    """
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("binary").alias("text"))
    queries = items.select(F.col(item_column).alias("item_id"), F.col(item_text_column).cast("binary").alias("text"))
    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // block_bytes
    found = [_rank_block(texts, queries.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k), top)
             for k in range(blocks)]
    return reduce(DataFrame.unionByName, found)


def _rank_block(texts: DataFrame, queries: DataFrame, top: int) -> DataFrame:
    spark = texts.sparkSession
    rows = queries.toArrow()  # one block
    index = QueryIndex(rows.column("text").to_pylist())
    sent = spark.sparkContext.broadcast(index)

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held = sent.value.number, Counter()
        for batch in batches:
            for text in batch.column("text"):
                counts = count_terms(text.as_py())
                if counts:
                    held[DOCUMENTS] += 1
                    held[TERMS] += counts.total()
                    held.update(number[term] for term in number.keys() & counts.keys())
        yield pa.RecordBatch.from_pydict({"term": pa.array(held.keys(), pa.int64()), "n": pa.array(held.values(), pa.int64())})

    # at most one row for each term of the index
    held = dict(texts.select("text").mapInArrow(frequencies, "term long, n long").groupBy("term").agg(F.sum("n")).collect())
    documents, terms = held.pop(DOCUMENTS, 0), held.pop(TERMS, 0)
    index.weigh(documents, terms, held)
    weighed = spark.sparkContext.broadcast(index)

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, kind = weighed.value, None
        kept = BestDocuments(index.size, top)
        for batch in batches:
            kind = batch.schema.field("doc_id").type
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                scores = index.score(count_terms(text.as_py()))
                if scores is not None:
                    kept.add(doc_id, scores)
        if kind is not None:
            rows = [(place, doc_id, -score) for place, best in enumerate(kept.lists) for score, _, doc_id in best]
            place, doc_id, score = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(place, pa.int64()), pa.array(doc_id, kind),
                                              pa.array(score, pa.int64())], ["place", "doc_id", "score"])

    id_type = texts.schema["doc_id"].dataType.simpleString()
    order = Window.partitionBy("place").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    ranked = texts.mapInArrow(best, f"place long, doc_id {id_type}, score long").withColumn(
        "rank", F.row_number().over(order)).where(F.col("rank") <= top)
    names = spark.createDataFrame(rows.select(["item_id"]).append_column("place", pa.array(range(len(rows)), pa.int64())))
    return ranked.join(names, "place").select("item_id", "rank", "doc_id", "score")
