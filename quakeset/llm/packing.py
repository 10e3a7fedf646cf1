"""Tokenizing documents and packing them into sequences of a fixed length."""

from __future__ import annotations

import re
from base64 import b64decode
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import lru_cache
from struct import pack as pack_ids

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tiktoken import Encoding

#: Pieces packed together by one task, at most: enough that the few sequences left partly empty do not count.
PIECES_PER_SHARD = 4096
#: Words whose token ids a worker remembers, and the longest of them.
CACHED_WORDS, CACHED_LENGTH = 400_000, 48


#: How the byte-level vocabulary splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class WordCache(dict):
    """Token ids of words as little-endian unsigned 32-bit integers.

    ``path`` names a file of byte-level ranks: one token per line in Base64,
    and its id.  ``added`` are tokens that stand for themselves wherever a text
    holds them, with their ids; they hold no white space.
    """

    def __init__(self, path: str, added: Sequence[tuple[str, int]] = ()) -> None:
        with open(path, "rb") as lines:
            ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=dict(added))
        self.added = [token for token, _ in added]

    def encode(self, text: str) -> bytes:
        if any(token in text for token in self.added):
            ids = self.encoding.encode(text, allowed_special="all")
        else:
            ids = self.encoding.encode_ordinary(text)
        return pack_ids(f"<{len(ids)}I", *ids)

    def __missing__(self, word: str) -> bytes:
        ids = self.encode(word)
        if len(word) <= CACHED_LENGTH:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = ids
        return ids


@lru_cache(maxsize=1)
def word_cache(path: str, added: tuple[tuple[str, int], ...] = ()) -> WordCache:
    return WordCache(path, added)


#: White space before a space: there, the tokenizer may join what splitting at spaces would part.
JOINED_SPACE = re.compile(r"\s ")


def encode_text(text: str, words: WordCache) -> bytes:
    """Token ids of a text, each 4 bytes.

    The vocabulary never joins a word to the space behind it, so a text is the
    chain of its words, each with the space before it, and most words have
    been seen before.  Texts with runs of white space are encoded as a whole.
    """
    if JOINED_SPACE.search(text) or text.startswith(" ") or text.endswith(" "):
        return words.encode(text)
    first, *rest = text.split(" ")
    return words[first] + b"".join([words[" " + word] for word in rest])


def tokenize(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0,
             id_column: str = "doc_id", text_column: str = "text", added: Mapping[str, int] | None = None) -> DataFrame:
    """Cut the token ids of every document into pieces of at most ``capacity``.

    Each document is its ids, then ``end_id``; a null text has only that.
    Longer documents are cut from the end, so that all pieces but the first
    are full.  Returns ``doc_id, piece, start, length, ids``: ``start`` counts
    the ids before the piece, ``ids`` holds them as little-endian unsigned
    32-bit integers.  ``tokenizer`` is the path of a file of byte-level
    ranks, which every executor can read; ``added`` gives the ids of tokens
    such as end marks that stand for themselves in a text.  Very long texts are
    cut like others; repeated rows give repeated pieces; an empty table gives an
    empty result; other columns are ignored.
    """
    marks = tuple(sorted((added or {}).items()))
    id_type = docs.schema[id_column].dataType
    schema = T.StructType([T.StructField("doc_id", id_type), T.StructField("piece", T.IntegerType()),
                           T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
                           T.StructField("ids", T.BinaryType())])
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = word_cache(tokenizer, marks)
        for batch in batches:
            for low in range(0, len(batch), 256):
                part = batch.iloc[low:low + 256]
                rows = []
                for doc, text in zip(part["doc_id"], part["text"]):
                    ids = encode_text(text, words) + end
                    total = len(ids) // 4
                    first = total % capacity or capacity
                    edges = [0, *range(first, total + 1, capacity)]
                    rows += [(doc, k, a, b - a, ids[4 * a:4 * b]) for k, (a, b) in enumerate(zip(edges, edges[1:]))]
                yield pd.DataFrame(rows, columns=schema.names)

    return docs.select(F.col(id_column).alias("doc_id"),
                       F.coalesce(text_column, F.lit("")).alias("text")).mapInPandas(cut, schema)


class OpenBins:
    """A segment tree over remaining capacities that finds the tightest open bin."""

    def __init__(self, capacity: int) -> None:
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.bins: dict[int, list[int]] = defaultdict(list)

    def _change(self, room: int, by: int) -> None:
        at = self.leaves + room
        while at:
            self.count[at] += by
            at >>= 1

    def put(self, bin_id: int, room: int) -> None:
        """Remember an open bin with ``room`` left; a full one is closed."""
        if room:
            self.bins[room].append(bin_id)
            self._change(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove the bin with the least room of at least ``length``; returns bin and room."""
        at = self.leaves + length
        if not self.count[at]:
            while at > 1 and (at & 1 or not self.count[at + 1]):
                at >>= 1
            if at <= 1:
                return None
            at += 1
            while at < self.leaves:
                at = 2 * at if self.count[2 * at] else 2 * at + 1
        room = at - self.leaves
        self._change(room, -1)
        return self.bins[room].pop(), room


def best_fit_decreasing(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Bin and offset of each item; items come longest first, none is longer than ``capacity``."""
    open_bins, bins, offsets, used = OpenBins(capacity), [], [], 0
    for length in lengths:
        found = open_bins.take(length)
        if found is None:
            found, used = (used, capacity), used + 1
        bin_id, room = found
        bins.append(bin_id)
        offsets.append(capacity - room)
        open_bins.put(bin_id, room - length)
    return bins, offsets


def most_pieces(docs: DataFrame, capacity: int = 2048, text_column: str = "text") -> int:
    """A number that the pieces of all documents never exceed, as no token is shorter than a byte."""
    pieces = F.floor(F.coalesce(F.octet_length(text_column), F.lit(0)) / capacity) + 1
    return docs.agg(F.sum(pieces)).first()[0] or 0


def pack(pieces: DataFrame, most: int, capacity: int = 2048) -> DataFrame:
    """Place pieces into as few sequences of ``capacity`` tokens as best-fit decreasing needs.

    ``pieces`` has a column ``length`` from 1 to ``capacity``; all its columns
    stay, and ``sequence_id`` and ``offset`` follow, in place of any such
    columns before.  Offsets in a sequence are gapless from 0.  ``most`` is a
    number that the pieces do not exceed, which sets how many shards of at most
    about ``PIECES_PER_SHARD`` pieces are packed apart.  Rows go to the shards in
    turn, so neither repeated rows nor one large source can fill one.  An empty
    table gives an empty result.
    """
    shards = max(1, -(-most // PIECES_PER_SHARD))
    pieces = pieces.drop("sequence_id", "offset")
    turn = "turn"
    while turn in map(str.lower, pieces.columns):
        turn += "_"
    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])

    def place(shard: pd.DataFrame) -> pd.DataFrame:
        number = int(shard[turn].iloc[0])
        shard = shard.drop(columns=turn).sort_values("length", ascending=False, kind="stable")
        bins, offsets = best_fit_decreasing(shard["length"].tolist(), capacity)
        return shard.assign(sequence_id=[(number << 32) + b for b in bins], offset=offsets)

    numbered = pieces.withColumn(turn, F.monotonically_increasing_id() % shards)
    return numbered.groupBy(turn).applyInPandas(place, schema)
