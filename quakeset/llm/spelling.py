"""Spelling variants: words that differ by one letter, found by signatures of their letters."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations
from operator import itemgetter

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quakeset.session import materialize

WORD = re.compile("[A-Za-zÀ-ÿ]+")
#: Different words that a task counts before it passes the counts on.
COUNTED = 500_000
#: Characters from which on the words of a text are read one by one.
LONG = 1 << 20
#: Groups that the letters are dealt into, and how many of them one edit can touch: it takes a letter, adds one, or both.
PARTS, TOUCHED = 4, 2


def word_counts(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``word, n``: how often each run of Latin letters occurs in all texts, with A-Z lowered.

    Null and empty texts have no words; repeated rows count each time.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                text = (text.as_py() or b"").lower().decode(errors="replace")  # bytes lower A-Z only
                counts.update(WORD.findall(text) if len(text) < LONG else map(itemgetter(0), WORD.finditer(text)))
                if len(counts) > COUNTED:
                    yield batch_of(counts)
                    counts.clear()
        yield batch_of(counts)

    def batch_of(counts: Counter[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"word": pa.array(counts.keys(), pa.string()), "n": pa.array(counts.values(), pa.int64())})

    return docs.select(F.col(text_column).cast("binary")).mapInArrow(count, "word string, n long").groupBy("word").agg(
        F.sum("n").alias("n"))


def signatures(word: str, length: int) -> Iterator[int]:
    """Hashes of which two words have one in common if one edit parts them and the longer has ``length`` letters.

    The edit lies in one half, and the other half is equal.  The letters of
    the edited half are a multiset, a binary vector that the edit changes in at
    most two places.  Its letters are dealt into ``PARTS`` groups, so that all but
    ``TOUCHED`` groups are equal: there is a hash for every choice of those.
    """
    half = length // 2
    tail = len(word) - (length - half)
    for side, same, edited in ((0, word[:half], word[half:]), (1, word[tail:], word[:tail])):
        letters = sorted(edited)
        for kept in combinations(range(PARTS), PARTS - TOUCHED):
            rest = "".join([c for c in letters if ord(c) % PARTS in kept])
            yield xxhash.xxh64_intdigest(f"{length} {side} {same} {kept} {rest}") - (1 << 63)


def near_words(words: DataFrame) -> DataFrame:
    """``word, other, n``: all ordered pairs of words that one edit parts, with the count of the other.

    ``words`` has the columns ``word, n`` and no word twice.  Words with a common
    signature meet in a join, whose condition compares their letters.
    """
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(key, word, n, shorter) for word, n in zip(*(column.to_pylist() for column in batch.columns))
                    for shorter in (False, True) for key in signatures(word, len(word) + shorter)]
            if rows:
                yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*rows))], ["key", "word", "n", "shorter"])

    signed = materialize(words.select("word", "n").mapInArrow(sign, "key long, word string, n long, shorter boolean"),
                         "signatures")
    a, b = signed.where("not shorter").alias("a"), signed.alias("b")
    near = (F.col("a.key") == F.col("b.key")) & (F.col("b.shorter") | (F.col("a.word") < F.col("b.word"))) \
        & (F.levenshtein("a.word", "b.word", 1) == 1)
    pairs = a.join(b, near).select(F.col("a.word").alias("w"), F.col("a.n").alias("m"), "b.word", "b.n").distinct()
    return pairs.select(F.explode(F.array(
        F.struct(F.col("w").alias("word"), F.col("word").alias("other"), F.col("n").alias("n")),
        F.struct(F.col("word").alias("word"), F.col("w").alias("other"), F.col("m").alias("n")))).alias("p")).select("p.*")


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word, root`` for the rows ``word, form``: where each word leads, from form to form.

    Every step doubles the distance, and a form is several times as frequent as
    its word, so a handful of steps is enough at any size.
    """
    ways = materialize(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        onward = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if ways.join(onward, "root", "left_semi").isEmpty():
            return ways
        ways = materialize(ways.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "forms")


def spelling_variants(counts: DataFrame, min_letters: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """Lead rare spellings to the frequent word that one inserted, deleted or replaced letter makes of them.

    ``counts`` has the columns ``word, n`` and no word twice; words with fewer than
    ``min_letters`` or ``min_count`` occurrences are left out, null too.  Returns one
    row per other word: ``word``; ``form``, the most frequent word one edit away, the
    first by code point of several, if it occurs at least ``ratio`` times as
    often, else null; ``root``, the last word on the way from form to form, itself
    if there is none; its count ``n``; ``n_near``, how many words are one edit away;
    and ``form_n``.  An empty table gives an empty result.
    """
    words = materialize(counts.where((F.length("word") >= min_letters) & (F.col("n") >= min_count)).select("word", "n"), "words")
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("n"), "other")).alias("best"))
    frequent = -F.col("best.col1") >= ratio * F.col("n")
    judged = materialize(
        words.join(best, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                                F.when(frequent, F.col("best.other")).alias("form"),
                                                F.when(frequent, -F.col("best.col1")).alias("form_n")), "words")
    roots = follow_forms(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
