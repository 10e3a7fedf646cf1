"""Toxicity by compression distance to toxic and ordinary text."""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import groupby

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakeset.llm.logistic import Logistic
from quakeset.llm.samples import labelled_sample

#: Lengths of the word beginnings that stand for a word, and of the pieces that stand for what follows.
STEMS, INNER = (4, 5, 6, 7), 5
#: Scripts that set no blanks between words, or have words of very few signs, and the lengths of the pieces they are read in.
DENSE = re.compile("[\u0e00-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uac00-\ud7af\uf900-\ufaff\uff66-\uff9f"
                   "\U00020000-\U0003ffff]")
DENSE_PIECES = (2, 4)
#: Characters that are read as one word at most; what is longer is cut, and no piece is lost at a cut.
LONGEST = 16
#: Signs that enclose or end a word and are no part of it.
AROUND = ".,;:!?…\"'()[]{}«»“”‘’„"
#: Words per window, and bytes of the text that both dictionaries share.
WINDOW, SHARED = 128, 8192
#: Times as often as ordinary texts that toxic ones have what goes into their dictionary.
LEANING = 3
#: Codes of words that a worker remembers.
CACHED_WORDS = 200_000


def words_of(text: str) -> list[str]:
    """What stands between blanks, in lower case; long words and unbroken text as overlapping cuts."""
    words = text.lower().split()
    if len(max(words, key=len, default="")) <= LONGEST:
        return words
    step = LONGEST - INNER + 1
    return [word[k:k + LONGEST] for word in words for k in range(0, max(1, len(word) - INNER + 1), step)]


@lru_cache(65536)
def _kind(char: str) -> str:
    """Characters of one kind belong together; signs have the empty kind."""
    return "dense" if DENSE.match(char) else "word" if unicodedata.category(char)[0] in "LMN" else ""


def pieces(word: str) -> Iterator[str]:
    """Overlapping pieces that hold every letter and digit of a word, and its beginnings if signs stand within it."""
    runs = [(kind, "".join(run)) for kind, run in groupby(word.strip(AROUND), _kind)]
    for kind, run in runs:
        if kind == "dense":
            yield from [run[k:k + n] for n in DENSE_PIECES for k in range(len(run) - n + 1)] or [run]
        elif kind:
            yield from [run[:n] for n in STEMS if len(run) >= n] or [run]
            yield from (run[k:k + INNER] for k in range(1, len(run) - INNER + 1))
    if len(runs) > 1:  # as in words with letters struck out
        whole = "".join(run for _, run in runs)
        yield from [whole[:n] for n in STEMS if len(whole) >= n] or [whole]


def signs(words: Sequence[str]) -> bytes:
    """Codes of all signs in some words, each once."""
    return b"".join(xxhash.xxh64_digest(c) for c in sorted(set("".join(words))) if not _kind(c))


class WordCodes(dict):
    """Each word as the 8-byte hashes of its pieces.

    In this form two related words have whole codes in common and unrelated
    ones nothing, so the compressed length of a window tells how many of its
    words a dictionary knows, and not how its letters happen to repeat.
    """

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = codes = b"".join(map(xxhash.xxh64_digest, pieces(word)))
        return codes


def stems(text: str, codes: WordCodes) -> set[bytes]:
    """All codes that occur in a text."""
    words = set(words_of(text))
    known = [signs(words), *(codes[word] for word in words)]
    return {c[k:k + 8] for c in known for k in range(0, len(c), 8)}


def without_copies(texts: Sequence[str], codes: WordCodes) -> list[int]:
    """Positions of texts that share no pair of their least codes with an earlier one.

    Copies of a document would otherwise make its words look typical.
    """
    seen: set[tuple[bytes, bytes]] = set()
    chosen = []
    for place, text in enumerate(texts):
        least = sorted(stems(text, codes))[:6]
        pairs = set(zip(least[::2], least[1::2]))
        if not pairs & seen:
            chosen.append(place)
        seen |= pairs
    return chosen


class ToxicityModel:
    """Two zstandard dictionaries and the calibration of what they say."""

    def __init__(self, texts: Sequence[str], labels: Sequence[int]) -> None:
        """Learn from labelled texts: two thirds give the dictionaries, the rest the calibration."""
        codes = WordCodes()
        chosen = without_copies(texts, codes)
        fit = [k for n, k in enumerate(chosen) if n % 3]
        toxic, ordinary, size = Counter(), Counter(), Counter()
        for k in fit:
            (toxic if labels[k] else ordinary).update(stems(texts[k], codes))
            size[bool(labels[k])] += 1

        def leaning(code: bytes) -> float:
            """How many times as often toxic texts have a code, at the low end of what the counts allow."""
            a, b = toxic[code] + 0.5, ordinary[code] + 0.5
            return a / (size[True] + 1) / (b / (size[False] + 1)) * np.exp(-1.6 * np.sqrt(1 / a + 1 / b))

        # what lies last in a dictionary is cheapest to refer to
        own = sorted((c for c, n in toxic.items() if n >= 3 and leaning(c) > LEANING), key=lambda c: (toxic[c], c))
        common = sorted((c for c in ordinary if leaning(c) <= LEANING), key=lambda c: (-ordinary[c], c))[:SHARED // 8]
        self.shared = b"".join(reversed(common))
        self.toxic = b"".join(own)
        self.calibration = None
        if len({bool(label) for label in labels}) == 2:
            judged = [k for n, k in enumerate(chosen) if not n % 3]
            if len({bool(labels[k]) for k in judged}) < 2:
                judged = range(len(texts))
            self.calibration = Logistic(self.features([texts[k] for k in judged]), np.array([labels[k] for k in judged]))

    def features(self, texts: Sequence[str], codes: WordCodes | None = None) -> np.ndarray:
        """How much shorter the toxic dictionary makes the windows of each text."""
        codes = WordCodes() if codes is None else codes
        plain, toxic = (zstandard.ZstdCompressor(
            level=3, write_content_size=False, write_checksum=False, write_dict_id=False,
            dict_data=zstandard.ZstdCompressionDict(d, dict_type=zstandard.DICT_TYPE_RAWCONTENT)).compress
            for d in (self.shared or bytes(8), (self.shared + self.toxic) or bytes(8)))
        rows = []
        for text in texts:
            words = words_of(text)
            gains = []
            for k in range(0, len(words), WINDOW):
                part = words[k:k + WINDOW]
                window = b"".join([codes[word] for word in part]) + signs(part)
                gains.append(len(plain(window)) - len(toxic(window)))
            total = max(0, sum(gains))
            rows.append((np.log1p(total), np.log1p(100 * total / (len(words) + 10)), np.log1p(len(words)),
                         np.log1p(max([0, *gains]))))
        return np.array(rows, float).reshape(-1, 4)

    def score(self, texts: Sequence[str], codes: WordCodes | None = None) -> np.ndarray:
        """Probability that each text is toxic; 0 where there was nothing to learn from."""
        if self.calibration is None or not len(texts):
            return np.zeros(len(texts))
        return self.calibration.score(self.features(texts, codes))


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 4000) -> ToxicityModel:
    """Fit the model on at most ``per_class`` labelled documents of each class, never on held-out ones."""
    sample = labelled_sample(docs, labels, "toxic", per_class)
    return ToxicityModel(sample["text"].tolist(), sample["label"].tolist())


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """The probability, from 0 to 1, that a whole text is toxic; a null text counts as empty."""
    codes = None

    def score(texts: pd.Series) -> pd.Series:
        nonlocal codes
        codes = WordCodes() if codes is None else codes
        return pd.Series(model.score(texts.tolist(), codes), dtype="float64")

    return F.pandas_udf(score, "double")(F.coalesce(text, F.lit("")))
