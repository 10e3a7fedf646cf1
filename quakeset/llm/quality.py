"""Document quality from a classifier and from the record of the site it stands on."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakeset.llm.logistic import Logistic
from quakeset.llm.samples import labelled_sample
from quakeset.session import materialize

#: Bytes looked at together, which bounds the memory that a very long text takes.
CHUNK = 1 << 20


def text_features(text: str) -> np.ndarray:
    """How a text is written: shares of characters, of word ends, and of repeated words and lines."""
    data = text.encode()
    letters = np.zeros(256)
    for k in range(0, len(data), CHUNK):
        letters += np.bincount(np.frombuffer(data[k:k + CHUNK], np.uint8), minlength=256)
    printable = letters[32:127] / max(1, len(data))
    words, lines = data.split(), [line for line in data.split(b"\n") if line.strip()]
    n = max(1, len(words))
    return np.concatenate([np.sqrt(printable), [
        letters[128:].sum() / max(1, len(data)), letters[65:91].sum() / (letters[65:91].sum() + letters[97:123].sum() + 1),
        min(len(data) / n, 50) / 10, len(set(words)) / n, len(set(lines)) / max(1, len(lines)), np.log1p(n) / 10,
        sum(not (word[-1:].isalnum() or word[-1] > 127) for word in words) / n]])


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = 4000) -> Logistic | None:
    """Fit the document classifier on at most ``per_class`` labelled documents of each class.

    Held-out documents are never used.  Without documents of both classes
    there is nothing to learn, and the result is None.
    """
    sample = labelled_sample(docs, labels, "quality", per_class)
    if sample["label"].nunique() < 2:
        return None
    return Logistic(np.array([text_features(t) for t in sample["text"]]), sample["label"].to_numpy())


def site_of(url: Column) -> tuple[Column, Column]:
    """Host of a URL, without a leading ``www.``, and the first part of its path."""
    host = F.regexp_replace(F.lower(F.parse_url(url, F.lit("HOST"))), r"^www\.", "")
    return host, F.regexp_extract(F.parse_url(url, F.lit("PATH")), r"^/([^/]*)", 1)


def _pooled(groups: DataFrame) -> tuple[float, float]:
    """Mean evidence over all groups, and how many documents their common mean is worth.

    The second is the variance within groups over the variance between them,
    estimated from the group sums ``n``, ``total`` and ``squares``.
    """
    mean = F.col("total") / F.col("n")
    row = groups.agg(F.sum("n"), F.sum("total"), F.sum("squares"), F.sum(F.col("n") * mean * mean),
                     F.count("*"), F.sum(F.col("n") * F.col("n"))).first()
    if not row[0]:
        return 0.5, 1.0
    n, total, squares, between, count, n2 = map(float, row)
    prior = total / n
    within = max(1e-6, (squares - between) / max(1.0, n - count))
    spread = max(1e-9, (between - n * prior * prior - (count - 1) * within) / max(1e-9, n - n2 / n))
    return prior, min(within / spread, 1e6)


def score_quality(docs: DataFrame, model: Logistic | None, host: Column, path: Column, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """Combine the classifier's evidence on each document with that on its host and path.

    Returns one row per input row: ``doc_id, host, path, text_score`` (the
    classifier alone), ``host_rate, path_rate`` (expected share of good
    documents there), ``score`` and ``kept`` (whether the score is at least
    0.5).

    A host's rate is the mean evidence on its other documents, shrunk toward
    the mean of all; a path's rate is shrunk toward its host's.  How strongly
    follows from the data: the less hosts differ and the fewer documents one
    has, the closer it stays to the mean.  The path's rate then takes the place
    of the overall rate in the odds of each document.  Null hosts and paths
    form groups of their own; null texts count as empty; repeated rows are
    documents of their own; an empty table gives an empty result.
    """
    def judge(texts: pd.Series) -> pd.Series:
        if model is None or not len(texts):
            return pd.Series(0.5, index=texts.index, dtype="float64")
        return pd.Series(model.score(np.array([text_features(t) for t in texts])), dtype="float64")

    judged = F.pandas_udf(judge, "double")(F.coalesce(text_column, F.lit("")))
    rows = materialize(docs.select(F.col(id_column).alias("doc_id"), host.alias("host"), path.alias("path"),
                                   judged.alias("text_score")), "evidence")
    evidence = [F.count("*").alias("n"), F.sum("text_score").alias("total"),
                F.sum(F.col("text_score") * F.col("text_score")).alias("squares")]
    paths = materialize(rows.groupBy("host", "path").agg(*evidence), "paths")
    hosts = materialize(paths.groupBy("host").agg(*(F.sum(c).alias(c) for c in ("n", "total", "squares"))), "hosts")
    prior, host_weight = _pooled(hosts)
    _, path_weight = _pooled(paths)

    sites = materialize(
        paths.alias("p").join(hosts.alias("h"), F.col("p.host").eqNullSafe(F.col("h.host")))
        .select(F.col("p.host").alias("site"), F.col("p.path").alias("section"), F.col("p.n").alias("path_n"),
                F.col("p.total").alias("path_total"), F.col("h.n").alias("host_n"), F.col("h.total").alias("host_total")),
        "sites")
    own = F.col("text_score")
    host_rate = (F.col("host_total") - own + host_weight * prior) / (F.col("host_n") - 1 + host_weight)
    path_rate = (F.col("path_total") - own + path_weight * F.col("host_rate")) / (F.col("path_n") - 1 + path_weight)

    def log_odds(p: Column) -> Column:
        p = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), p))
        return F.log(p / (1 - p))

    odds = log_odds(own) + log_odds(F.col("path_rate")) - log_odds(F.lit(prior))
    return (rows.join(sites, rows.host.eqNullSafe(sites.site) & rows.path.eqNullSafe(sites.section))
            .withColumn("host_rate", host_rate).withColumn("path_rate", path_rate)
            .withColumn("score", 1 / (1 + F.exp(-odds)))
            .select("doc_id", "host", "path", "text_score", "host_rate", "path_rate", "score",
                    (F.col("score") >= 0.5).alias("kept")))
