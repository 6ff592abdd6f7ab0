"""Toxicity scores from a linear classifier on character n-grams.

Each hashed n-gram that a text contains is a feature whose value is the n-gram's naive Bayes
log-count ratio between toxic and other documents; logistic regression weighs the features.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root, ensure_workers_can_import
from .char_grams import gram_hashes
from .tokens import balanced

_BITS = 20


@dataclass
class ToxicityModel:
    """``position[bucket]`` is a feature's number or -1; ``weights`` has one entry per feature."""

    gram: int
    position: np.ndarray
    weights: np.ndarray
    intercept: float

    def features(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The distinct ``(text, feature)`` pairs of a batch."""
        return _distinct_pairs(texts, self.gram, self.position, len(self.weights))

    def score(self, texts: Sequence[str | None]) -> np.ndarray:
        z = np.full(len(texts), self.intercept)
        for a, b in _steps(texts):
            owner, feature = self.features(texts[a:b])
            z[a:b] += np.bincount(owner, self.weights[feature], minlength=b - a)
        return 1 / (1 + np.exp(-np.clip(z, -500, 500)))


def _steps(texts: Sequence[str | None]) -> Iterator[tuple[int, int]]:
    """Ranges of about half a million characters, so that working memory does not follow the batch."""
    return balanced([t or "" for t in texts], 1 << 19)


def _distinct_pairs(texts, gram: int, position: np.ndarray | None, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of text and hash bucket, or of text and feature where ``position`` maps buckets."""
    found = [np.empty(0, np.int64)]
    for owner, h in gram_hashes(texts, gram):
        feature = (h >> np.uint64(64 - _BITS)).astype(np.int64)
        if position is not None:
            feature = position[feature]
            owner, feature = owner[feature >= 0], feature[feature >= 0]
        found.append(np.unique(owner * size + feature))
    pairs = np.unique(np.concatenate(found))
    return pairs // max(1, size), pairs % max(1, size)


def _sample(docs: DataFrame, labels: DataFrame, docs_per_class: int) -> tuple[DataFrame, int, int]:
    """The training rows, ``text`` and ``toxic``, and how many different clean and toxic texts there are.

    Only ids, labels and text hashes are shuffled until the rows are chosen, about ``docs_per_class`` of
    each class, so few enough to broadcast their ids.
    """
    labels = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    hashed = docs.where("doc_id is not null and text is not null").select("doc_id", F.xxhash64("text").alias("hash"), "text")
    known = hashed.select("doc_id", "hash").join(labels, "doc_id").groupBy("hash", "toxic").agg(F.min("doc_id").alias("doc_id")).checkpoint()
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    clean, toxic = counts.get(0, 0), counts.get(1, 0)
    share = F.when(F.col("toxic") == 1, docs_per_class / max(1, toxic)).otherwise(docs_per_class / max(1, clean))
    chosen = known.where(F.pmod("hash", F.lit(1_000_000)) < share * 1_000_000)
    rows = hashed.join(F.broadcast(chosen), ["doc_id", "hash"]).dropDuplicates(["hash", "toxic"])
    return rows.select("text", "toxic").checkpoint(), clean, toxic


def train_toxicity(
    docs: DataFrame, labels: DataFrame, gram: int = 5, docs_per_class: int = 10_000, n_features: int = 4096, min_docs: int = 3
) -> ToxicityModel:
    """Learn from ``docs`` (``doc_id``, ``text``) that ``labels`` (``doc_id``, ``toxic``: 0 or 1) covers.

    Rows with a null in one of these columns are left out, and equal texts with equal labels count
    once. About ``docs_per_class`` texts of each class are read, chosen by a hash of the text. Of the
    n-grams in at least ``min_docs`` of them, the ``n_features`` whose share differs most clearly
    between the classes become features. If a class has no row, every text gets the smoothed share
    of toxic rows as its score.
    """
    ensure_workers_can_import(docs.sparkSession)
    checkpoint_root(docs.sparkSession)
    sample, clean, toxic = _sample(docs, labels, docs_per_class)
    nothing = np.full(1 << _BITS, -1, np.int32)
    if not clean or not toxic:
        return ToxicityModel(gram, nothing, np.zeros(0), float(np.log((toxic + 1) / (clean + 1))))

    def count_documents(batches):
        n = np.zeros((2, 1 << _BITS), np.int64)
        for pdf in batches:
            texts, labels = pdf["text"].tolist(), pdf["toxic"].to_numpy()
            for a, b in _steps(texts):
                owner, bucket = _distinct_pairs(texts[a:b], gram, None, 1 << _BITS)
                label = labels[a:b][owner]
                for c in (0, 1):
                    n[c] += np.bincount(bucket[label == c], minlength=1 << _BITS)
        used = np.flatnonzero(n.any(axis=0))
        yield pd.DataFrame({"bucket": used, "clean": n[0, used], "toxic": n[1, used]})

    sizes = sample.agg(F.sum("toxic").alias("t"), F.count("*").alias("n")).first()
    n_toxic, n_clean = sizes["t"] or 0, sizes["n"] - (sizes["t"] or 0)
    p, q = (F.col("toxic") + 1) / (n_toxic + 2), (F.col("clean") + 1) / (n_clean + 2)
    top = (
        sample.mapInPandas(count_documents, "bucket int, clean long, toxic long")
        .groupBy("bucket")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .where(F.col("clean") + F.col("toxic") >= min_docs)
        .select("bucket", F.log(p / q).alias("ratio"), (F.abs(p - q) / F.sqrt(p / (n_toxic + 2) + q / (n_clean + 2))).alias("clear"))
        .orderBy(F.desc("clear"), "bucket")
        .limit(n_features)
        .toPandas()
    )
    position = nothing.copy()
    position[top["bucket"].to_numpy()] = np.arange(len(top))
    ratio = top["ratio"].to_numpy()
    if not len(ratio):
        return ToxicityModel(gram, nothing, np.zeros(0), float(np.log((toxic + 1) / (clean + 1))))
    found = ToxicityModel(gram, position, ratio, 0.0)

    @F.pandas_udf("array<int>")
    def present(texts: pd.Series) -> pd.Series:
        whole, own = texts.tolist(), []
        for a, b in _steps(whole):
            owner, feature = found.features(whole[a:b])
            own += np.split(feature.astype(np.int32), np.searchsorted(owner, np.arange(1, b - a)))
        return pd.Series(own)

    # Kept in between: the fit reads its rows more than once, and one task then needs one Python worker, not two.
    numbered = sample.select(present("text").alias("found"), F.col("toxic").cast("double").alias("label")).checkpoint()
    as_vector = F.udf(lambda f: Vectors.sparse(len(ratio), f, ratio[f]), VectorUDT())
    rows = numbered.select(as_vector("found").alias("features"), "label")
    fitted = LogisticRegression(maxIter=60, regParam=1e-3, standardization=False).fit(rows)
    return ToxicityModel(gram, position, fitted.coefficients.toArray() * ratio, float(fitted.intercept))


def toxicity_of(model: ToxicityModel, text: Column) -> Column:
    """The score from 0 to 1 of a text column; null and empty texts get the score of no evidence."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(texts.tolist()))

    return score(text)
