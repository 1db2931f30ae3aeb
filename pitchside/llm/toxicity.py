"""Toxicity of texts: a linear classifier on hashed character n-grams.

A feature is the presence of a hashed n-gram in the lower-cased text, scaled
by its naive Bayes log-count ratio (how much more often toxic texts have it).
Logistic regression then fits one weight per scaled feature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.session import ship_package

SIZES = (3, 4, 5, 6)
BITS = 18
#: Stands between texts, so that no n-gram reaches from one text into another.
GAP = " " + "\0" * (max(SIZES) - 1) + " "
CHUNK_CHARS = 1_000_000


@dataclass
class ToxicityModel:
    """column[b]: the feature of hash bucket b, or -1; weights per feature."""

    column: np.ndarray
    weights: np.ndarray
    intercept: float


def chunks(texts: list[str]) -> Iterator[tuple[int, list[str]]]:
    """(first index, texts) of runs of about CHUNK_CHARS characters."""
    start, size = 0, 0
    for i, t in enumerate(texts):
        size += len(t)
        if size >= CHUNK_CHARS:
            yield start, texts[start:i + 1]
            start, size = i + 1, 0
    if start < len(texts):
        yield start, texts[start:]


def ngram_features(texts: list[str], column: np.ndarray | None = None
                   ) -> tuple[np.ndarray, np.ndarray]:
    """The distinct (text number, feature) pairs of a chunk, in order.

    Features are hash buckets, or ``column[bucket]`` where that is given;
    buckets with column -1 are left out.
    """
    parts = [t.lower() for t in texts]
    codes = np.frombuffer((GAP + GAP.join(parts) + GAP).encode("utf-32-le", "surrogatepass"),
                          dtype=np.uint32)
    lengths = np.fromiter(map(len, parts), np.int64, len(parts)) + len(GAP)
    starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    rolled = np.zeros(len(codes), np.uint32)
    keys = []
    for n in range(1, max(SIZES) + 1):
        rolled = rolled[:len(codes) - n + 1] * np.uint32(0x01000193) + codes[n - 1:]
        if n not in SIZES:
            continue
        bucket = ((rolled ^ (rolled >> np.uint32(15))) * np.uint32(0x9E3779B1)
                  ) >> np.uint32(32 - BITS)
        if column is None:
            at, feature = np.arange(len(bucket)), bucket.astype(np.int64)
        else:
            feature = column[bucket]
            at = np.flatnonzero(feature >= 0)
            feature = feature[at].astype(np.int64)
        text = np.searchsorted(starts, at, "right") - 1
        keys.append(np.unique((text << BITS) | feature))
    pairs = np.unique(np.concatenate(keys))
    return pairs >> BITS, pairs & ((1 << BITS) - 1)


def _fit(features: list[np.ndarray], ratios: np.ndarray, labels: np.ndarray,
         l2: float, steps: int = 400) -> tuple[np.ndarray, float]:
    """Logistic regression by accelerated gradient steps on sparse rows."""
    rows = np.repeat(np.arange(len(features)), [len(f) for f in features])
    cols = np.concatenate(features).astype(np.int64) if len(rows) else np.zeros(0, np.int64)
    values, n = ratios[cols], len(labels)
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    w, b = np.zeros(len(ratios)), float(np.log(share / (1 - share)))
    norm = np.bincount(rows, values ** 2, n)
    step = 1.0 / (0.25 * (1 + norm.max(initial=0)) + l2)
    v, c = w.copy(), b
    for k in range(steps):
        p = 1 / (1 + np.exp(-np.clip(np.bincount(rows, values * v[cols], n) + c, -30, 30)))
        error = (p - labels) / n
        gradient = np.bincount(cols, values * error[rows], len(w)) + l2 / n * v
        w1, b1 = v - step * n ** 0.5 * gradient, c - step * n ** 0.5 * error.sum()
        momentum = k / (k + 3)
        v, c = w1 + momentum * (w1 - w), b1 + momentum * (b1 - b)
        w, b = w1, b1
    return w, b


def train_toxicity(labelled: DataFrame, features: int = 2048, l2: float = 1.0) -> ToxicityModel:
    """Fit the classifier on ``labelled`` (text, toxic 0/1), NULLs left out.

    Pass a bounded sample: its feature lists come to the driver.  The
    ``features`` buckets whose counts differ most surely between the classes
    are used.  Without rows, or with one class only, every text scores the
    (smoothed) share of toxic rows.
    """
    ship_package(labelled.sparkSession)
    own = labelled.select(F.col("text"), F.col("toxic").cast("int").alias("toxic")).dropna()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros((2, 1 << BITS), np.int64)
        rows = np.zeros(2, np.int64)
        for batch in batches:
            toxic = batch["toxic"].to_numpy()
            rows += np.bincount(toxic, minlength=2)[:2]
            for start, texts in chunks(batch["text"].tolist()):
                text, bucket = ngram_features(texts)
                for y in (0, 1):
                    seen[y] += np.bincount(bucket[toxic[start + text] == y], minlength=1 << BITS)
        found = np.flatnonzero(seen.sum(0))
        yield pd.DataFrame({"bucket": np.append(found, -1),
                            "clean": np.append(seen[0][found], rows[0]),
                            "toxic": np.append(seen[1][found], rows[1])})

    counts = (own.mapInPandas(count, "bucket long, clean long, toxic long")
              .groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))
    found = counts.toPandas().set_index("bucket")
    column = np.full(1 << BITS, -1, np.int32)
    if not len(found):
        return ToxicityModel(column, np.zeros(0), -10.0)
    clean, toxic = found.loc[-1]
    found = found.drop(index=-1)
    ratio = (np.log((found["toxic"] + 1) / (toxic + 2))
             - np.log((found["clean"] + 1) / (clean + 2)))
    surety = ratio / np.sqrt(1 / (found["toxic"] + 1) + 1 / (found["clean"] + 1))
    best = surety.abs().sort_values(ascending=False, kind="stable").index[:features]
    column[best] = np.arange(len(best))
    ratios = ratio.loc[best].to_numpy()

    def lists(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start, texts in chunks(batch["text"].tolist()):
                text, feature = ngram_features(texts, column)
                cuts = np.searchsorted(text, np.arange(1, len(texts)))
                yield pd.DataFrame({"toxic": batch["toxic"].to_numpy()[start:start + len(texts)],
                                    "features": np.split(feature.astype(np.int32), cuts)})

    rows = own.mapInPandas(lists, "toxic int, features array<int>").toPandas()
    weights, intercept = _fit(list(rows["features"]), ratios, rows["toxic"].to_numpy(float), l2)
    return ToxicityModel(column, weights * ratios, intercept)


def toxicity_column(text: Column, model: ToxicityModel) -> Column:
    """The score (0 to 1) of a text column; NULL scores as empty text."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            out = []
            for _, texts in chunks(batch.fillna("").tolist()):
                text, feature = ngram_features(texts, model.column)
                margin = np.bincount(text, model.weights[feature] if len(feature) else None,
                                     len(texts)) + model.intercept
                out.append(1 / (1 + np.exp(-np.clip(margin, -30, 30))))
            yield pd.Series(np.concatenate(out) if out else np.zeros(0))

    return score(text)


def labelled_sample(documents: DataFrame, labels: DataFrame, rows: int = 20000) -> DataFrame:
    """text and toxic of the ``rows`` labelled documents with the smallest
    hashes of doc_id; a bounded table, so its ids can be broadcast."""
    chosen = (labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        "text", "toxic")
