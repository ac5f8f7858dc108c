"""Severity of toxic language by cumulative-link ordinal regression.

One weight per sparse text feature is shared by all ordered thresholds, so
``P(grade > k) = sigmoid(score - threshold_k)`` and the expected severity is the
sum of these probabilities.  Features are words and their leading letters, kept
only where labelled texts tie them clearly to toxicity.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import slices, words
from tidewater.session import stored

STEMS = (4, 5, 6)
KNOWN_WORDS = 1 << 19


def word_features(word: str) -> list[str]:
    return [word, *(f"{word[:k]}*" for k in STEMS if len(word) >= k)]


@dataclass(frozen=True)
class SeverityModel:
    features: dict[str, int]
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, scores: np.ndarray) -> np.ndarray:
        """P(grade > k) per row and threshold."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - scores[:, None], -50, 50)))


class _FeatureRows(dict):
    """Word to the numbers of its features, worked out when first asked for."""

    def __init__(self, features: dict[str, int]):
        self.features = features

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        found = self[word] = tuple(self.features[f] for f in word_features(word) if f in self.features)
        return found


def feature_values(text: str | None, rows: _FeatureRows) -> dict[int, float]:
    """Feature number to ``log(1 + occurrences per thousand words)``."""
    said = words(text)
    counts = Counter(f for found in map(rows.__getitem__, said) if found for f in found)
    return {f: float(np.log1p(1000 * n / len(said))) for f, n in counts.items()}


def labelled_sample(docs: DataFrame, labels: DataFrame, max_labelled: int) -> DataFrame:
    """``grade, text`` of at most ``max_labelled`` labelled documents, picked by a
    hash of their ids.  A document labelled more than once has its highest grade."""
    picked = (labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
              .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("grade"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("grade", "text")


def marker_features(sample: DataFrame, max_features: int, evidence: float = 25.0, lift: float = 4.0) -> list[str]:
    """Features that toxic texts hold at least ``lift`` times as often as texts do
    on average, with a likelihood ratio of at least ``evidence``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 16 << 20):
            seen = {False: Counter(), True: Counter()}
            for grade, text in zip(*(c.to_pylist() for c in batch.columns)):
                seen[grade > 0].update({f for w in set(words(text)) for f in word_features(w)})
            names = list(seen[True].keys() | seen[False].keys())
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()),
                                              pa.array([seen[True][f] for f in names], pa.int64()),
                                              pa.array([seen[False][f] for f in names], pa.int64())],
                                             ["feature", "toxic", "clean"])

    totals = sample.agg(F.count_if(F.col("grade") > 0), F.count("*")).first()
    n_toxic, n = totals
    if not n_toxic or n_toxic == n:
        return []
    base = n_toxic / n
    share = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    term = lambda seen, expected: F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)
    both = F.col("toxic") + F.col("clean")
    ratio = 2 * (term(F.col("toxic"), both * base) + term(F.col("clean"), both * (1 - base)))
    found = (sample.mapInArrow(count, "feature string, toxic long, clean long")
             .groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
             .filter((share >= min(lift * base, (1 + base) / 2)) & (ratio >= evidence))
             .orderBy(ratio.desc(), "feature").limit(max_features))
    return [r.feature for r in found.collect()]


def refined_grades(flags: np.ndarray, density: np.ndarray, steps: int) -> np.ndarray:
    """Ordered grades for texts that are only flagged: 0 for clean ones, and 1 to
    ``steps`` for equal parts of the flagged ones by how dense their markers are."""
    if flags.max(initial=0) > 1:
        return flags
    toxic = flags > 0
    cuts = np.quantile(density[toxic], np.arange(1, steps) / steps) if toxic.any() else []
    return np.where(toxic, 1 + np.searchsorted(cuts, density, "left"), 0)


def fit_cumulative_link(x: np.ndarray, grades: np.ndarray, rounds: int = 800, ridge: float = 1e-3,
                        rate: float = 0.05) -> tuple[np.ndarray, np.ndarray]:
    """Shared weights and ascending thresholds by gradient ascent (Adam) on the
    likelihood of ``P(grade <= k) = sigmoid(threshold_k - x @ weights)``."""
    top = int(grades.max(initial=1))
    busy = x.any(axis=1)
    counts = np.bincount(grades[~busy], minlength=top + 1)
    x = np.vstack([x[busy], np.zeros((top + 1, x.shape[1]))])  # all-zero rows count once, with a weight
    y = np.concatenate([grades[busy], np.arange(top + 1)])
    share = np.concatenate([np.ones(busy.sum()), counts]) / max(1, len(grades))
    params = np.concatenate([np.zeros(x.shape[1]), [1.0], np.zeros(top - 1)])
    m = v = np.zeros_like(params)
    f = x.shape[1]
    for step in range(1, rounds + 1):
        gaps = np.exp(params[f + 1:])
        edges = np.concatenate([[-np.inf], params[f] + np.concatenate([[0], np.cumsum(gaps)]), [np.inf]])
        score = x @ params[:f]
        upper, lower = (1 / (1 + np.exp(np.clip(score - edges[y + k], -50, 50))) for k in (1, 0))
        upper, lower = np.where(y == top, 1, upper), np.where(y == 0, 0, lower)
        likelihood = np.maximum(upper - lower, 1e-9)
        by_edge = (np.bincount(y, share * upper * (1 - upper) / likelihood, top + 1)[:-1]
                   - np.bincount(y, share * lower * (1 - lower) / likelihood, top + 1)[1:])
        later = np.cumsum(by_edge[::-1])[::-1]
        slope = np.concatenate([x.T @ (share * (upper + lower - 1)) - ridge * params[:f], later[:1], later[1:] * gaps])
        m, v = 0.9 * m + 0.1 * slope, 0.999 * v + 0.001 * slope ** 2
        params = params + rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return params[:f], params[f] + np.concatenate([[0], np.cumsum(np.exp(params[f + 1:]))])


def fit_severity(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000, max_features: int = 400,
                 steps: int = 3) -> SeverityModel:
    """The model from a bounded sample of labelled documents.

    ``labels`` has ``doc_id`` and ``toxic``, which is a 0/1 flag or already an
    ordered grade.  Without labels of both kinds, every text scores as clean.  The model has
    at most ``max_features`` features, those with the most evidence.
    """
    sample = stored(labelled_sample(docs, labels, max_labelled), "labelled-sample")
    features = {f: i for i, f in enumerate(marker_features(sample, max_features))}
    if not features:
        return SeverityModel({}, np.zeros(0), np.array([50.0]))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _FeatureRows(features)
        for batch in slices(batches):
            grade, text = (c.to_pylist() for c in batch.columns)
            values = [feature_values(t, rows) for t in text]
            yield pa.RecordBatch.from_arrays(
                [pa.array(grade, pa.int32()), pa.array([list(v) for v in values], pa.list_(pa.int32())),
                 pa.array([list(v.values()) for v in values], pa.list_(pa.float64()))], ["grade", "features", "amounts"])

    rows = sample.mapInArrow(describe, "grade int, features array<int>, amounts array<double>").toArrow()
    flags = rows["grade"].to_numpy()
    x = np.zeros((len(flags), len(features)))
    for i, (f, a) in enumerate(zip(rows["features"].to_pylist(), rows["amounts"].to_pylist())):
        x[i, f] = a
    weights, thresholds = fit_cumulative_link(x, refined_grades(flags, x.sum(axis=1), steps))
    return SeverityModel(features, weights, thresholds)


def severity(model: SeverityModel, text: Column) -> Column:
    """``struct<grade, expected, toxic>`` of a text, read as a whole.

    ``grade`` is the number of thresholds that are passed more likely than not,
    ``toxic`` tells whether it is above 0.  Null and empty texts have no features
    and are clean.
    """
    @F.pandas_udf("grade int, expected double, toxic boolean")
    def judge(texts: pd.Series) -> pd.DataFrame:
        rows = _FeatureRows(model.features)
        scores = np.array([sum(model.weights[f] * a for f, a in feature_values(t, rows).items()) for t in texts])
        above = model.above(scores.astype(float))
        grade = (above >= 0.5).sum(axis=1)
        return pd.DataFrame({"grade": grade, "expected": above.sum(axis=1), "toxic": grade > 0})

    return judge(text)


def score_documents(docs: DataFrame, labels: DataFrame, **fit) -> DataFrame:
    """One row per document: ``doc_id, grade, expected_severity, toxic``.

    Texts are read whole; null and empty ones are clean, and repeated rows are judged each.  An
    empty table gives an empty result, no labels make every text clean, and other columns,
    whatever their names, play no part.
    """
    model = fit_severity(docs, labels, **fit)
    return (docs.select("doc_id", severity(model, F.col("text")).alias("s"))
            .select("doc_id", "s.grade", F.col("s.expected").alias("expected_severity"), "s.toxic"))


def drop_toxic(docs: DataFrame, labels: DataFrame, **fit) -> DataFrame:
    """``docs`` without the documents judged toxic, columns unchanged."""
    return docs.filter(~severity(fit_severity(docs, labels, **fit), F.col("text"))["toxic"])
