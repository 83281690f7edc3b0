"""Quality scores for documents from a regularised quadratic discriminant.

Every document becomes a short vector of transformed statistics (lengths, character classes, repetition).
Each class gets a mean and a covariance, shrunk towards the pooled covariance and a sphere. A document's score
is the probability that follows from the difference of the two log densities, each from a Mahalanobis distance
through the class's Cholesky factor, which is computed once per fit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from townscope.llm.frames import stored

STATISTICS = (
    "log_bytes", "log_words", "mean_word_length", "word_length_spread", "short_words", "upper_case", "symbols",
    "exclamations", "digits", "sentence_marks", "distinct_words", "repeated_neighbours", "line_breaks",
    "distinct_lines",
)
CHARACTER_CLASSES = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#$%&*|<>{}[]\\^~`@+=_/", b"!?", b"0123456789", b".,;:", b"\n")
SHORT_WORD = 3

_CLASS_OF_BYTE = np.array([[byte in members for byte in range(256)] for members in CHARACTER_CLASSES], dtype=float)


def text_statistics(text: bytes | None) -> np.ndarray:
    """The transformed statistics of one UTF-8 text; null counts as empty."""
    text = text or b""
    size = len(text)
    words = text.split()
    n = len(words)
    lines = text.split(b"\n")
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=n)
    upper, symbols, exclaims, digits, marks, breaks = _CLASS_OF_BYTE @ np.bincount(
        np.frombuffer(text, dtype=np.uint8), minlength=256)

    def share(part: float, whole: float) -> float:
        return float(np.log((part + 0.5) / (whole + 1.0)))

    return np.array([
        np.log1p(size),
        np.log1p(n),
        np.log1p(lengths.mean()) if n else 0.0,
        np.log1p(lengths.std()) if n else 0.0,
        share(np.count_nonzero(lengths <= SHORT_WORD), n),
        share(upper, size),
        share(symbols, size),
        share(exclaims, size),
        share(digits, size),
        share(marks, size),
        share(len(set(words)), n),
        share(sum(map(eq, words, words[1:])), n),
        share(breaks, size),
        share(len(set(lines)), len(lines)),
    ])


def document_statistics(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``statistics`` (array of double) of every row, in one pass over the whole texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_statistics(t.as_py()) for t in batch.column(1)]
            flat = pa.array(np.concatenate(rows) if rows else np.zeros(0))
            offsets = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(offsets, flat)], ["k", "s"])

    kind = documents.schema[key].dataType.simpleString()
    return (documents.select(F.col(key).alias("k"), F.col(text).cast("binary").alias("t"))
            .mapInArrow(run, f"k {kind}, s array<double>")
            .select(F.col("k").alias(key), F.col("s").alias("statistics")))


@dataclass(frozen=True)
class Discriminant:
    """Per class (0, then 1): log prior, mean, inverse Cholesky factor and half log determinant."""

    log_priors: np.ndarray
    means: np.ndarray
    whiteners: np.ndarray
    half_log_dets: np.ndarray
    temperature: float

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of statistics."""
        logs = [self.log_priors[c] - self.half_log_dets[c]
                - 0.5 * np.square((rows - self.means[c]) @ self.whiteners[c].T).sum(axis=1) for c in (0, 1)]
        return 1.0 / (1.0 + np.exp(np.clip((logs[0] - logs[1]) / self.temperature, -700, 700)))


def fit_discriminant(labelled: DataFrame, label: str = "quality", pooling: float = 0.3, sphering: float = 1e-4,
                     temperature: float = 1.0) -> Discriminant:
    """Fit on rows of ``statistics`` and ``label`` (0 or 1; other labels and nulls are ignored).

    Counts, sums and products are added up by Spark over all rows, so no row reaches the driver. ``pooling``
    shrinks each covariance towards the pooled one, ``sphering`` towards a sphere of equal volume scale.
    ``temperature`` divides the log density difference; above 1 it softens the scores. A class without
    rows takes the pooled mean, so that only the priors speak.
    """
    d = len(STATISTICS)
    x = [F.element_at("statistics", i + 1) for i in range(d)]
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    sums = (labelled.where(F.col(label).isin(0, 1)).groupBy(F.col(label).cast("int").alias("label"))
            .agg(F.count(F.lit(1)).alias("n"), *[F.sum(x[i]).alias(f"s{i}") for i in range(d)],
                 *[F.sum(x[i] * x[j]).alias(f"p{i}_{j}") for i, j in pairs])).collect()
    counts, totals, products = np.zeros(2), np.zeros((2, d)), np.zeros((2, d, d))
    for row in sums:
        c = row["label"]
        counts[c] = row["n"]
        totals[c] = [row[f"s{i}"] for i in range(d)]
        for i, j in pairs:
            products[c, i, j] = products[c, j, i] = row[f"p{i}_{j}"]
    n = max(counts.sum(), 1.0)
    centre = totals.sum(axis=0) / n
    means = np.array([totals[c] / counts[c] if counts[c] else centre for c in (0, 1)])
    scatters = np.array([products[c] - counts[c] * np.outer(means[c], means[c]) for c in (0, 1)])
    pooled = scatters.sum(axis=0) / n + 1e-6 * np.eye(d)
    whiteners, half_log_dets = [], []
    for c in (0, 1):
        own = scatters[c] / counts[c] if counts[c] > d else pooled
        cov = (1 - pooling) * own + pooling * pooled
        cov = (1 - sphering) * cov + sphering * np.trace(cov) / d * np.eye(d)
        factor = np.linalg.cholesky(cov)
        whiteners.append(np.linalg.inv(factor))
        half_log_dets.append(np.log(np.diag(factor)).sum())
    return Discriminant(np.log((counts + 1.0) / (n + 2.0)), means, np.array(whiteners), np.array(half_log_dets),
                        temperature)


def score_statistics(statistics: DataFrame, model: Discriminant) -> DataFrame:
    """Replace ``statistics`` by ``score``, the probability of class 1."""

    @F.pandas_udf("double")
    def probability(rows: pd.Series) -> pd.Series:
        return pd.Series(model.probability(np.vstack(rows.to_numpy())) if len(rows) else [], dtype=float)

    return statistics.withColumn("score", probability("statistics")).drop("statistics")


def score_quality(documents: DataFrame, labels: DataFrame, may_learn, key: str = "doc_id", text: str = "text",
                  label: str = "quality", threshold: float = 0.3) -> DataFrame:
    """``key``, ``score`` (0 to 1, higher is better) and ``predicted`` (1 from ``threshold`` on) of every row.

    ``may_learn`` is a function of the key column that is true for the rows whose labels may be learned from.
    Null and empty texts are scored like any other. Repeated documents each get their row; labels repeated for a
    key count once each. Without any usable label every score is 0.5.
    """
    statistics = stored(document_statistics(documents, key, text), "text-statistics")
    known = labels.where(may_learn(F.col(key))).select(key, label)
    model = fit_discriminant(statistics.join(known, key), label)
    return score_statistics(statistics, model).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
