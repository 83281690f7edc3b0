"""Principal axes and k-means on DataFrames of feature columns.

Fitting needs only small summaries of the data: per-column means and the
d x d matrix of centred cross products (one aggregate each), and per-cluster
sums (one aggregate per k-means step).  Those summaries are the model; rows
never leave the executors.  Projections and nearest-centroid assignments are
column expressions with the model's numbers as literals, so scoring any
number of rows is a narrow, code-generated projection.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Centres that move less than this stand still; exact sums can differ in their last digits from step to step.
STILL = 1e-10
MOST_STEPS = 10_000
STARTS = 5


def _linear(cols: list[str], weights, offset=None) -> Column:
    out = None
    for c, w in zip(cols, weights):
        x = F.col(c) if offset is None else (F.col(c) - F.lit(float(offset[cols.index(c)])))
        term = x * F.lit(float(w))
        out = term if out is None else out + term
    return out


@dataclass
class Axes:
    """Column means and principal axes (one row of ``loadings`` per axis)."""
    cols: list[str]
    means: list[float]
    loadings: list[list[float]]
    rows: int = 0

    def project(self, df: DataFrame, names: list[str]) -> DataFrame:
        return df.withColumns({n: _linear(self.cols, axis, self.means)
                               for n, axis in zip(names, self.loadings)})

    def project_exprs(self, names: list[str], src_cols: list[str] | None = None) -> dict[str, Column]:
        src = src_cols or self.cols
        out = {}
        for n, axis in zip(names, self.loadings):
            e = None
            for c, m, w in zip(src, self.means, axis):
                term = (F.col(c) - F.lit(float(m))) * F.lit(float(w))
                e = term if e is None else e + term
            out[n] = e
        return out


def principal_axes(df: DataFrame, cols: list[str], k: int = 2) -> Axes:
    """Top-k eigenvectors of the covariance of ``cols``, each signed so that its
    largest-magnitude loading is positive."""
    d = len(cols)
    mrow = df.agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)]).first()
    means = [float(mrow[f"m{i}"]) if mrow[f"m{i}"] is not None else 0.0 for i in range(d)]
    centred = [(F.col(c) - F.lit(means[i])) for i, c in enumerate(cols)]
    aggs, idx = [], []
    for i in range(d):
        for j in range(i, d):
            aggs.append(F.sum(centred[i] * centred[j]).alias(f"c{i}_{j}"))
            idx.append((i, j))
    crow = df.agg(*aggs).first()
    cov = np.zeros((d, d))
    for i, j in idx:
        v = crow[f"c{i}_{j}"]
        cov[i, j] = cov[j, i] = float(v) if v is not None else 0.0
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1][:k]
    loadings = []
    for o in order:
        v = vecs[:, o]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        loadings.append([float(x) for x in v])
    return Axes(list(cols), means, loadings, int(mrow["n"]))


def _sq_dist(cols: list[str], center: list[float]) -> Column:
    e = None
    for col, v in zip(cols, center):
        t = F.pow(F.col(col) - F.lit(float(v)), 2)
        e = t if e is None else e + t
    return e


def with_nearest(df: DataFrame, cols: list[str], centers: list[list[float]], out: str,
                 dist_out: str | None = None) -> DataFrame:
    """Add the index (0-based) of the nearest centre; ties go to the lower index.

    Distances are projected as columns first, so the generated code grows
    linearly with the number of centres and dimensions.
    """
    names = [f"_d{i}" for i in range(len(centers))]
    d = df.withColumns({n: _sq_dist(cols, c) for n, c in zip(names, centers)})
    best = F.least(*[F.col(n) for n in names]) if len(names) > 1 else F.col(names[0])
    d = d.withColumn("_dmin", best)
    pick = None
    for i, n in reversed(list(enumerate(names))):
        pick = F.lit(i) if pick is None else F.when(F.col(n) == F.col("_dmin"), F.lit(i)).otherwise(pick)
    d = d.withColumn(out, pick)
    if dist_out:
        d = d.withColumn(dist_out, F.col("_dmin"))
    return d.drop(*names, "_dmin")


@dataclass
class KMeansFit:
    cols: list[str]
    centers: list[list[float]]
    sizes: list[int] = field(default_factory=list)
    cost: float = 0.0
    first_ids: list = field(default_factory=list)


def measure(df: DataFrame, cols: list[str], centers: list[list[float]], id_col: str | None = None) -> KMeansFit:
    """Size, mean, cost and smallest id of the rows nearest to each centre; the means become the centres."""
    aggs = [F.count(F.lit(1)).alias("n"), F.sum("_d").alias("cost"), *[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)]]
    if id_col:
        aggs.append(F.min(id_col).alias("first"))
    found = {r["_c"]: r for r in with_nearest(df, cols, centers, "_c", "_d").groupBy("_c").agg(*aggs).collect()}
    means = [[float(found[j][f"m{i}"]) for i in range(len(cols))] if j in found else c for j, c in enumerate(centers)]
    return KMeansFit(list(cols), means, [int(found[j]["n"]) if j in found else 0 for j in range(len(centers))],
                     math.fsum(r["cost"] or 0.0 for r in found.values()),
                     [found[j]["first"] if j in found else None for j in range(len(centers))] if id_col else [])


def kmeans(df: DataFrame, cols: list[str], k: int, seed: int = 0, id_col: str | None = None) -> KMeansFit:
    """k-means until the centres stand still, which is a local minimum; then one aggregate measures the clusters.

    A start that leaves a cluster empty is replaced by another one.  With fewer distinct rows than clusters, some
    clusters stay empty.
    """
    vec = VectorAssembler(inputCols=cols, outputCol="_features").transform(df.select(*cols))
    for start in range(seed, seed + STARTS):
        model = KMeans(k=k, seed=start, maxIter=MOST_STEPS, tol=STILL, featuresCol="_features").fit(vec)
        centers = [[float(x) for x in c] for c in model.clusterCenters()]
        fit = measure(df, cols, centers + [centers[-1]] * (k - len(centers)), id_col)
        if all(fit.sizes) or fit.cost == 0:
            break
    return fit


def total_sum_of_squares(df: DataFrame, cols: list[str]) -> float:
    """Sum of squared distances to the column means (the k = 1 cost)."""
    row = df.agg(*[F.var_pop(c).alias(f"v{i}") for i, c in enumerate(cols)],
                 F.count(F.lit(1)).alias("n")).first()
    n = row["n"]
    return float(sum((row[f"v{i}"] or 0.0) for i in range(len(cols))) * n)
