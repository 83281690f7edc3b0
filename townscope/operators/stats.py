"""Column statistics: quantiles, moments, min-max and robust scaling.

Statistics are computed by one aggregate over the whole table (partial
aggregation per task, then a merge); the resulting handful of numbers per
column is the only thing brought to the Spark driver, and is applied back as
literal constants inside the column expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def exact_quantiles(df: DataFrame, cols: list[str], ps: list[float]) -> dict[str, list[float]]:
    """Exact quantiles with linear interpolation (``percentile``) per column.

    q(p) = v[floor h] + (h - floor h)(v[floor h + 1] - v[floor h]), h = (n-1)p.
    ``percentile`` aggregates a value->count map, so its memory follows the
    number of distinct values of a column.
    """
    arr = F.array(*[F.lit(float(p)) for p in ps])
    row = df.agg(*[F.percentile(F.col(c), arr).alias(c) for c in cols]).first()
    return {c: list(row[c]) if row[c] is not None else [None] * len(ps) for c in cols}


def long_quantiles(df: DataFrame, cols: list[str], ps: list[float], approx: bool = False,
                   accuracy: int = 10000) -> DataFrame:
    """Quantiles as a long table (measure, p, value), computed in one aggregate."""
    arr = F.array(*[F.lit(float(p)) for p in ps])
    if approx:
        aggs = [F.percentile_approx(F.col(c).cast("double"), arr, accuracy).alias(c) for c in cols]
    else:
        aggs = [F.percentile(F.col(c), arr).alias(c) for c in cols]
    wide = df.agg(*aggs)
    pairs = ", ".join(f"'{c}', {c}" for c in cols)
    long = wide.select(F.expr(f"stack({len(cols)}, {pairs}) AS (measure, qs)"))
    ps_arr = F.array(*[F.lit(float(p)) for p in ps])
    return (long.select("measure", F.explode(F.arrays_zip(ps_arr.alias("p"), F.col("qs").alias("value")))
                        .alias("z"))
            .select("measure", F.col("z.p").cast("double").alias("p"),
                    F.col("z.value").cast("double").alias("value")))


def cap_upper(df: DataFrame, caps: dict[str, float]) -> DataFrame:
    """Cap each column at its given value (nulls stay null)."""
    return df.withColumns({c: F.when(F.col(c) > F.lit(q), F.lit(q)).otherwise(F.col(c))
                           for c, q in caps.items() if q is not None})


def min_max(df: DataFrame, cols: list[str]) -> dict[str, tuple[float, float]]:
    row = df.agg(*[F.min(c).alias(f"mn_{i}") for i, c in enumerate(cols)],
                 *[F.max(c).alias(f"mx_{i}") for i, c in enumerate(cols)]).first()
    return {c: (row[f"mn_{i}"], row[f"mx_{i}"]) for i, c in enumerate(cols)}


def minmax_scale(df: DataFrame, cols: list[str], bounds: dict[str, tuple[float, float]] | None = None) -> DataFrame:
    """(x - min) / (max - min) per column; a constant column becomes 0."""
    bounds = bounds or min_max(df, cols)
    exprs = {}
    for c in cols:
        lo, hi = bounds[c]
        if lo is None or hi is None or hi == lo:
            exprs[c] = F.when(F.col(c).isNotNull(), F.lit(0.0))
        else:
            exprs[c] = (F.col(c) - F.lit(lo)) / F.lit(hi - lo)
    return df.withColumns(exprs)


def moments(df: DataFrame, cols: list[str]) -> DataFrame:
    """n, mean, population skewness and excess kurtosis of each column.

    skewness = m3 / m2^1.5, kurtosis = m4 / m2^2 - 3, with m_k the central
    moments divided by n; both null when m2 is 0.
    """
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.count(c).alias(f"n{i}"), F.avg(c).alias(f"a{i}"), F.var_pop(c).alias(f"v{i}"),
                 F.skewness(c).alias(f"s{i}"), F.kurtosis(c).alias(f"k{i}")]
    wide = df.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("feature"), F.col(f"n{i}").alias("n"), F.col(f"a{i}").alias("mean"),
                        F.when(F.col(f"v{i}") > 0, F.col(f"s{i}")).alias("skewness"),
                        F.when(F.col(f"v{i}") > 0, F.col(f"k{i}")).alias("kurtosis"))
               for i, c in enumerate(cols)]
    return wide.select(F.explode(F.array(*structs)).alias("m")).select(
        "m.feature", F.col("m.n").cast("bigint").alias("n"), "m.mean", "m.skewness", "m.kurtosis")
