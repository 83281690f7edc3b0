"""The recommender: features, scaling model, clusters and recommendations.

Fitting reads one day's composite indices and produces a handful of small
model tables (caps, medians, IQRs, anchors, principal axes, centroids);
scoring applies them to whole tables of neighbourhoods or users as column
expressions, with no per-user refit.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from townscope.catalog import (CAP_AND_LOG, CAP_ONLY, CAP_QUANTILE, FEATURES, FLAG_FEATURES,
                               LEVEL1_K, LEVEL2_KS, SCORE_FEATURES)
from townscope.operators import clustering, similarity, stats
from townscope.session import checkpoint_dir

ID = "admin_code"


# --- features ------------------------------------------------------------------

def per_area(composites: DataFrame) -> DataFrame:
    """The 20 features divided by area; rows with null or zero area left out."""
    kept = composites.where(F.col("area_km2").isNotNull() & (F.col("area_km2") != 0))
    return kept.select(ID, *[(F.col(c) / F.col("area_km2")).alias(c) for c in FEATURES])


@dataclass
class Scaling:
    """Per-feature caps (95th percentile), log flags, medians and IQRs.

    ``inverted`` lists features whose scaled value is negated, for measures
    where less is better (for example complaints); none by default.
    """
    caps: dict
    logged: list
    medians: dict
    iqrs: dict
    inverted: tuple = ()

    def table(self, spark: SparkSession) -> DataFrame:
        rows = [(f, self.caps.get(f), f in self.logged, self.medians[f], self.iqrs[f]) for f in FEATURES]
        return spark.createDataFrame(rows, "feature string, cap double, logged boolean, median double, iqr double")

    def apply(self, pa: DataFrame) -> DataFrame:
        capped = stats.cap_upper(pa, self.caps)
        logged = capped.withColumns({c: F.log1p(F.col(c)) for c in self.logged})
        scaled = {c: (F.col(c) - F.lit(self.medians[c])) / F.lit(self.iqrs[c]) for c in FEATURES}
        return logged.select(ID, *[(-scaled[c] if c in self.inverted else scaled[c]).alias(c) for c in FEATURES])


def fit_scaling(pa: DataFrame, inverted: tuple = ()) -> Scaling:
    """Two statistics passes: the caps on per-area values, then the robust
    scaling statistics on capped (and logged) values."""
    capped_cols = CAP_AND_LOG + CAP_ONLY
    q = stats.exact_quantiles(pa, capped_cols, [CAP_QUANTILE])
    caps = {c: q[c][0] for c in capped_cols}
    treated = stats.cap_upper(pa, caps).withColumns({c: F.log1p(F.col(c)) for c in CAP_AND_LOG})
    r = stats.exact_quantiles(treated, FEATURES, [0.25, 0.5, 0.75])
    medians, iqrs = {}, {}
    for c in FEATURES:
        q25, q50, q75 = r[c]
        medians[c] = q50 if q50 is not None else 0.0
        iqr = (q75 - q25) if q75 is not None and q25 is not None else 0.0
        iqrs[c] = iqr if iqr != 0 else 1.0
    return Scaling(caps, list(CAP_AND_LOG), medians, iqrs, tuple(inverted))


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of a small, reused intermediate (shared checkpoint folder)."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def feature_matrix(composites: DataFrame, inverted: tuple = ()) -> tuple[DataFrame, Scaling]:
    pa = materialize(per_area(composites))
    scaling = fit_scaling(pa, inverted)
    return scaling.apply(pa), scaling


# --- preference anchors, encoding and weighting --------------------------------

SCORE_PS = [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]
FLAG_PS = [0.25, 0.75]


def preference_anchors(features: DataFrame) -> DataFrame:
    """(feature, level, value): what each form answer stands for."""
    spark = features.sparkSession
    q = stats.exact_quantiles(features, FEATURES, SCORE_PS + FLAG_PS)
    rows = []
    for f in SCORE_FEATURES:
        v = q[f]
        for s in range(1, 6):
            rows.append((f, s, (v[s - 1] + v[s]) / 2))
    for f in FLAG_FEATURES:
        v = q[f]
        rows.append((f, 1, v[len(SCORE_PS)]))
        rows.append((f, 2, v[len(SCORE_PS) + 1]))
    return spark.createDataFrame(rows, "feature string, level int, value double")


def encode_preferences(prefs: DataFrame, anchors: DataFrame) -> DataFrame:
    """One row per (submission, feature): anchor value and whether chosen.

    Answers bind to features by column name.  Scores 1..5 pick that anchor;
    any other score gives 0.0, unselected.  A non-zero flag picks the upper
    anchor, otherwise the lower one (unselected).
    """
    pairs = ", ".join(f"'{f}', CAST({f} AS DOUBLE)" for f in FEATURES)
    long = prefs.select("idx", "username", F.expr(f"stack({len(FEATURES)}, {pairs}) AS (feature, answer)"))
    is_score = F.col("feature").isin(SCORE_FEATURES)
    valid_score = F.col("answer").isin([1.0, 2.0, 3.0, 4.0, 5.0])
    flag_on = F.coalesce(F.col("answer") != 0, F.lit(False))
    level = (F.when(is_score & valid_score, F.col("answer").cast("int"))
             .when(is_score, F.lit(None).cast("int"))
             .when(flag_on, F.lit(2)).otherwise(F.lit(1)))
    selected = F.when(is_score, F.coalesce(valid_score, F.lit(False))).otherwise(flag_on)
    coded = long.withColumn("level", level).withColumn("selected", selected)
    a = F.broadcast(anchors.select(F.col("feature").alias("_af"), F.col("level").alias("_al"),
                                   F.col("value").alias("_av")))
    j = coded.join(a, (F.col("feature") == F.col("_af")) & (F.col("level") == F.col("_al")), "left")
    return j.select(F.col("idx").cast("bigint"), "username", "feature",
                    F.coalesce(F.col("_av"), F.lit(0.0)).alias("value"), "selected")


def weight_factors(weights: DataFrame) -> DataFrame:
    """1 + the sum of a feature's related-keyword weights (blanks count as 0).

    Limited to the 20 model features, so the result has at most 20 rows.
    """
    return (weights.where(F.col("feature").isin(FEATURES)).groupBy("feature")
            .agg((F.lit(1.0) + F.sum(F.coalesce(F.col("weight"), F.lit(0.0)))).alias("factor")))


def weight_preferences(encoded: DataFrame, weights: DataFrame) -> DataFrame:
    fac = F.broadcast(weight_factors(weights).withColumnRenamed("feature", "_wf"))
    j = encoded.join(fac, F.col("feature") == F.col("_wf"), "left").drop("_wf")
    factor = F.coalesce(F.col("factor"), F.lit(1.0))
    return j.select("idx", "feature", "value", "selected", factor.alias("factor"),
                    F.when(F.col("selected"), F.col("value") * factor).otherwise(F.col("value")).alias("weighted"))


def anchor_values(anchors: DataFrame) -> dict:
    """The anchor table as {(feature, level): value}; at most 20 x 5 rows."""
    return {(r["feature"], r["level"]): r["value"] for r in anchors.collect()}


def factor_values(weights: DataFrame) -> dict:
    """Weight factors as {feature: factor}; at most 20 rows."""
    return {r["feature"]: r["factor"] for r in weight_factors(weights).collect()}


def preference_vectors(prefs: DataFrame, anchors: dict, factors: dict | None = None) -> DataFrame:
    """One row per submission with its 20-value vector, as column expressions.

    Same values as ``encode_preferences`` (and ``weight_preferences`` when
    ``factors`` is given), without unpivoting and pivoting the table: the
    anchors and factors are a few dozen numbers applied as literals.
    """
    cols = []
    for f in FEATURES:
        a = F.col(f).cast("double")
        if f in SCORE_FEATURES:
            value = F.lit(0.0)
            for s in range(5, 0, -1):
                value = F.when(a == float(s), F.lit(anchors.get((f, s))).cast("double")).otherwise(value)
            selected = F.coalesce(a.isin([1.0, 2.0, 3.0, 4.0, 5.0]), F.lit(False))
        else:
            selected = F.coalesce(a != 0, F.lit(False))
            value = F.when(selected, F.lit(anchors.get((f, 2))).cast("double")).otherwise(
                F.lit(anchors.get((f, 1))).cast("double"))
        if factors is not None:
            factor = float(factors.get(f, 1.0))
            value = F.when(selected, value * F.lit(factor)).otherwise(value)
        cols.append(value.alias(f))
    return prefs.select(F.col("idx").cast("bigint").alias("idx"), *cols)


# --- clustering ------------------------------------------------------------------

@dataclass
class Level:
    """One fitted clustering: principal axes and centroids in their plane."""
    axes: clustering.Axes
    centers: list          # centroid (pc1, pc2) of each numbered cluster, in order
    sizes: list


def _fit_level(df: DataFrame, k: int, seed: int = 0) -> tuple[Level, DataFrame]:
    """PCA(2) then k-means on the projections; returns the level and the rows
    with pc1, pc2 and cluster (1..k, numbered by size descending, ties by
    smallest id)."""
    axes = clustering.principal_axes(df, FEATURES, 2)
    proj = axes.project(df, ["pc1", "pc2"])
    n = axes.rows
    if k <= 1 or n <= 1:
        row = proj.agg(F.avg("pc1"), F.avg("pc2")).first()
        centers = [[float(row[0] or 0.0), float(row[1] or 0.0)]]
        return Level(axes, centers, [n]), proj.withColumn("cluster", F.lit(1))
    if n <= k:
        # One group per row, numbered by id (n <= k rows).
        ordered = proj.withColumn("cluster", F.row_number().over(Window.orderBy(ID)))
        pts = ordered.orderBy("cluster").select("pc1", "pc2").collect()
        return Level(axes, [[float(p[0]), float(p[1])] for p in pts], [1] * n), ordered
    fit = clustering.kmeans(proj, ["pc1", "pc2"], k, seed=seed, id_col=ID)
    order = sorted(range(k), key=lambda j: (-fit.sizes[j], fit.first_ids[j] or 0))
    mapping = {raw: num for num, raw in enumerate(order, start=1)}
    m = F.create_map(*[x for kv in mapping.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    out = (clustering.with_nearest(proj, ["pc1", "pc2"], fit.centers, "_raw")
           .withColumn("cluster", F.element_at(m, F.col("_raw"))).drop("_raw"))
    centers = [fit.centers[raw] for raw in order]
    sizes = [fit.sizes[raw] for raw in order]
    return Level(axes, centers, sizes), out


@dataclass
class ClusterModel:
    level1: Level
    level2: dict           # level-1 cluster -> Level
    leaf_offset: dict      # level-1 cluster -> number of leaves before it


def cluster_level1(features: DataFrame) -> tuple[Level, DataFrame]:
    return _fit_level(features, LEVEL1_K)


def cluster_level2(features: DataFrame, level1_rows: DataFrame, ks: list[int] = LEVEL2_KS
                   ) -> tuple[ClusterModel, DataFrame]:
    """Split each level-1 cluster on its own principal components.

    The clusters' fits are independent, so they run as concurrent Spark jobs.
    """
    joined = materialize(features.join(level1_rows.select(ID, F.col("cluster").alias("level1")), ID))

    def fit(c: int):
        members = joined.where(F.col("level1") == c).drop("level1")
        return _fit_level(members, ks[c - 1])

    with ThreadPoolExecutor(max_workers=len(ks)) as pool:
        fitted = list(pool.map(fit, range(1, len(ks) + 1)))
    parts, level2, offsets = [], {}, {}
    offset = 0
    for c, (lvl, rows) in enumerate(fitted, start=1):
        level2[c] = lvl
        offsets[c] = offset
        parts.append(rows.select(ID, F.lit(c).alias("level1"), F.col("cluster").alias("level2"),
                                 (F.lit(offset) + F.col("cluster")).alias("leaf")))
        offset += len(lvl.centers)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return ClusterModel(None, level2, offsets), out.select(
        F.col(ID).cast("bigint"), F.col("level1").cast("int"), F.col("level2").cast("int"),
        F.col("leaf").cast("int"))


def fit_clusters(features: DataFrame) -> tuple[ClusterModel, DataFrame, DataFrame]:
    """Both levels: returns the model, level-1 rows and level-2 rows."""
    features = materialize(features)
    lvl1, rows1 = cluster_level1(features)
    rows1 = materialize(rows1)
    model, rows2 = cluster_level2(features, rows1)
    model.level1 = lvl1
    return model, rows1, rows2


def model_tables(spark: SparkSession, model: ClusterModel) -> dict[str, DataFrame]:
    """The fitted clusters as small tables: means, loadings and centroids."""
    means, loads, cents = [], [], []

    def add(level: int, parent: int, lvl: Level):
        for f, m in zip(lvl.axes.cols, lvl.axes.means):
            means.append((level, parent, f, float(m)))
        for a, axis in enumerate(lvl.axes.loadings, start=1):
            for f, w in zip(lvl.axes.cols, axis):
                loads.append((level, parent, a, f, float(w)))
        for i, (c, n) in enumerate(zip(lvl.centers, lvl.sizes), start=1):
            leaf = model.leaf_offset.get(parent, 0) + i if level == 2 else None
            cents.append((level, parent, i, leaf, float(c[0]), float(c[1]), int(n)))

    add(1, 0, model.level1)
    for parent, lvl in model.level2.items():
        add(2, parent, lvl)
    return {
        "cluster_means": spark.createDataFrame(means, "level int, parent int, feature string, mean double"),
        "cluster_axes": spark.createDataFrame(loads, "level int, parent int, axis int, feature string, loading double"),
        "cluster_centroids": spark.createDataFrame(
            cents, "level int, parent int, cluster int, leaf int, pc1 double, pc2 double, size bigint"),
    }


def model_from_tables(means: DataFrame, axes: DataFrame, centroids: DataFrame) -> ClusterModel:
    """Rebuild a ClusterModel from its stored tables (all tiny)."""
    m_rows, a_rows, c_rows = means.collect(), axes.collect(), centroids.collect()

    def level(lv: int, parent: int) -> Level:
        mm = {r["feature"]: r["mean"] for r in m_rows if r["level"] == lv and r["parent"] == parent}
        loads = {}
        for r in a_rows:
            if r["level"] == lv and r["parent"] == parent:
                loads.setdefault(r["axis"], {})[r["feature"]] = r["loading"]
        cs = sorted([r for r in c_rows if r["level"] == lv and r["parent"] == parent], key=lambda r: r["cluster"])
        ax = clustering.Axes(FEATURES, [mm[f] for f in FEATURES],
                             [[loads[a][f] for f in FEATURES] for a in sorted(loads)])
        return Level(ax, [[r["pc1"], r["pc2"]] for r in cs], [r["size"] for r in cs])

    parents = sorted({r["parent"] for r in c_rows if r["level"] == 2})
    l2 = {p: level(2, p) for p in parents}
    offsets, off = {}, 0
    for p in parents:
        offsets[p] = off
        off += len(l2[p].centers)
    return ClusterModel(level(1, 0), l2, offsets)


def assign_clusters(vectors: DataFrame, model: ClusterModel, id_col: str = "idx") -> DataFrame:
    """Nearest level-1 centroid of the projected vector, then nearest level-2
    centroid inside that cluster (ties to the smaller cluster number)."""
    l1 = model.level1
    p1 = l1.axes.project_exprs(["_p1", "_p2"])
    v = vectors.withColumns(p1)
    v = clustering.with_nearest(v, ["_p1", "_p2"], l1.centers, "level1").withColumn("level1", F.col("level1") + 1)
    l2_expr, leaf_expr = None, None
    for parent, lvl in model.level2.items():
        pe = lvl.axes.project_exprs(["_q1", "_q2"])
        near = _nearest_of(pe["_q1"], pe["_q2"], lvl.centers) + 1
        cond = F.col("level1") == parent
        l2_expr = F.when(cond, near) if l2_expr is None else l2_expr.when(cond, near)
    v = v.withColumn("level2", l2_expr)
    for parent in model.level2:
        cond = F.col("level1") == parent
        e = F.lit(model.leaf_offset[parent]) + F.col("level2")
        leaf_expr = F.when(cond, e) if leaf_expr is None else leaf_expr.when(cond, e)
    return v.select(F.col(id_col), F.col("level1").cast("int"), F.col("level2").cast("int"),
                    leaf_expr.cast("int").alias("leaf"))


def _nearest_of(x, y, centers):
    best, best_d = F.lit(0), None
    for i, (cx, cy) in enumerate(centers):
        d = F.pow(x - F.lit(float(cx)), 2) + F.pow(y - F.lit(float(cy)), 2)
        if best_d is None:
            best_d = d
        else:
            better = d < best_d
            best = F.when(better, F.lit(i)).otherwise(best)
            best_d = F.when(better, d).otherwise(best_d)
    return best


# --- ranking and profiles --------------------------------------------------------

def similar_dongs(features: DataFrame, k: int = 3) -> DataFrame:
    top = similarity.cosine_top_k(features, ID, FEATURES, features.withColumnRenamed(ID, "other_code"),
                                  "other_code", FEATURES, k, exclude_same=True)
    return top.select(F.col(ID).cast("bigint"), "rank", F.col("other_code").cast("bigint"), "cosine",
                      similarity.score_expr(F.col("cosine")).alias("score"))


def approx_similar_dongs(features: DataFrame, k: int = 3) -> DataFrame:
    return similarity.approx_cosine_top_k(features, ID, FEATURES, k).select(
        F.col(ID).cast("bigint"), "rank", F.col("other_code").cast("bigint"), "cosine")


def _by_answers(vectors: DataFrame, leaf: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Submissions with a key of their vector (and leaf cluster), and each such vector once."""
    keyed, keep = vectors.select("idx", F.array(*FEATURES).alias("_v")), []
    if leaf is not None:
        keyed, keep = keyed.join(leaf, "idx"), ["leaf"]
    keyed = keyed.withColumn("_vk", F.sha2(F.to_json(F.struct("_v", *keep)), 256))
    distinct = keyed.drop("idx").dropDuplicates(["_vk"]).select(
        "_vk", *keep, *[F.col("_v")[i].alias(f) for i, f in enumerate(FEATURES)])
    return keyed.select("idx", "_vk", *keep), distinct


def user_dong_matches(user_vecs: DataFrame, features: DataFrame, k: int = 3) -> DataFrame:
    """Top-k neighbourhoods per submission by cosine with the user's vector.

    Submissions with the same answers share one vector, so vectors are
    deduplicated before ranking and joined back to submissions after.
    """
    keyed, distinct_vecs = _by_answers(user_vecs)
    top = similarity.cosine_top_k(distinct_vecs, "_vk", FEATURES, features, ID, FEATURES, k)
    return keyed.join(top, "_vk").select(
        F.col("idx").cast("bigint"), "rank", F.col(ID).cast("bigint"), "cosine",
        similarity.score_expr(F.col("cosine")).alias("score"))


def dong_profile(features: DataFrame, k: int = 6) -> DataFrame:
    """Each neighbourhood's k strongest min-max scaled features beside the city mean."""
    scaled = stats.minmax_scale(features, FEATURES)
    means = scaled.agg(*[F.avg(c).alias(c) for c in FEATURES]).first()
    pairs = ", ".join(f"{i}, '{f}', {f}" for i, f in enumerate(FEATURES))
    long = scaled.select(ID, F.expr(f"stack({len(FEATURES)}, {pairs}) AS (pos, feature, value)"))
    mean_map = F.create_map(*[x for f in FEATURES for x in (F.lit(f), F.lit(float(means[f])))])
    w = Window.partitionBy(ID).orderBy(F.desc("value"), F.asc("pos"))
    return (long.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select(F.col(ID).cast("bigint"), F.col("rank").cast("int"), "feature", "value",
                    F.element_at(mean_map, F.col("feature")).alias("city_mean")))


def label_clusters(level2_rows: DataFrame, labels: DataFrame) -> DataFrame:
    lab = labels.select(F.col("km_cluster").alias("_leaf"), "title", "tags")
    return (level2_rows.join(lab, F.col("leaf") == F.col("_leaf"), "left")
            .select(F.col(ID).cast("bigint"), F.col("leaf").cast("int"), "title", "tags"))


def steady_numbers(shared: dict[tuple[int, int], int], leaves: list[int], numbers: range = range(1, 10)) -> dict[int, int]:
    """A label number for each leaf, all different, so that as many neighbourhoods as possible keep theirs.

    ``shared`` counts a leaf's neighbourhoods by the number they had before.  Leaves are numbered one after the other;
    for every set of used numbers only the best way to use them is carried on.
    """
    best = {frozenset(): (0, {})}
    for leaf in sorted(leaves):
        following = {}
        for used, (kept, chosen) in best.items():
            for number in numbers:
                total = kept + shared.get((leaf, number), 0)
                if number not in used and total > following.get(used | {number}, (-1,))[0]:
                    following[used | {number}] = (total, chosen | {leaf: number})
        best = following
    return max(best.values(), key=lambda way: way[0])[1]


def recommend(uvec: DataFrame, wvec: DataFrame, features: DataFrame,
              level2_rows: DataFrame, model: ClusterModel, labels: DataFrame, k: int = 3) -> DataFrame:
    """For each submission: the weighted vector picks a leaf cluster, the
    unweighted vector ranks that leaf's neighbourhoods; top k with the leaf's
    label and the neighbourhood's min-max profile.  ``uvec`` and ``wvec`` are
    the unweighted and weighted vectors (idx plus the 20 features)."""
    leaf = materialize(assign_clusters(wvec, model).select("idx", "leaf"))
    keyed, distinct_vecs = _by_answers(uvec, leaf)
    items = features.join(level2_rows.select(ID, "leaf"), ID)
    top = similarity.cosine_top_k(distinct_vecs, "_vk", FEATURES, items, ID, FEATURES, k, group="leaf")
    scaled = stats.minmax_scale(features, FEATURES).select(
        ID, F.struct(*[F.col(f) for f in FEATURES]).alias("profile"))
    lab = labels.select(F.col("km_cluster").alias("leaf"), "title", "tags")
    out = (keyed.join(top, "_vk")
           .join(scaled, ID, "left").join(lab, "leaf", "left"))
    return out.select(F.col("idx").cast("bigint"), F.col("rank").cast("int"), F.col(ID).cast("bigint"),
                      F.col("leaf").cast("int"), "cosine", similarity.score_expr(F.col("cosine")).alias("score"),
                      "title", "tags", "profile")


def elbow_curve(features: DataFrame, ks: range = range(1, 11), seed: int = 0,
                parallel: int = 4) -> list[tuple[int, float]]:
    """Clustering cost for each k; the fits are independent concurrent jobs."""
    features = materialize(features.select(*FEATURES))

    def cost(k: int) -> tuple[int, float]:
        if k == 1:
            return 1, clustering.total_sum_of_squares(features, FEATURES)
        return k, float(clustering.kmeans(features, FEATURES, k, seed=seed).cost)

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        return list(pool.map(cost, ks))
