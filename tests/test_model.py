"""Recommender steps checked against NumPy versions of their formulas, brute
force ranking, and clustering invariants."""

import math
import os

import numpy as np
import pandas as pd
import pytest

from townscope import jobs
from townscope.catalog import CAP_AND_LOG, CAP_ONLY, FEATURES, FLAG_FEATURES, SCORE_FEATURES
from townscope.operators import clustering
from townscope.plans import model


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, "sf0.01")


def _q(v, p):
    return float(np.quantile(np.asarray(v, dtype=float), p))


def test_feature_matrix_matches_numpy(spark, root):
    comp = jobs.composite_features(spark, root).toPandas()
    got = jobs.feature_matrix(spark, root).toPandas().set_index("admin_code").sort_index()
    comp = comp[comp.area_km2.notna() & (comp.area_km2 != 0)].set_index("admin_code").sort_index()
    assert list(got.index) == list(comp.index)
    for f in FEATURES:
        x = (comp[f] / comp.area_km2).to_numpy(dtype=float)
        if f in CAP_AND_LOG or f in CAP_ONLY:
            cap = _q(x, 0.95)
            x = np.where(x > cap, cap, x)
        if f in CAP_AND_LOG:
            x = np.log1p(x)
        iqr = _q(x, 0.75) - _q(x, 0.25)
        want = (x - _q(x, 0.5)) / (iqr if iqr != 0 else 1.0)
        np.testing.assert_allclose(got[f].to_numpy(), want, rtol=1e-9, atol=1e-12)


def _cos(a, b):
    na, nb = np.linalg.norm(a), np.linalg.norm(b)
    return 0.0 if na == 0 or nb == 0 else float(a @ b / (na * nb))


def test_similar_dongs_brute_force(spark, root):
    feats = jobs.feature_matrix(spark, root).toPandas()
    ids = feats.admin_code.to_numpy()
    X = feats[FEATURES].to_numpy(dtype=float)
    got = jobs.similar_dongs(spark, root).toPandas()
    for i, a in enumerate(ids):
        cands = sorted(((-round(_cos(X[i], X[j]), 12), ids[j]) for j in range(len(ids)) if ids[j] != a))[:3]
        mine = got[got.admin_code == a].sort_values("rank")
        assert list(mine.other_code) == [c for _, c in cands]
        np.testing.assert_allclose(mine.cosine.to_numpy(), [-c for c, _ in cands], rtol=1e-9, atol=1e-11)
        np.testing.assert_allclose(mine.score.to_numpy(),
                                   [round((-c + 1) / 2 * 100, 1) for c, _ in cands], atol=0.1 + 1e-9)


def test_approx_similar_dongs_recall(spark, root):
    exact = jobs.similar_dongs(spark, root).toPandas()
    approx = jobs.approx_similar_dongs(spark, root).toPandas()
    feats = jobs.feature_matrix(spark, root).toPandas().set_index("admin_code")
    want = set(zip(exact.admin_code, exact.other_code))
    have = set(zip(approx.admin_code, approx.other_code))
    assert len(want & have) >= 0.9 * len(want)
    kth = exact.groupby("admin_code").cosine.min()
    for r in approx.itertuples():
        c = _cos(feats.loc[r.admin_code, FEATURES].to_numpy(float), feats.loc[r.other_code, FEATURES].to_numpy(float))
        assert math.isclose(r.cosine, c, abs_tol=1e-9)
        assert r.cosine >= kth[r.admin_code] - 0.05
    assert not approx.duplicated(["admin_code", "other_code"]).any()


def test_user_dong_matches_brute_force(spark, root):
    enc = jobs.encode_preferences(spark, root).toPandas()
    vecs = enc.pivot(index="idx", columns="feature", values="value")[FEATURES]
    feats = jobs.feature_matrix(spark, root).toPandas()
    ids = feats.admin_code.to_numpy()
    X = feats[FEATURES].to_numpy(dtype=float)
    got = jobs.user_dong_matches(spark, root).toPandas()
    for idx in list(vecs.index)[:80]:
        u = vecs.loc[idx].to_numpy(dtype=float)
        cands = sorted((-round(_cos(u, X[j]), 12), ids[j]) for j in range(len(ids)))[:3]
        mine = got[got.idx == idx].sort_values("rank")
        assert list(mine.admin_code) == [c for _, c in cands]


def test_preference_encoding_and_weighting(spark):
    # Made-up form answers, including blanks, zeros and out-of-range scores.
    cols = ", ".join(f"{f} double" for f in FEATURES)
    rows = []
    answers = [None, 0.0, 1.0, 5.0, 2.5, 6.0, 3.0]
    for i, a in enumerate(answers):
        vals = [a if f in SCORE_FEATURES else (None if a is None else (1.0 if (a or 0) % 2 else 0.0))
                for f in FEATURES]
        rows.append((i, f"user{i % 3}", *vals))
    prefs = spark.createDataFrame(rows, f"idx long, username string, {cols}")
    anchors_rows = [(f, s, float(10 * j + s)) for j, f in enumerate(SCORE_FEATURES) for s in range(1, 6)]
    anchors_rows += [(f, lv, float(-10 * j - lv)) for j, f in enumerate(FLAG_FEATURES) for lv in (1, 2)]
    anchors = spark.createDataFrame(anchors_rows, "feature string, level int, value double")
    anchor = {(f, s): v for f, s, v in anchors_rows}
    enc = model.encode_preferences(prefs, anchors).toPandas()
    assert len(enc) == len(rows) * len(FEATURES)
    for r in enc.itertuples():
        a = answers[r.idx]
        if r.feature in SCORE_FEATURES:
            ok = a in (1.0, 2.0, 3.0, 4.0, 5.0)
            assert r.selected == ok
            assert r.value == (anchor[(r.feature, int(a))] if ok else 0.0)
        else:
            on = a is not None and (a % 2) != 0
            assert r.selected == on
            assert r.value == anchor[(r.feature, 2 if on else 1)]
    weights = spark.createDataFrame([("transportation", "교통", 0.5), ("transportation", "치안", None),
                                     ("safety", "교통", 0.25), ("safety", "건강", 0.25)],
                                    "feature string, related string, weight double")
    w = model.weight_preferences(model.encode_preferences(prefs, anchors), weights).toPandas()
    factor = {"transportation": 1.5, "safety": 1.5}
    for r in w.itertuples():
        f = factor.get(r.feature, 1.0)
        assert r.factor == f
        assert r.weighted == (r.value * f if r.selected else r.value)


def _local_minimum(points, labels):
    means = {c: points[labels == c].mean(axis=0) for c in np.unique(labels)}
    for p, c in zip(points, labels):
        own = np.sum((p - means[c]) ** 2)
        assert all(own <= np.sum((p - m) ** 2) + 1e-9 for m in means.values())


def test_cluster_levels_are_local_minima_and_numbered(spark, root):
    rows1 = jobs.cluster_level1(spark, root).toPandas()
    assert sorted(rows1.cluster.unique()) == [1, 2, 3, 4]
    _local_minimum(rows1[["pc1", "pc2"]].to_numpy(), rows1.cluster.to_numpy())
    sizes = rows1.groupby("cluster").admin_code.agg(["count", "min"])
    order = sorted(sizes.index, key=lambda c: (-sizes.loc[c, "count"], sizes.loc[c, "min"]))
    assert order == [1, 2, 3, 4]
    rows2 = jobs.cluster_level2(spark, root).toPandas()
    assert set(rows2.admin_code) == set(rows1.admin_code)
    merged = rows2.merge(rows1[["admin_code", "cluster"]], on="admin_code")
    assert (merged.level1 == merged.cluster).all()
    leaves = rows2.groupby(["level1", "level2"]).leaf.first().reset_index().sort_values(["level1", "level2"])
    assert list(leaves.leaf) == list(range(1, len(leaves) + 1))
    assert rows2[rows2.level1 == 4].level2.nunique() == 1


def test_planted_clusters_are_recovered(spark):
    rnd = np.random.default_rng(3)
    centres = rnd.normal(0, 20, size=(4, len(FEATURES)))
    rows = []
    for c in range(4):
        for i in range(25 + 5 * c):
            rows.append((c * 1000 + i, *[float(v) for v in centres[c] + rnd.normal(0, 0.1, len(FEATURES))]))
    df = spark.createDataFrame(rows, "admin_code long, " + ", ".join(f"{f} double" for f in FEATURES))
    lvl, out = model.cluster_level1(df)
    got = out.toPandas()
    got["planted"] = got.admin_code // 1000
    assert got.groupby("planted").cluster.nunique().max() == 1
    assert got.groupby("cluster").planted.nunique().max() == 1
    # Largest planted group (c = 3) is cluster 1.
    assert got[got.planted == 3].cluster.iloc[0] == 1


def test_assign_clusters_exact_for_a_fixed_model(spark):
    rnd = np.random.default_rng(5)
    d = len(FEATURES)

    def level(k):
        axes = np.linalg.qr(rnd.normal(size=(d, 2)))[0].T
        return model.Level(clustering.Axes(FEATURES, list(rnd.normal(size=d)), axes.tolist()),
                           rnd.normal(size=(k, 2)).tolist(), [1] * k)

    m = model.ClusterModel(level(4), {1: level(3), 2: level(3), 3: level(2), 4: level(1)},
                           {1: 0, 2: 3, 3: 6, 4: 8})
    vecs = rnd.normal(size=(50, d))
    df = spark.createDataFrame([(i, *map(float, v)) for i, v in enumerate(vecs)],
                               "idx long, " + ", ".join(f"{f} double" for f in FEATURES))
    got = model.assign_clusters(df, m).toPandas().set_index("idx")

    def nearest(lv, v):
        p = (np.asarray(v) - np.asarray(lv.axes.means)) @ np.asarray(lv.axes.loadings).T
        dist = [np.sum((p - np.asarray(c)) ** 2) for c in lv.centers]
        return int(np.argmin(dist)) + 1

    for i, v in enumerate(vecs):
        l1 = nearest(m.level1, v)
        l2 = nearest(m.level2[l1], v)
        assert (got.loc[i, "level1"], got.loc[i, "level2"], got.loc[i, "leaf"]) == (l1, l2, m.leaf_offset[l1] + l2)


def test_shape_profile_matches_numpy(spark, root):
    comp = jobs.composite_features(spark, root).toPandas()
    comp = comp[comp.area_km2.notna() & (comp.area_km2 != 0)]
    got = jobs.shape_profile(spark, root).toPandas().set_index("feature")
    for f in FEATURES:
        x = (comp[f] / comp.area_km2).to_numpy(float)
        m = x.mean()
        m2, m3, m4 = [np.mean((x - m) ** k) for k in (2, 3, 4)]
        assert got.loc[f, "n"] == len(x)
        if m2 == 0:
            assert pd.isna(got.loc[f, "skewness"]) and pd.isna(got.loc[f, "kurtosis"])
        else:
            assert math.isclose(got.loc[f, "skewness"], m3 / m2 ** 1.5, rel_tol=1e-6, abs_tol=1e-9)
            assert math.isclose(got.loc[f, "kurtosis"], m4 / m2 ** 2 - 3, rel_tol=1e-6, abs_tol=1e-9)


def test_elbow_costs(spark, root):
    feats = jobs.feature_matrix(spark, root).toPandas()[FEATURES].to_numpy(float)
    got = jobs.elbow_curve(spark, root).toPandas().set_index("k")
    total = float(np.sum((feats - feats.mean(axis=0)) ** 2))
    assert list(got.index) == list(range(1, 11))
    assert math.isclose(got.loc[1, "cost"], total, rel_tol=1e-9)
    assert (got.cost <= total * (1 + 1e-9)).all()


def test_dong_profile_matches_numpy(spark, root):
    feats = jobs.feature_matrix(spark, root).toPandas()
    X = feats[FEATURES].to_numpy(float)
    lo, hi = X.min(axis=0), X.max(axis=0)
    span = np.where(hi > lo, hi - lo, 1.0)
    S = np.where(hi > lo, (X - lo) / span, 0.0)
    means = S.mean(axis=0)
    got = jobs.dong_profile(spark, root).toPandas()
    for i, a in enumerate(feats.admin_code):
        order = sorted(range(len(FEATURES)), key=lambda j: (-S[i, j], j))[:6]
        mine = got[got.admin_code == a].sort_values("rank")
        assert list(mine.feature) == [FEATURES[j] for j in order]
        np.testing.assert_allclose(mine.value, [S[i, j] for j in order], rtol=1e-9, atol=1e-12)
        np.testing.assert_allclose(mine.city_mean, [means[j] for j in order], rtol=1e-9, atol=1e-12)


def test_preference_vectors_equal_encoded_and_weighted_rows(spark, root):
    from townscope.pipeline import day_pipeline
    from townscope.sources.tables import Tables
    t = Tables(spark, root)
    p = day_pipeline(t)
    anchors = model.anchor_values(p.anchors)
    for weighted in (False, True):
        long = (p.weighted.select("idx", "feature", "weighted") if weighted
                else p.encoded.select("idx", "feature", "value"))
        want = long.toPandas().pivot(index="idx", columns="feature",
                                     values="weighted" if weighted else "value")[FEATURES].sort_index()
        got = model.preference_vectors(t.preferences, anchors,
                                       model.factor_values(t.weights) if weighted else None)
        got = got.toPandas().set_index("idx").sort_index()[FEATURES]
        np.testing.assert_allclose(got.to_numpy(), want.to_numpy(), rtol=1e-12, atol=0)


def test_inverted_features_are_negated(spark):
    rows = [(i, *[float((i * (j + 3)) % 11) for j in range(len(FEATURES))], 1.0 + i % 3) for i in range(40)]
    schema = "admin_code long, " + ", ".join(f"{f} double" for f in FEATURES) + ", area_km2 double"
    comp = spark.createDataFrame(rows, schema)
    plain, _ = model.feature_matrix(comp)
    flipped, scaling = model.feature_matrix(comp, inverted=("noise_vibration_num",))
    a = plain.toPandas().set_index("admin_code").sort_index()
    b = flipped.toPandas().set_index("admin_code").sort_index()
    np.testing.assert_allclose(b.noise_vibration_num, -a.noise_vibration_num)
    np.testing.assert_allclose(b.transportation, a.transportation)
    assert scaling.inverted == ("noise_vibration_num",)
