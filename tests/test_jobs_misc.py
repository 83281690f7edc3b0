"""Remaining jobs: anchors, served coordinates, model storage and the
resumable daily refresh."""

import decimal
import os

import numpy as np
import pytest

from townscope import jobs
from townscope.catalog import FEATURES, FLAG_FEATURES, SCORE_FEATURES


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, "sf0.01")


def test_preference_anchors_match_numpy(spark, root):
    feats = jobs.feature_matrix(spark, root).toPandas()
    got = {(r.feature, r.level): r.value for r in jobs.preference_anchors(spark, root).collect()}
    for f in SCORE_FEATURES:
        x = feats[f].to_numpy(float)
        for s in range(1, 6):
            p = 0.2 * (s - 1)
            want = (np.quantile(x, p) + np.quantile(x, min(p + 0.2, 1.0))) / 2
            assert abs(got[(f, s)] - want) <= 1e-9 * max(1.0, abs(want))
    for f in FLAG_FEATURES:
        x = feats[f].to_numpy(float)
        assert abs(got[(f, 1)] - np.quantile(x, 0.25)) <= 1e-9 * max(1.0, abs(np.quantile(x, 0.25)))
        assert abs(got[(f, 2)] - np.quantile(x, 0.75)) <= 1e-9 * max(1.0, abs(np.quantile(x, 0.75)))
    assert len(got) == 5 * len(SCORE_FEATURES) + 2 * len(FLAG_FEATURES)


def test_served_coordinates_round_half_away_from_zero(spark, root):
    served = jobs.build_serving_facilities(spark, root).toPandas()
    marts = jobs.build_facility_marts(spark, root).toPandas()
    assert len(served) == len(marts)
    assert set(served.std_day) == {str(marts.std_day.iloc[0])}
    lon_m = sorted(marts.lon.dropna().astype(float))
    lon_s = sorted(float(v) for v in served.lon.dropna())
    assert len(lon_m) == len(lon_s)
    for a, b in zip(lon_m, lon_s):
        q = decimal.Decimal(repr(a)).quantize(decimal.Decimal("1e-7"), rounding=decimal.ROUND_HALF_UP)
        assert abs(float(q) - b) < 1e-12


def test_fit_recommender_model_stores_every_table(spark, root):
    index = {r.model_table: r.rows for r in jobs.fit_recommender_model(spark, root).collect()}
    assert index["scaling"] == len(FEATURES)
    assert index["anchors"] == 5 * len(SCORE_FEATURES) + 2 * len(FLAG_FEATURES)
    sizes = jobs.cluster_level1(spark, root).groupBy("cluster").count().collect()
    ks = {1: 3, 2: 3, 3: 2, 4: 1}
    assert index["cluster_centroids"] == 4 + sum(min(ks[r["cluster"]], r["count"]) for r in sizes)
    assert index["cluster_means"] == len(FEATURES) * 5
    assert index["cluster_axes"] == len(FEATURES) * 2 * 5
    assert index["leaf_labels"] == jobs.feature_matrix(spark, root).count()


def test_refresh_runs_every_step_once_and_resumes(spark, data_root):
    small = os.path.join(data_root, "sf0.001")
    first = jobs.refresh_facility_snapshot(spark, small).collect()
    steps = [r.step for r in first]
    assert sorted(steps) == sorted(name for name, _ in jobs.REFRESH_STEPS)
    again = jobs.refresh_facility_snapshot(spark, small).collect()
    assert sorted(r.step for r in again) == sorted(steps)
