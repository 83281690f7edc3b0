"""Streams equal their batch results and restart cleanly; warehouse writes
round-trip and are idempotent."""

import json
import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from townscope import jobs
from townscope.plans import warehouse


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, "sf0.01")


def _log(spark, root):
    return spark.read.parquet(os.path.join(root, "request_log.parquet"))


def test_session_events_and_replay_match_batch(spark, root):
    got = jobs.session_events(spark, root).toPandas()
    raw = _log(spark, root).toPandas()
    want = []
    for r in raw.itertuples():
        try:
            v = json.loads(r.value)
        except ValueError:
            continue
        if isinstance(v, dict) and v.get("session_id") not in (None, "None"):
            want.append((r.partition, r.offset, v["user"], v["url"], v["session_id"], v["timestamp"]))
    assert len(got) == len(want)
    got_keys = sorted(zip(got.partition, got.offset, got.user, got.url, got.session_id,
                          got.ts.astype("int64") // 10**9))
    assert got_keys == sorted(want)
    replay = jobs.replay_session_events(spark, root).toPandas()
    again = jobs.replay_session_events(spark, root).toPandas()
    cols = ["user", "url", "session_id", "ts"]
    as_rows = lambda df: sorted(map(tuple, df[cols].astype(str).to_numpy().tolist()))
    assert as_rows(replay) == as_rows(got) == as_rows(again)


def test_live_popularity_equals_batch_count(spark, root):
    got = jobs.live_dong_popularity(spark, root).toPandas()
    raw = _log(spark, root).toPandas()
    seen, counts = set(), {}
    for value in raw.value:
        if value in seen:
            continue
        seen.add(value)
        try:
            v = json.loads(value)
        except ValueError:
            continue
        p = v.get("parameter") or {} if isinstance(v, dict) else {}
        if isinstance(v, dict) and v.get("url") == "/dongDetail" and p.get("gu") and p.get("dong"):
            hour = pd.Timestamp(v["timestamp"] // 3600 * 3600, unit="s")
            k = (hour, p["gu"][0], p["dong"][0])
            counts[k] = counts.get(k, 0) + 1
    have = {(pd.Timestamp(r.window_start), r.gu, r.dong): r.views for r in got.itertuples()}
    assert have == counts


def test_read_log_archive_types_and_corrupt_rows(spark, root):
    got = jobs.read_log_archive(spark, root)
    total = _log(spark, root).count()
    assert got.count() == total
    corrupt = got.where(F.col("corrupt").isNotNull())
    assert corrupt.where(F.col("url").isNotNull() | F.col("ts").isNotNull()).count() == 0
    ok = got.where(F.col("corrupt").isNull())
    assert ok.where(F.col("ts").isNull()).count() == 0


def test_hours_split_and_rejoin_round_trip(spark, root):
    mart = jobs.build_hours_mart(spark, root).toPandas()
    core = jobs.ingest_hours_facilities(spark, root).toPandas()
    assert len(mart) == len(core)
    assert mart.facility_code.is_unique and set(mart.facility_code) == set(core.facility_code)
    # Hospital hours survive the split: compare with the raw hours struct.
    from townscope.pipeline import day_pipeline
    from townscope.sources.tables import Tables
    wide = day_pipeline(Tables(spark, root)).hours_wide.toPandas().set_index("facility_code")
    hours = [c for c in mart.columns if c.startswith(("start_", "end_"))]
    for r in mart.itertuples():
        for h in hours:
            a, b = getattr(r, h), wide.loc[r.facility_code, h]
            assert (pd.isna(a) and pd.isna(b)) or a == b


def test_history_and_serving_upserts_are_idempotent(spark, root):
    first = jobs.count_matrix_history(spark, root).toPandas()
    second = jobs.count_matrix_history(spark, root).toPandas()
    assert not second.duplicated(["std_day", "dong_code"]).any()
    key = ["std_day", "dong_code"]
    pd.testing.assert_frame_equal(first.sort_values(key).reset_index(drop=True),
                                  second.sort_values(key).reset_index(drop=True))
    a = jobs.build_serving_counts(spark, root).toPandas()
    b = jobs.build_serving_counts(spark, root).toPandas()
    assert len(a) == len(b) and not b.duplicated(["std_day", "dong_code"]).any()


def test_history_rows_match_the_day_matrix(spark, root):
    hist = jobs.count_matrix_history(spark, root).toPandas()
    day = jobs.build_count_matrix(spark, root).toPandas()
    d = day.std_day.iloc[0]
    h = hist[hist.std_day == d].set_index("dong_code").sort_index()
    m = day.set_index("dong_code").sort_index()
    assert list(h.index) == list(m.index)
    facility_cols = [c for c in m.columns if c.endswith("_num") and c != "noise_vibration_num"]
    assert (h.facility_rows == m[facility_cols].sum(axis=1)).all()
    assert (h.cafe_num == m.cafe_num).all()


def test_location_dimension_rejects_repeated_keys(spark):
    # Made-up dimension rows with a repeated (gu, dong) pair.
    rows = [(1, 1, "도", 10, "구", 100, "동", 0.0, 0.0), (2, 1, "도", 10, "구", 101, "동", 0.0, 0.0)]
    df = spark.createDataFrame(rows, "loc_idx long, si_do_code long, si_do string, gu_code long, gu string, "
                                     "dong_code long, dong string, lat double, lon double")
    with pytest.raises(warehouse.KeyViolation):
        warehouse.validated_location_dimension(df)


def test_approx_quantiles_within_rank_error(spark, root):
    from townscope.plans import matrix
    from townscope.sources.tables import Tables
    t = Tables(spark, root)
    days = sorted(r[0] for r in t.facilities.select("std_day").distinct().collect())
    m = matrix.count_matrix(t, days).toPandas()
    got = jobs.approx_column_quantiles(spark, root).toPandas()
    for r in got.itertuples():
        v = m[r.measure].dropna().sort_values().to_numpy()
        n = len(v)
        lo = (v < r.value).sum() + 1
        hi = (v <= r.value).sum()
        assert hi >= lo, (r.measure, r.value)
        best = min(abs(rank - r.p * n) for rank in (lo, hi, min(max(round(r.p * n), lo), hi)))
        assert best <= 0.01 * n, (r.measure, r.p, r.value)


def test_facility_listing_lists_are_parallel_and_ordered(spark, root):
    got = jobs.facility_listing(spark, root).toPandas()
    served = jobs.build_serving_facilities(spark, root).toPandas()
    assert got.names.map(len).sum() == len(served)
    for r in got.itertuples():
        assert len(r.names) == len(r.lats) == len(r.lons)
        names = [n for n in r.names if n is not None]
        assert names == sorted(names, reverse=True)
        assert all(n is not None for n in r.names[:len(names)])


def test_recommendations_come_from_the_users_leaf(spark, root):
    rec = jobs.recommend_for_users(spark, root).toPandas()
    leaves = jobs.assign_user_clusters(spark, root).toPandas().set_index("idx")
    rows2 = jobs.cluster_level2(spark, root).toPandas().set_index("admin_code")
    for r in rec.itertuples():
        assert leaves.loc[r.idx, "leaf"] == r.leaf == rows2.loc[r.admin_code, "leaf"]
    per_user = rec.groupby("idx").admin_code.count()
    leaf_sizes = rows2.groupby("leaf").size()
    for idx, n in per_user.items():
        assert n == min(3, leaf_sizes[leaves.loc[idx, "leaf"]])
    labels = jobs.label_clusters(spark, root).toPandas()
    assert labels.title.notna().all()


def test_facility_changes_brute_force(spark):
    from townscope.plans.history import facility_changes
    import datetime as dt
    d1, d2, d3 = dt.date(2026, 1, 5), dt.date(2026, 2, 4), dt.date(2026, 3, 6)
    # Made-up located rows: a facility that stays, one that moves, one that
    # closes, one that opens, a duplicate row and a row without a key.
    rows = [(d1, "CAFE", "a", 1), (d2, "CAFE", "a", 1), (d3, "CAFE", "a", 1),
            (d1, "CAFE", "b", 1), (d2, "CAFE", "b", 2),
            (d1, "GYM", "c", 2),
            (d2, "GYM", "d", 2), (d2, "GYM", "d", 2), (d3, "GYM", "d", 2),
            (d3, "GYM", None, 2)]
    df = spark.createDataFrame(rows, "std_day date, kind string, src_key string, dong_code long")
    got = {(r.std_day, r.kind, r.dong_code): (r.facilities, r.opened, r.closed)
           for r in facility_changes(df, [d1, d2, d3]).collect()}
    assert got == {
        (d1, "CAFE", 1): (2, None, None), (d1, "GYM", 2): (1, None, None),
        (d2, "CAFE", 1): (1, 0, 0), (d2, "CAFE", 2): (1, 0, 0), (d2, "GYM", 2): (1, 1, 1),
        (d3, "CAFE", 1): (1, 0, 0), (d3, "CAFE", 2): (0, 0, 1), (d3, "GYM", 2): (1, 0, 0),
    }


def test_popularity_ranking_from_live_counts(spark, root):
    live = jobs.live_dong_popularity(spark, root).toPandas()
    got = jobs.popularity_ranking(spark, root).toPandas()
    live["day"] = pd.to_datetime(live.window_start).dt.date
    daily = live.groupby(["day", "gu", "dong"]).views.sum().reset_index()
    for day, g in daily.groupby("day"):
        want = g.sort_values(["views", "gu", "dong"], ascending=[False, True, True]).head(10)
        mine = got[got.day == day].sort_values("rank")
        assert list(zip(mine.gu, mine.dong, mine.views)) == list(zip(want.gu, want.dong, want.views))


def test_history_rebuilds_only_changed_days(spark, data_root):
    import shutil
    src = os.path.join(data_root, "sf0.001")
    copy = tempfile.mkdtemp(prefix="tables-")
    for name in os.listdir(src):
        if name.endswith(".parquet"):
            shutil.copy(os.path.join(src, name), os.path.join(copy, name))
    before = jobs.count_matrix_history(spark, copy).toPandas()
    fac = spark.read.parquet(os.path.join(copy, "facilities.parquet"))
    first_day = before.std_day.min()
    # A made-up late copy of one café row on the first day, with a new key.
    extra = (fac.where((F.col("kind") == "CAFE") & (F.col("std_day") == F.lit(str(first_day)).cast("date")))
             .limit(1).withColumn("src_key", F.lit("extra-cafe")))
    changed = fac.unionByName(extra).toPandas()
    out = os.path.join(copy, "facilities.parquet")
    os.remove(out)
    spark.createDataFrame(changed, fac.schema).coalesce(1).write.parquet(out + ".dir")
    part = [f for f in os.listdir(out + ".dir") if f.endswith(".parquet")][0]
    shutil.move(os.path.join(out + ".dir", part), out)
    after = jobs.count_matrix_history(spark, copy).toPandas()
    key = ["std_day", "dong_code"]
    merged = before.merge(after, on=key, suffixes=("_b", "_a"))
    assert len(merged) == len(before) == len(after)
    diff = merged[merged.facility_rows_a != merged.facility_rows_b]
    assert set(diff.std_day) <= {first_day}
    assert (diff.facility_rows_a - diff.facility_rows_b).sum() in (0, 1)
