"""Reverse geocoding against brute force, and stable facility codes.

Coordinates and names are made up for the test.
"""

import math
import random

from pyspark.sql import functions as F

from townscope.functions.geo import EARTH_RADIUS_M, angular_radius_deg
from townscope.operators.gazetteer import nearest_point
from townscope.operators.keys import with_row_code


def _hav(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    dp, dl = math.radians(lat2 - lat1), math.radians(lon2 - lon1)
    a = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(a))


def _gazetteer(spark, pts):
    rows = [(i, f"addr {i}", f"gu{i % 3}", f"dong{i % 5}", None, None, lat, lon) for i, (lat, lon) in pts]
    return spark.createDataFrame(rows, "id long, road_address string, gu string, dong string, road_gu string, "
                                       "road_dong string, lat double, lon double")


def test_nearest_point_equals_brute_force(spark):
    rnd = random.Random(7)
    base_lat, base_lon = 37.5, 127.0
    gaz = [(i, (base_lat + rnd.uniform(-0.01, 0.01), base_lon + rnd.uniform(-0.01, 0.01))) for i in range(1, 400)]
    r = angular_radius_deg(200.0)
    # Two points at exactly the same place (tie broken by the smaller id) and a
    # query sitting just across a grid boundary from its nearest point.
    gaz += [(1000, (base_lat + 0.02, base_lon + 0.02)), (999, (base_lat + 0.02, base_lon + 0.02))]
    edge_lat = math.floor(base_lat / r) * r
    gaz += [(2000, (edge_lat - 1e-7, base_lon + 0.03))]
    queries = [(base_lat + rnd.uniform(-0.012, 0.012), base_lon + rnd.uniform(-0.012, 0.012)) for _ in range(300)]
    queries += [(base_lat + 0.02, base_lon + 0.02), (edge_lat + 1e-7, base_lon + 0.03), (base_lat + 1.0, base_lon)]
    qdf = spark.createDataFrame(queries, "lat double, lon double")
    got = {(row["lat"], row["lon"]): (row["gazetteer_id"], row["distance_m"])
           for row in nearest_point(qdf, _gazetteer(spark, gaz), 200.0).collect()}
    want = {}
    for lat, lon in set(queries):
        best = min(((_hav(lat, lon, g[0], g[1]), i) for i, g in gaz), default=None)
        if best and best[0] <= 200.0:
            want[(lat, lon)] = (best[1], best[0])
    assert set(got) == set(want)
    for k, (gid, dist) in want.items():
        assert got[k][0] == gid
        assert math.isclose(got[k][1], dist, rel_tol=1e-9, abs_tol=1e-6)
    assert want[(base_lat + 0.02, base_lon + 0.02)][0] == 999


def test_nearest_point_has_no_cross_join(spark):
    qdf = spark.createDataFrame([(37.5, 127.0)], "lat double, lon double")
    plan = nearest_point(qdf, _gazetteer(spark, [(1, (37.5, 127.0))]), 200.0)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_nearest_point_never_sorts_the_pairs_of_a_crowded_cell(spark):
    queries = spark.createDataFrame([(37.5 + n * 1e-6, 127.0) for n in range(50)], "lat double, lon double")
    crowd = _gazetteer(spark, [(i, (37.5 + i * 1e-6, 127.0001)) for i in range(50)])
    found = nearest_point(queries, crowd, 200.0)
    above_joins = found._jdf.queryExecution().executedPlan().toString().split("Join")[0]
    assert "Aggregate" not in above_joins and "Sort " not in above_joins
    assert sorted(r["gazetteer_id"] for r in found.collect()) == list(range(50))


def test_row_codes_unique_and_stable_across_partitioning(spark):
    # Made-up facility rows with exact copies and a null column.
    rows = [("k1", "CAFE", "a"), ("k1", "CAFE", "a"), ("k1", "CAFE", "a"), ("k2", "CAFE", None),
            ("k2", "CAFE", None), ("k3", "GYM", "b")] * 5
    df = spark.createDataFrame(rows, "src_key string, kind string, name string")
    one = with_row_code(df.coalesce(1), "code").collect()
    many = with_row_code(df.repartition(7), "code").collect()
    again = with_row_code(df.repartition(3, "name"), "code").collect()
    assert len({r["code"] for r in one}) == len(rows)
    assert all(r["code"] for r in one)
    as_set = lambda rs: sorted((r["src_key"], r["kind"], str(r["name"]), r["code"]) for r in rs)
    assert as_set(one) == as_set(many) == as_set(again)


def test_row_codes_split_large_copy_groups_into_chunks(spark):
    df = spark.createDataFrame([("k", "CAFE")] * 7 + [("j", "GYM")], "src_key string, kind string")
    codes = with_row_code(df, "code", chunk_rows=2).collect()
    ranks = sorted(int(r["code"].rsplit("-", 1)[1]) for r in codes if r["src_key"] == "k")
    assert ranks == list(range(1, 8))
    assert len({r["code"] for r in codes}) == 8
