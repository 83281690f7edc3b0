"""Page views, feedback, distances, opening hours, mistyped addresses and publishing, compared with plain versions."""

import json
import math
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from townscope import jobs
from townscope.catalog import HOUR_DAYS
from townscope.operators import typos
from townscope.plans import access
from townscope.session import table_path
from townscope.sources import sinks

VIEWS = "user string, gu string, dong string, ts long"


def scored_by_pairs(seen: set[tuple]) -> list[tuple]:
    who = {d: {u for u, e in seen if e == d} for d in range(40)}
    expected = []
    for user in sorted({u for u, _ in seen}):
        mine = [d for u, d in seen if u == user]
        scores = {b: round(sum(len(who[a] & who[b]) / math.sqrt(len(who[a]) * len(who[b])) for a in mine), 9)
                  for b in who if b not in mine and who[b]}
        best = sorted((-s, b) for b, s in scores.items() if s > 0)[:3]
        expected += [(user, rank, f"d{b:02}", -s) for rank, (s, b) in enumerate(best, 1)]
    return expected


def metres(a, b, c, d) -> float:
    a, b, c, d = map(math.radians, (a, b, c, d))
    h = math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2
    return 2 * 6371008.8 * math.asin(math.sqrt(h))


def test_nearest_facility_equals_comparing_all(spark):
    rng = random.Random(3)
    centres = [(i, 37 + rng.random(), 127 + rng.random()) for i in range(40)] + [(90, -16.5, 179.999), (91, 0.001, 0.001)]
    places = [(k, 35 + 4 * rng.random(), 125 + 4 * rng.random(), i, f"n{i}") for i, k in enumerate("AAAAAAAAABBBC" * 30)]
    places += [("D", 51.5, -0.1, 7, None), ("E", -16.5, -179.999, 8, "across the date line"), ("A", 0.0, 127.0, 1, "no place"),
               ("A", float("nan"), 127.0, 1, None), ("A", None, None, 1, None), ("F", 0.0, 0.0, 1, "only without a place")]
    dongs = spark.createDataFrame(centres, "dong_code long, lat double, lon double")
    facilities = spark.createDataFrame(places + places[:50], "kind string, lat double, lon double, dong_code long, name string")
    found = {(r["dong_code"], r["kind"]): r for r in access.nearest_facilities(dongs, facilities).collect()}
    usable = [p for p in places if p[1] and p[2] and p[1] == p[1]]
    assert len(found) == len(centres) * len({p[0] for p in usable})
    for code, lat, lon in centres:
        for kind in {p[0] for p in usable}:
            least = min(metres(lat, lon, p[1], p[2]) for p in usable if p[0] == kind)
            row = found[code, kind]
            assert row["distance_m"] == pytest.approx(least, rel=1e-9, abs=1e-6)
            assert any(p[3] == row["facility_dong_code"] and p[4] == row["name"] for p in usable if p[0] == kind)
    assert access.nearest_facilities(dongs, facilities.limit(0)).count() == 0


def test_copies_of_centres_are_never_gathered_to_be_broadcast(spark):
    waiting = spark.createDataFrame([(1, 37.5, 127.0, "A")], "dong_code long, c_lat double, c_lon double, kind string")
    places = spark.createDataFrame([("A", 37.5, 127.001, (1, "a"))], "kind string, lat double, lon double, "
                                   "place struct<facility_dong_code: long, name: string>")
    near = access.within_ring(waiting, places, 500.0, False)
    assert "Broadcast" not in near._jdf.queryExecution().executedPlan().toString() and near.count() == 1


def test_open_hours_equal_checking_every_place_in_every_hour(spark):
    rng = random.Random(4)
    times = ["0830", "1730", "0000", "2400", "2359", "0900", "0901", "1800", "930", " 900", "ABCD", "", None, "2630", "0900\n"]
    hours = [(rng.choice([1, 2]), rng.choice(["HOSPITAL", "PHARMACY"]), *rng.choices(times, k=16)) for _ in range(300)]
    columns = [f"{e}_{d}" for d in HOUR_DAYS for e in ("start", "end")]
    table = spark.createDataFrame(hours, "dong_code long, kind string, " + ", ".join(f"{c} string" for c in columns))
    dongs = spark.createDataFrame([(1, "g", "a"), (2, "g", "b"), (3, "g", "c")], "dong_code long, gu string, dong string")
    expected = Counter()
    for code, kind, *row in hours:
        for n, day in enumerate(HOUR_DAYS):
            start, end = row[2 * n], row[2 * n + 1]
            if all(t is not None and len(t) == 4 and t.isdigit() for t in (start, end)):
                end = 2400 if int(end) <= int(start) else int(end)
                for hour in range(24):
                    expected[code, day, hour, kind] += int(start) <= hour * 100 < end
    rows = access.open_medical_care(dongs, table).collect()
    assert len(rows) == 3 * 8 * 24
    for r in rows:
        place = (r["dong_code"], r["day"], r["hour"])
        assert (r["hospitals"], r["pharmacies"]) == (expected[*place, "HOSPITAL"], expected[*place, "PHARMACY"])


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def test_mistyped_addresses_equal_comparing_all(spark):
    rng = random.Random(5)
    roads = [f"서울시 {a}구 {b}{c}로" for a in "가나" for b in "다라마" for c in "바사아"] + ["x" * 60, ""]
    known = [(i, f"{rng.choice(roads)} {rng.randrange(1, 6)}".strip(), float(i), 1.0) for i in range(150)]
    keys = set()
    for _ in range(200):
        text = list(rng.choice(known)[1])
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(text) + 1)
            text[at : at + rng.randrange(2)] = rng.choice(["", "가", " ", "9"])
        keys.add("".join(text))
    gazetteer = spark.createDataFrame(known, "id long, road_address string, lat double, lon double")
    found = {r["addr_key"]: r for r in typos.correct_addresses(
        spark.createDataFrame([(k,) for k in keys], "addr_key string"), gazetteer).collect()}
    assert set(found) == keys
    for key, row in found.items():
        near = {a: edits(key, a) for _, a, *_ in known if a.split(" ")[-1] == key.split(" ")[-1] and edits(key, a) <= 2}
        least = min(near.values(), default=None)
        best = [a for a, d in near.items() if d == least]
        assert (row["distance"], row["candidates"]) == (least, len(best)), key
        meant = min((p for p in known if [p[1]] == best), default=(None, None, None, None))
        assert (row["gazetteer_id"], row["road_address"], row["lat"], row["lon"]) == meant


def test_published_tables_switch_together(spark, monkeypatch):
    shop = sinks.Publication(spark, table_path(spark, "switch-test"))
    with pytest.raises(LookupError):
        shop.read("counts")
    first, second = (spark.createDataFrame([(d, i) for i in range(3)], "day string, idx long") for d in ("one", "two"))
    import datetime as dt
    monday, tuesday = dt.date(2026, 1, 5), dt.date(2026, 1, 6)

    def state():
        return {n: sorted(shop.read(n).collect()) for n in ("counts", "recommendations")}

    rows = shop.switch(monday, {"counts": first, "recommendations": first.union(first)}, {"recommendations": "idx"}, {"counts"})
    assert sorted((r["published_table"], r["entries"]) for r in rows.collect()) == [("counts", 3), ("recommendations", 3)]
    before = state()
    broken = second.withColumn("idx", F.raise_error(F.lit("made up for the test")).cast("long"))
    with pytest.raises(Exception, match="made up for the test"):
        shop.switch(tuesday, {"counts": second, "recommendations": broken}, {}, {"counts"})
    assert state() == before
    for _ in range(2):
        shop.switch(tuesday, {"counts": second, "recommendations": second.limit(0)}, {}, {"counts"})
    assert sorted(shop.read("counts").collect()) == sorted(second.collect()) and shop.read("recommendations").count() == 0
    assert sorted(shop.read("counts", monday).collect()) == sorted(first.collect())
    with pytest.raises(LookupError):
        shop.read("recommendations", monday)
    assert shop.manifest().count() == 3


def test_published_day_matches_its_jobs_and_is_not_ingested_again(spark, data_root, monkeypatch):
    root = os.path.join(data_root, "sf0.001")
    rows = {r["published_table"]: r["entries"] for r in jobs.publish_serving_day(spark, root).collect()}
    assert rows == {"counts": jobs.build_serving_counts(spark, root).count(),
                    "facilities": jobs.build_serving_facilities(spark, root).count(),
                    "centres": jobs.build_dong_coords(spark, root).count(),
                    "recommendations": spark.read.parquet(f"{root}/preferences.parquet").count()}
    served = jobs.served_tables(spark, root)
    assert {n: served.read(n).count() for n in ("counts", "facilities", "centres")} == {n: rows[n] for n in rows if n[0] != "r"}
    from townscope import pipeline
    monkeypatch.setattr(pipeline, "_CACHE", {})
    monkeypatch.setattr(pipeline.DayPipeline, "_ingest", lambda *_: pytest.fail("ingested again"))
    assert json.dumps(rows) == json.dumps({r["published_table"]: r["entries"] for r in jobs.publish_serving_day(spark, root).collect()})
