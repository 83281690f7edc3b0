"""Facility versions, steady cluster numbers and the monthly backtest, compared with plain versions."""

import datetime as dt
import itertools
import os
import random
from collections import Counter

from pyspark.sql import functions as F

from townscope import jobs
from townscope.plans import history, model

DAYS = [dt.date(2026, month, 5) for month in range(1, 8)]
MART = ("kind string, cate_code string, src_key string, name string, add_str string, lat double, lon double, "
        "dong_code long, std_day date")


def plain_versions(snapshots: dict) -> list:
    """Versions by walking through the days."""
    days, found = sorted(snapshots), []
    for record in {r for rows in snapshots.values() for r in rows}:
        start, copies = None, 0
        for i, day in enumerate(days + [None]):
            now = snapshots[day][record] if day else 0
            if now != copies:
                if copies:
                    found.append((*record, copies, start, days[i - 1]))
                start, copies = day, now
    return sorted(found, key=str)


def test_versions_after_each_change_equal_building_all_days(spark):
    rng = random.Random(7)
    records = [("A", None, f"k{i % 5}", rng.choice([None, "", "x"]), None, rng.choice([None, 1.5]), 2.0, i) for i in range(12)]

    def snapshot():
        return Counter(rng.choices(records, k=14))

    snapshots, stored = {}, None
    changes = [{d: snapshot() for d in DAYS[1:4]}, {DAYS[6]: snapshot()}, {DAYS[5]: snapshot(), DAYS[0]: snapshot()},
               {DAYS[2]: None}, {DAYS[6]: None, DAYS[3]: snapshot()}, {DAYS[0]: None}]
    for change in changes:
        snapshots = {d: s for d, s in (snapshots | change).items() if s is not None}
        rows = [(*r, d) for d, s in change.items() if s for r in s.elements()]
        found, redone = history.updated_versions(stored, spark.createDataFrame(rows, MART), sorted(snapshots), sorted(change))
        columns = [*history.RECORD, "copies", "first_day", "last_day"]
        new = [tuple(r) for r in found.select(columns).collect()]
        assert {r[-1] for r in new} <= set(redone)
        old = [] if stored is None else [tuple(r) for r in stored.select(columns).collect()]
        now = new + [r for r in old if r[-1] in snapshots and r[-1] not in redone]
        assert sorted(now, key=str) == plain_versions(snapshots)
        stored = spark.createDataFrame(now, MART.replace("std_day date", "copies long, first_day date, last_day date"))


def test_stored_history_gives_back_every_day(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    found = jobs.facility_history(spark, root)
    days = sorted(r[0] for r in spark.read.parquet(f"{root}/facilities.parquet").select("std_day").distinct().collect())
    last = found.where(F.lit(days[-1]).between(F.col("first_day"), F.col("last_day")))
    mart = jobs.build_facility_marts(spark, root).groupBy(*history.RECORD).agg(F.count(F.lit(1)).alias("copies"))
    expected = Counter(map(tuple, mart.collect()))
    assert Counter(map(tuple, last.select(*history.RECORD, "copies").collect())) == expected
    assert Counter(found.collect()) == Counter(jobs.facility_history(spark, root).collect())


def test_numbers_keep_as_many_neighbourhoods_as_trying_all_ways():
    rng = random.Random(8)
    for leaves in (1, 3, 6):
        shared = {(leaf, n): rng.randrange(9) for leaf in range(1, leaves + 1) for n in range(1, 7) if rng.random() < 0.7}
        numbers = model.steady_numbers(shared, list(range(1, leaves + 1)), range(1, 7))
        assert len(set(numbers.values())) == leaves
        kept = sum(shared.get(pair, 0) for pair in numbers.items())
        ways = itertools.permutations(range(1, 7), leaves)
        assert kept == max(sum(shared.get(pair, 0) for pair in enumerate(way, 1)) for way in ways)
    assert model.steady_numbers({}, []) == {}


def test_titles_follow_the_neighbourhoods(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    rows = jobs.carry_cluster_titles(spark, root).collect()
    days = sorted({r["std_day"] for r in rows})
    number = {(r["std_day"], r["leaf"]): r["km_cluster"] for r in rows}
    assert all(number[d, leaf] == leaf for d, leaf in number if d == days[0])
    for day in days:
        own = {leaf: n for (d, leaf), n in number.items() if d == day}
        assert len(set(own.values())) == len(own) == len({(r["leaf"], r["km_cluster"]) for r in rows if r["std_day"] == day})
    newest = {r["admin_code"]: r["leaf"] for r in jobs.cluster_level2(spark, root).collect()}
    assert {r["admin_code"]: r["leaf"] for r in rows if r["std_day"] == days[-1]} == newest
    assert sorted(rows) == sorted(jobs.carry_cluster_titles(spark, root).collect())


def test_changes_build_the_facility_rows_only_once(spark, tmp_path):
    days = ["2026-01-05", "2026-02-04"]
    spark.createDataFrame([(days[0], "PARK", "a", 1), (days[0], "PARK", "b", 1), (days[1], "PARK", "b", 1), (days[1], "PARK", "c", 2)],
                          "std_day string, kind string, src_key string, dong_code bigint").write.parquet(f"{tmp_path}/rows")
    rows = spark.read.parquet(f"{tmp_path}/rows").withColumn("std_day", F.col("std_day").cast("date"))
    changes = history.facility_changes(rows, days)
    assert not changes.inputFiles()
    found = sorted((str(r[0]), *r[2:]) for r in changes.collect())
    assert found == [(days[0], 1, 2, None, None), (days[1], 1, 1, 0, 1), (days[1], 2, 1, 1, 0)]
