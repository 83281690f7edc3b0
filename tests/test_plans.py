"""Physical-plan properties the jobs rely on at scale."""

import os

import pytest
from pyspark.sql import functions as F

from townscope import jobs
from townscope.plans import ingest
from townscope.sources.tables import Tables


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, "sf0.01")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_and_kind_filters_reach_the_scan(spark, root):
    t = Tables(spark, root)
    df = ingest.geocoded_facilities(t, t.latest_day)
    plan = df._jdf.queryExecution().sparkPlan().toString()
    pushed = [line[line.find("PushedFilters"):] for line in plan.split("\n") if "FileScan" in line]
    assert any("EqualTo(std_day" in p and "In(kind" in p for p in pushed), pushed


def test_projection_is_pruned_at_the_scan(spark, root):
    t = Tables(spark, root)
    df = t.facilities.where(F.col("kind") == "CAFE").groupBy("std_day").count()
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "ReadSchema: struct<kind:string,std_day:date>" in plan


def test_rankings_limit_each_task_before_the_shuffle(spark, root):
    for job in (jobs.category_ranking, jobs.dong_profile, jobs.similar_dongs, jobs.user_dong_matches):
        assert "WindowGroupLimit" in _plan(job(spark, root)), job.__name__


def test_pair_joins_are_equi_joins(spark, root):
    for job in (jobs.reverse_geocode, jobs.similar_dongs, jobs.user_dong_matches, jobs.approx_similar_dongs):
        plan = _plan(job(spark, root))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, job.__name__


def test_count_matrix_aggregates_before_its_shuffle(spark, root):
    t = Tables(spark, root)
    from townscope.plans import matrix
    plan = _plan(matrix.count_matrix(t, t.latest_day))
    assert "partial_count" in plan or "partial_sum" in plan
