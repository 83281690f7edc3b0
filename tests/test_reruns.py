"""Reruns replace everything an earlier run stored; queries at the same time don't disturb each other."""

import json
import os
import shutil
import tempfile
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from townscope import jobs
from townscope.operators.keys import with_row_code
from townscope.pipeline import DayPipeline, out_path
from townscope.sources.tables import Tables


@pytest.fixture
def tables(data_root):
    """A copy of the smallest tables that a test may change."""
    copy = tempfile.mkdtemp(prefix="tables-")
    source = os.path.join(data_root, "sf0.001")
    for name in os.listdir(source):
        shutil.copy(os.path.join(source, name), os.path.join(copy, name))
    return copy


def rewrite(spark, root, table, change):
    """Replace a table of the copy by a changed one."""
    path = os.path.join(root, f"{table}.parquet")
    frame = spark.read.parquet(path)
    changed = change(frame).toArrow()
    os.chmod(path, 0o644)
    import pyarrow.parquet as pq
    pq.write_table(changed, path)


def test_a_vanished_kind_and_an_emptied_day_leave_nothing(spark, tables):
    before = jobs.ingest_geocoded_facilities(spark, tables)
    kinds = {r["kind"] for r in before.select("kind").distinct().collect()}
    assert "STARBUCKS" in kinds
    rewrite(spark, tables, "facilities", lambda df: df.where("kind <> 'STARBUCKS'"))
    after = {r["kind"] for r in jobs.ingest_geocoded_facilities(spark, tables).select("kind").distinct().collect()}
    assert after == kinds - {"STARBUCKS"}
    assert jobs.build_count_matrix(spark, tables).agg(F.sum("starbucks_num")).first()[0] == 0
    assert jobs.ingest_coliving(spark, tables).count() > 0
    rewrite(spark, tables, "facilities", lambda df: df.where("kind <> 'COLIVING'"))
    assert jobs.ingest_coliving(spark, tables).count() == 0


def test_ingests_side_by_side_share_one_staging(spark, tables):
    t = Tables(spark, tables)
    assert DayPipeline(t, t.latest_day).facility_rows.count() > 0
    assert len(os.listdir(out_path(t, "staging/facilities/data").removeprefix("file:"))) == 1


def test_history_follows_the_dimension_tables(spark, tables):
    first = jobs.count_matrix_history(spark, tables)
    total = jobs._matrix_history(spark, tables).agg(F.sum("noise_vibration_num")).first()[0]
    rewrite(spark, tables, "district_stats", lambda df: df.withColumn("noise_vibr", F.col("noise_vibr") + 1000))
    assert jobs._matrix_history(spark, tables).agg(F.sum("noise_vibration_num")).first()[0] > total
    assert jobs.count_matrix_history(spark, tables).count() == first.count()


def test_queries_that_share_a_stream_or_a_model_run_at_once(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    queries = [jobs.live_dong_popularity, jobs.popularity_ranking, jobs.session_events, jobs.replay_session_events,
               jobs.archive_request_log, jobs.read_log_archive, jobs.assign_user_clusters, jobs.fit_recommender_model]
    with ThreadPoolExecutor(len(queries)) as pool:
        counts = list(pool.map(lambda query: query(spark, root).count(), queries))
    assert all(counts) and counts[2] == counts[3] and counts[4] == counts[5]


def test_codes_tell_microseconds_apart(spark):
    rows = spark.sql("SELECT timestamp'2026-01-01 00:00:00.000001' AS t UNION ALL SELECT timestamp'2026-01-01 00:00:00.000002'")
    assert with_row_code(rows).select("facility_code").distinct().count() == 2


def test_changes_cover_kinds_without_record_numbers(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    first = sorted(map(tuple, jobs.facility_changes(spark, root).collect()), key=str)
    assert "SAFE_DELIVERY" in {row[1] for row in first}
    assert first == sorted(map(tuple, jobs.facility_changes(spark, root).collect()), key=str)
