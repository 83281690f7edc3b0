"""Runnable jobs: one function per job, each taking (spark, tables_dir).

``tables_dir`` holds the raw input tables (``<name>.parquet``).  Jobs that the
warehouse keeps write their tables under the warehouse folder (see
``session.warehouse_dir``), namespaced by input folder, and return the rows
they wrote; the others return a lazy DataFrame.  Jobs that take a snapshot day
use the most recent day present in the facility files.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from townscope.catalog import FACILITY_COLUMNS, FACILITY_SCHEMA, FEATURES, MATRIX_MEASURES, OPEN_LICENSED
from townscope.functions import address
from townscope.functions.cleaning import normalize_missing as normalize_missing_rows
from townscope.functions.cleaning import valid_coordinate
from townscope.operators import gazetteer as gz
from townscope.operators import keys, quality, stats, typos
from townscope.operators.location import resolve_location
from townscope.pipeline import (DayPipeline, day_pipeline, fingerprint, out_path, source_tag, stage_days, write_day,
                                write_table)
from townscope.plans import access, backtest, history, ingest, logs, matrix, model, serving, tags, views, warehouse
from townscope.session import stream_checkpoint
from townscope.sources import api, sinks
from townscope.sources.tables import Tables, as_day, content_checksum, month_of
from townscope.streaming import requests as rq


def _tables(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


# --- source quality ------------------------------------------------------------

def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Null count of every facility column per snapshot and kind."""
    t = _tables(spark, root)
    return quality.null_profile(t.facilities, ["std_day", "kind"], FACILITY_COLUMNS).select(
        "std_day", "kind", "column", F.col("rows").cast("bigint"), F.col("nulls").cast("bigint"))


def facility_reject_counts(spark: SparkSession, root: str) -> DataFrame:
    """Raw facility rows by cleaning fault, per snapshot and kind."""
    return quality.facility_reject_counts(_tables(spark, root).facilities, OPEN_LICENSED)


def split_unresolved_rows(spark: SparkSession, root: str) -> DataFrame:
    """Coordinate-located rows of the day with a reject reason; rejects are
    written to the quarantine table."""
    p = day_pipeline(_tables(spark, root))
    p.ingested("coordinates")
    return p.by_coordinates.select("kind", "std_day", "src_key", "name", "lat", "lon", "reason")


def normalize_missing(spark: SparkSession, root: str) -> DataFrame:
    """Facility rows with empty strings and NaN coordinates turned into nulls."""
    t = _tables(spark, root)
    cols = [c for c in FACILITY_COLUMNS if c != "hours"]
    return normalize_missing_rows(t.facilities.select(*cols))


def facility_codes(spark: SparkSession, root: str) -> DataFrame:
    """A stable unique code for every facility row of the day."""
    t = _tables(spark, root)
    day = t.latest_day
    rows = t.facilities.where(F.col("std_day") == F.lit(str(day)).cast("date"))
    return keys.with_row_code(rows, "facility_code").select("src_key", "kind", "name", "facility_code")


# --- address functions -----------------------------------------------------------

def split_lot_address(spark: SparkSession, root: str) -> DataFrame:
    """Province, district and neighbourhood tokens of every lot address."""
    t = _tables(spark, root)
    parts = address.lot_parts("add_old")
    return t.facilities.where(F.col("add_old").isNotNull()).select(
        "src_key", "std_day", "add_old", parts["si_do"].alias("si_do"), parts["gu"].alias("gu"),
        parts["dong"].alias("dong"))


def address_key(spark: SparkSession, root: str) -> DataFrame:
    """Gazetteer lookup key of every distinct road address."""
    t = _tables(spark, root)
    return (t.facilities.where(F.col("add_str").isNotNull()).select("add_str").distinct()
            .select("add_str", address.address_key("add_str").alias("addr_key")))


def dong_from_detail(spark: SparkSession, root: str) -> DataFrame:
    """Neighbourhood named in each distinct academy address detail."""
    t = _tables(spark, root)
    rows = api.flatten_rows(api.pages_for(t.api_pages, "neisAcademyInfo"))
    detail = api.field("FA_RDNDA")
    return (rows.select(detail.alias("detail")).where(F.col("detail").isNotNull()).distinct()
            .select("detail", address.dong_from_detail("detail").alias("dong")))


def repair_district(spark: SparkSession, root: str) -> DataFrame:
    """Vegan-restaurant road addresses with district codes replaced by names."""
    t = _tables(spark, root)
    rows = api.flatten_rows(api.pages_for(t.api_pages, "CrtfcUpsoInfo"))
    f = api.field
    return rows.select("std_day", f("CRTFC_UPSO_MGT_SNO").alias("src_key"), f("RDN_CODE_NM").alias("address"),
                       f("CGG_CODE").alias("district_code"), f("CGG_CODE_NM").alias("district"),
                       address.repair_district(f("RDN_CODE_NM"), f("CGG_CODE"), f("CGG_CODE_NM")).alias("repaired"))


def compose_address(spark: SparkSession, root: str) -> DataFrame:
    """Road addresses rebuilt from their parts, checked against the stored one."""
    g = _tables(spark, root).gazetteer.where(F.col("si_do").isNotNull())
    composed = address.compose_address("si_do", "road_gu", "road", "number")
    return g.select("id", composed.alias("composed"), (composed == F.col("road_address")).alias("matches"))


def resolve_location_job(spark: SparkSession, root: str) -> DataFrame:
    """Lot-address tokens swapped for the neighbourhood key; misses dropped."""
    t = _tables(spark, root)
    split = split_lot_address(spark, root)
    return resolve_location(split, t.dongs, "gu", "dong").select(
        "src_key", "std_day", "gu", "dong", F.col("loc_idx").cast("bigint"), F.col("dong_code").cast("bigint"))


# --- gazetteer lookups -------------------------------------------------------------

def _facility_keys(t: Tables) -> DataFrame:
    return (t.facilities.where(F.col("add_str").isNotNull())
            .select(address.address_key("add_str").alias("addr_key"))
            .where(F.col("addr_key").isNotNull()))


def geocode_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Coordinates of every distinct road-address key; misses kept."""
    t = _tables(spark, root)
    counts = _facility_keys(t).groupBy("addr_key").agg(F.count(F.lit(1)).alias("facility_rows"))
    j = gz.lookup(counts, "addr_key", t.gazetteer, "left")
    return j.select("addr_key", F.col("facility_rows").cast("bigint"), F.col("m_id").alias("gazetteer_id"),
                    F.col("m_lat").alias("lat"), F.col("m_lon").alias("lon"))


def correct_addresses(spark: SparkSession, root: str) -> DataFrame:
    """The address that was meant by each distinct road-address key, typing errors allowed."""
    t = _tables(spark, root)
    return typos.correct_addresses(_facility_keys(t).distinct(), t.gazetteer)


def road_to_lot(spark: SparkSession, root: str) -> DataFrame:
    """Road-address keys translated to lot addresses and so to neighbourhoods."""
    t = _tables(spark, root)
    keys_ = _facility_keys(t).distinct()
    j = gz.lookup(keys_, "addr_key", t.gazetteer, "inner", require_lot=True)
    toks = address.whitespace_tokens("m_lot_address")
    return j.select("addr_key", F.col("m_id").alias("gazetteer_id"), F.col("m_lot_address").alias("lot_address"),
                    F.get(toks, 1).alias("gu"), F.get(toks, 2).alias("dong"))


def address_region(spark: SparkSession, root: str) -> DataFrame:
    """District and neighbourhood of each road-address key (lot record first)."""
    t = _tables(spark, root)
    j = gz.lookup(_facility_keys(t).distinct(), "addr_key", t.gazetteer, "left")
    gu, dong, source = gz.region_of_match("m_")
    return j.select("addr_key", F.col("m_id").alias("gazetteer_id"), gu.alias("gu"), dong.alias("dong"),
                    source.alias("source"))


def reverse_geocode(spark: SparkSession, root: str) -> DataFrame:
    """Nearest address point within 200 m of every distinct facility coordinate."""
    t = _tables(spark, root)
    pts = (t.facilities.where(valid_coordinate("lat") & valid_coordinate("lon"))
           .select("lat", "lon"))
    return gz.nearest_point(pts, t.gazetteer, 200.0)


# --- facility ingest ----------------------------------------------------------------

def _ingested(spark: SparkSession, root: str, name: str) -> DataFrame:
    return day_pipeline(_tables(spark, root)).ingested(name)


def ingest_lot_address_facilities(spark: SparkSession, root: str) -> DataFrame:
    return _ingested(spark, root, "lot_address")


def ingest_geocoded_facilities(spark: SparkSession, root: str) -> DataFrame:
    return _ingested(spark, root, "geocoded")


def ingest_licensed_businesses(spark: SparkSession, root: str) -> DataFrame:
    return _ingested(spark, root, "licensed")


def ingest_academies(spark: SparkSession, root: str) -> DataFrame:
    return _ingested(spark, root, "academy")


def ingest_coordinate_facilities(spark: SparkSession, root: str) -> DataFrame:
    """Coordinate-only kinds; rows with no point or neighbourhood are quarantined."""
    return _ingested(spark, root, "coordinates")


def ingest_road_address_facilities(spark: SparkSession, root: str) -> DataFrame:
    """Road-address kinds; rows with no lot record are quarantined."""
    return _ingested(spark, root, "road_address")


def ingest_region_lookup_facilities(spark: SparkSession, root: str) -> DataFrame:
    return _ingested(spark, root, "region_lookup")


def ingest_hours_facilities(spark: SparkSession, root: str) -> DataFrame:
    """Hospitals and pharmacies: core, weekday and weekend-holiday tables."""
    return day_pipeline(_tables(spark, root)).hours_tables[0].select(ingest.HOURS_CORE)


def ingest_coliving(spark: SparkSession, root: str) -> DataFrame:
    return _ingested(spark, root, "coliving")


def build_facility_marts(spark: SparkSession, root: str) -> DataFrame:
    """The day's facility rows with location names, one mart per kind."""
    t = _tables(spark, root)
    p = day_pipeline(t)
    marts = matrix.facility_marts(p.facility_rows, t.dongs)
    return write_day(t, "mart/facility", marts, p.day, matrix.MART_COLUMNS, ["kind"])


HOURS_MART = (["kind", "std_day", "facility_code", "name", "sub_type", "lat", "lon", "gu", "dong_code", "dong"]
              + [f"{e}_{d}" for d in ingest.HOUR_DAYS for e in ("start", "end")])


def nearest_facilities(spark: SparkSession, root: str) -> DataFrame:
    """Distance from every neighbourhood's centre to the nearest facility of each kind."""
    t = _tables(spark, root)
    return access.nearest_facilities(t.dongs, matrix.facility_marts(day_pipeline(t).facility_rows, t.dongs))


def open_medical_care(spark: SparkSession, root: str) -> DataFrame:
    """Open hospitals and pharmacies per neighbourhood and hour of the week."""
    t = _tables(spark, root)
    return access.open_medical_care(t.dongs, _hours_mart(t, day_pipeline(t)))


def _hours_mart(t: Tables, p) -> DataFrame:
    core, wk, we = p.hours_tables
    dim = t.dongs.select(F.col("dong_code").alias("_code"), F.col("gu").alias("gu"), "dong")
    mart = (core.drop("gu", "dong").join(wk, ["facility_code", "std_day"]).join(we, ["facility_code", "std_day"])
            .join(dim, F.col("dong_code") == F.col("_code"), "left"))
    return mart.select(*HOURS_MART)


def build_hours_mart(spark: SparkSession, root: str) -> DataFrame:
    """Hospitals and pharmacies with all opening hours, rejoined from the three
    stored tables."""
    t = _tables(spark, root)
    p = day_pipeline(t)
    return write_day(t, "mart/hours", _hours_mart(t, p), p.day, HOURS_MART)


# --- statistics tables --------------------------------------------------------------

def load_location_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Validate the neighbourhood dimension's keys, then write it."""
    t = _tables(spark, root)
    dim = warehouse.validated_location_dimension(t.dongs)
    return write_table(t, "dim/location", dim).select(*warehouse.DONG_COLUMNS)


def ingest_district_stats(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    df = warehouse.district_stats(t)
    return write_table(t, "stats/district", df).select(*df.columns)


def ingest_dong_stats(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    df = warehouse.dong_stats(t)
    return write_table(t, "stats/dong", df).select(*df.columns)


def mz_population(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.mz_population(_tables(spark, root))


def build_noise_mart(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    df = warehouse.noise_mart(t)
    return write_table(t, "mart/noise", df).select(*df.columns)


def build_district_marts(spark: SparkSession, root: str) -> DataFrame:
    """Publish the month's district population and area marts."""
    t = _tables(spark, root)
    month = month_of(t.latest_day)
    rows = write_day(t, "mart/district", warehouse.district_marts(t, month), month)
    write_day(t, "mart/district_population", rows.drop("area_km2").distinct(), month)
    write_day(t, "mart/district_area", rows.drop("num_popu").distinct(), month)
    return rows


def build_dong_marts(spark: SparkSession, root: str) -> DataFrame:
    """Publish the month's neighbourhood population, area and young-adult marts."""
    t = _tables(spark, root)
    month = month_of(t.latest_day)
    rows = write_day(t, "mart/dong", warehouse.dong_marts(t, month), month)
    write_day(t, "mart/dong_population", rows.drop("area_km2").distinct(), month)
    write_day(t, "mart/dong_area", rows.drop("num_popu").distinct(), month)
    young = warehouse.mz_population(t).where(F.trunc("std_day", "month") == F.lit(str(month)).cast("date"))
    write_day(t, "mart/dong_young_adults", young, month)
    return rows


# --- count matrix and model input ------------------------------------------------------

MATRIX_COLUMNS = ["std_day", "dong_code", "gu", "dong"] + MATRIX_MEASURES


def build_count_matrix(spark: SparkSession, root: str) -> DataFrame:
    """The day's count matrix: written (replacing an earlier run of the day)
    and exported as a dated CSV with a header."""
    t = _tables(spark, root)
    p = day_pipeline(t)
    out = write_day(t, "count_matrix", p.count_matrix, p.day, MATRIX_COLUMNS)
    sinks.export_csv(p.count_matrix, out_path(t, f"export/count_matrix_{p.day:%Y%m%d}.csv"))
    return out


def to_admin_dong(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    p = day_pipeline(t)
    return matrix.to_admin_dong(p.count_matrix, t.admin_map).select(
        "std_day", F.col("admin_code").cast("bigint"), "admin_dong", *MATRIX_MEASURES)


def build_model_input(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    p = day_pipeline(t)
    cols = p.model_input.columns
    return write_day(t, "model_input", p.model_input, p.day, cols)


def per_capita(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    p = day_pipeline(t)
    return matrix.per_capita(p.count_matrix, p.mz, month_of(p.day))


def composite_features(spark: SparkSession, root: str) -> DataFrame:
    return day_pipeline(_tables(spark, root)).composites


def build_serving_counts(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the day's served counts: the day's partition is replaced whole,
    so the table stays unique on (std_day, dong_code)."""
    t = _tables(spark, root)
    p = day_pipeline(t)
    rows = serving.serving_counts(p.composites, p.day)
    return write_day(t, "serving/dong_cnt", rows, p.day).withColumn("std_day", F.col("std_day").cast("string"))


def build_serving_facilities(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    p = day_pipeline(t)
    rows = serving.serving_facilities(matrix.facility_marts(p.facility_rows, t.dongs), p.day)
    return write_day(t, "serving/infra_admin", rows, p.day).withColumn("std_day", F.col("std_day").cast("string"))


def build_dong_coords(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    rows = serving.dong_coords(t.dongs)
    return write_table(t, "serving/dong_coord", rows)


def publish_serving_day(spark: SparkSession, root: str) -> DataFrame:
    """Publish the day's served counts, facilities, centres and recommendations in one switch.

    Read them with ``served_tables``.  One row per table, with its number of entries; for the recommendations these
    are the submissions that got any.
    """
    t = _tables(spark, root)
    p = day_pipeline(t)
    tables = {"counts": serving.serving_counts(p.composites, p.day),
              "facilities": serving.serving_facilities(matrix.facility_marts(p.facility_rows, t.dongs), p.day),
              "centres": serving.dong_coords(t.dongs),
              "recommendations": recommend_for_users(spark, root)}
    return (served_tables(spark, root).switch(p.day, tables, {"recommendations": "idx"}, {"counts", "facilities"})
            .select("published_table", "std_day", "entries"))


def served_tables(spark: SparkSession, root: str) -> sinks.Publication:
    """The tables that the web pages read."""
    return sinks.Publication(spark, out_path(_tables(spark, root), "published"))


def _day_prints(t: Tables, name: str, dimensions: list[str]) -> dict[str, str]:
    """A fingerprint of each snapshot day's facility rows and API pages, and of the dimension tables.

    Kept under ``name``: nothing is read while no input file changes.
    """
    path = out_path(t, f"{name}/inputs")
    files = fingerprint(t, ["facilities", "api_pages", *dimensions])
    run = sinks.latest_run(t.spark, path, files)
    if not run:
        shared = [str(x.agg(content_checksum(x.columns)).first()[0]) for x in map(t.read, dimensions)]
        fac, pages = (x.groupBy("std_day").agg(F.count(F.lit(1)).alias(f"{n}_rows"), content_checksum(x.columns).alias(n))
                      for n, x in (("f", t.facilities), ("p", t.api_pages)))
        prints = fac.join(pages, "std_day", "full").select(F.col("std_day").cast("string").alias("day"), F.sha2(F.concat_ws(
            "|", F.to_json(F.struct("f_rows", "f", "p_rows", "p")), *map(F.lit, shared)), 256).alias("print"))
        run = sinks.publish(prints, path, inputs=files)
    return {r["day"]: r["print"] for r in t.spark.read.schema("day string, print string").parquet(run).collect()}


def _matrix_history(spark: SparkSession, root: str) -> DataFrame:
    """The count matrix of all days, after rebuilding the days whose inputs changed together in one plan."""
    t = _tables(spark, root)
    store = sinks.DayStore(spark, out_path(t, "count_matrix_history"))
    schema = T.StructType([T.StructField("std_day", T.DateType()), T.StructField("dong_code", T.LongType()),
                           T.StructField("gu", T.StringType()), T.StructField("dong", T.StringType()),
                           *[T.StructField(m, T.LongType()) for m in MATRIX_MEASURES],
                           T.StructField("facility_rows", T.LongType())])
    current = _day_prints(t, "count_matrix_history", ["gazetteer", "dongs", "district_stats"])
    stale = store.stale(current)
    if stale:
        stage_days(t, stale)
        m = matrix.count_matrix(t, stale)
        full = m.join(matrix.matrix_history_view(m).select("std_day", "dong_code", "facility_rows"),
                      ["std_day", "dong_code"])
        store.put(full.select([F.col(f.name).cast(f.dataType) for f in schema]), {d: current[d] for d in stale}, ["std_day"])
    return store.read(sorted(current), schema)


def count_matrix_history(spark: SparkSession, root: str) -> DataFrame:
    """The count matrix of every snapshot day side by side; rebuilding only
    days whose inputs changed or arrived since the last run."""
    return _matrix_history(spark, root).select(
        "std_day", "dong_code", "facility_rows", "cafe_num", "con_num", "cctv_num", "bus_num", "academy_num")


def facility_changes(spark: SparkSession, root: str) -> DataFrame:
    """Facilities present, opened and closed per snapshot day, kind and
    neighbourhood, against the previous snapshot day."""
    t = _tables(spark, root)
    days = sorted(r[0] for r in t.facilities.select("std_day").distinct().collect())
    stage_days(t, days)
    return history.facility_changes(history.keyed_by_content(ingest.facility_rows(t, days)), days)


def facility_history(spark: SparkSession, root: str) -> DataFrame:
    """One row per facility record and run of snapshot days on which it stayed the same.

    The stored table is kept by last day.  A new day at the end only touches the versions that were still open; a
    replaced, late or removed day redoes the versions from the day before it.
    """
    t = _tables(spark, root)
    store = sinks.DayStore(spark, out_path(t, "facility_history"))
    schema = T.StructType([*[f for f in T.StructType.fromDDL(FACILITY_SCHEMA) if f.name in history.RECORD],
                           T.StructField("first_day", T.DateType()), T.StructField("copies", T.LongType()),
                           T.StructField("std_day", T.DateType())])
    current = _day_prints(t, "facility_history", ["gazetteer", "dongs"])
    stale = store.stale(current)
    changed = sorted({*stale, *(set(store.days) - set(current))})
    if changed:
        stored = store.read(sorted(store.days), schema).withColumnRenamed("std_day", "last_day") if store.days else None
        if stale:
            stage_days(t, stale)
            rows = matrix.facility_marts(ingest.facility_rows(t, stale), t.dongs)
        else:
            rows = spark.createDataFrame([], schema)
        found, redone = history.updated_versions(stored, rows, *([as_day(d) for d in ds] for ds in (sorted(current), changed)))
        store.days = {d: kept for d, kept in store.days.items() if d in current}
        store.put(found.withColumnRenamed("last_day", "std_day").select([F.col(f.name).cast(f.dataType) for f in schema]),
                  {str(d): current[str(d)] for d in redone}, ["std_day"])
    return store.read(sorted(current), schema).select(
        *history.RECORD, "first_day", F.col("std_day").alias("last_day"), "copies")


# --- features and statistics -------------------------------------------------------------

def feature_matrix(spark: SparkSession, root: str) -> DataFrame:
    """The 20 scaled features; the caps, medians and IQRs used are stored."""
    t = _tables(spark, root)
    p = day_pipeline(t)
    write_day(t, "model/scaling", p.scaling.table(spark), p.day)
    return p.features.select(F.col(model.ID).cast("bigint"), *FEATURES)


QUANTILE_PS = [0.0, 0.2, 0.25, 0.4, 0.5, 0.6, 0.75, 0.8, 0.95, 1.0]


def column_quantiles(spark: SparkSession, root: str) -> DataFrame:
    p = day_pipeline(_tables(spark, root))
    return stats.long_quantiles(p.count_matrix, MATRIX_MEASURES, QUANTILE_PS)


def approx_column_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quantiles of every measure over all snapshot days at once,
    read from the incrementally maintained all-days matrix store."""
    m = _matrix_history(spark, root)
    return stats.long_quantiles(m, MATRIX_MEASURES, [0.05, 0.25, 0.5, 0.75, 0.95], approx=True)


def preference_anchors(spark: SparkSession, root: str) -> DataFrame:
    return day_pipeline(_tables(spark, root)).anchors


def encode_preferences(spark: SparkSession, root: str) -> DataFrame:
    return day_pipeline(_tables(spark, root)).encoded


def weight_preferences(spark: SparkSession, root: str) -> DataFrame:
    return day_pipeline(_tables(spark, root)).weighted


def shape_profile(spark: SparkSession, root: str) -> DataFrame:
    p = day_pipeline(_tables(spark, root))
    return stats.moments(model.per_area(p.composites), FEATURES)


def elbow_curve(spark: SparkSession, root: str) -> DataFrame:
    p = day_pipeline(_tables(spark, root))
    rows = model.elbow_curve(p.features)
    return spark.createDataFrame(rows, "k int, cost double")


# --- clustering and recommendation ----------------------------------------------------------

def _store_clusters(t: Tables, p) -> dict[str, DataFrame]:
    """Store the day's cluster model, once per session and day, and return its tables as stored."""
    if not hasattr(p, "stored_clusters"):
        p.stored_clusters = {name: write_day(t, f"model/{name}", df, p.day)
                             for name, df in model.model_tables(t.spark, p.clusters[0]).items()}
    return p.stored_clusters


def cluster_level1(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    p = day_pipeline(t)
    _, rows1, _ = p.clusters
    _store_clusters(t, p)
    return rows1.select(F.col(model.ID).cast("bigint"), "pc1", "pc2", F.col("cluster").cast("int"))


def cluster_level2(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    p = day_pipeline(t)
    _, _, rows2 = p.clusters
    _store_clusters(t, p)
    return rows2


def label_clusters(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    _, _, rows2 = day_pipeline(t).clusters
    return model.label_clusters(rows2, t.cluster_labels)


def carry_cluster_titles(spark: SparkSession, root: str) -> DataFrame:
    """Each day's leaf clusters with label numbers, and so titles, that follow the neighbourhoods from day to day.

    The stored numbers of earlier days are built on.  When a day changed, it alone is fitted again, and the numbers
    are given out anew from that day on.
    """
    t = _tables(spark, root)
    matrices = _matrix_history(spark, root)
    store = sinks.DayStore(spark, out_path(t, "model/leaf_numbers"))
    schema = T.StructType.fromDDL("std_day date, admin_code bigint, leaf int, km_cluster int")
    inputs = fingerprint(t, ["dong_stats", "admin_map"])
    current = {day: p + inputs for day, p in
               _day_prints(t, "count_matrix_history", ["gazetteer", "dongs", "district_stats"]).items()}
    stale, removed = store.stale(current), set(store.days) - set(current)
    if stale or removed:
        def leaves(day: str) -> DataFrame:
            if day not in stale:
                return store.read([day], schema).select("admin_code", "leaf")
            p = DayPipeline(t, day)
            p.count_matrix = matrices.where(F.col("std_day") == F.lit(day).cast("date")).drop("facility_rows")
            return p.clusters[2].select("admin_code", "leaf")

        stage_days(t, stale)
        redone = [d for d in sorted(current) if d >= min({*stale, *removed})]
        with ThreadPoolExecutor(3) as pool:
            fitted = dict(zip(redone, pool.map(leaves, redone)))
        earlier = [d for d in sorted(current) if d < min({*stale, *removed})]
        before = store.read(earlier[-1:], schema) if earlier else None
        days = []
        for day, rows in fitted.items():
            found = [r[0] for r in rows.select("leaf").distinct().collect()]
            numbers = {leaf: leaf for leaf in found}
            if before is not None and found:
                shared = rows.join(before.select("admin_code", "km_cluster"), "admin_code").groupBy("leaf", "km_cluster").count().collect()
                numbers = model.steady_numbers({(r[0], r[1]): r[2] for r in shared}, found)
            number = F.create_map(*[F.lit(x) for pair in numbers.items() for x in pair]) if numbers else None
            before = rows.withColumn("km_cluster", number[F.col("leaf")] if numbers else F.lit(None).cast("int"))
            days.append(before.select(F.lit(day).cast("date").alias("std_day"), "admin_code", "leaf", "km_cluster"))
        store.days = {d: kept for d, kept in store.days.items() if d in current}
        store.put(reduce(DataFrame.unionByName, days, spark.createDataFrame([], schema)), {d: current[d] for d in redone},
                  ["std_day"])
    return (store.read(sorted(current), schema).join(t.cluster_labels.select("km_cluster", "title"), "km_cluster", "left")
            .select("std_day", "admin_code", "leaf", "km_cluster", "title"))


def _stored_model(t: Tables, p) -> model.ClusterModel:
    stored = _store_clusters(t, p)
    return model.model_from_tables(stored["cluster_means"], stored["cluster_axes"], stored["cluster_centroids"])


def fit_recommender_model(spark: SparkSession, root: str) -> DataFrame:
    """Fit and store every model table of the day; returns the table index."""
    t = _tables(spark, root)
    p = day_pipeline(t)
    labels = model.label_clusters(p.clusters[2], t.cluster_labels)
    stored = {"scaling": write_day(t, "model/scaling", p.scaling.table(spark), p.day),
              "anchors": write_day(t, "model/anchors", p.anchors, p.day), **_store_clusters(t, p),
              "leaf_labels": write_day(t, "model/leaf_labels", labels, p.day)}
    return spark.createDataFrame([(str(p.day), n, df.count(), out_path(t, f"model/{n}")) for n, df in stored.items()],
                                 "std_day string, model_table string, rows bigint, path string")


def _user_vectors(t: Tables, p, weighted: bool) -> DataFrame:
    anchors = model.anchor_values(p.anchors)
    factors = model.factor_values(t.weights) if weighted else None
    return model.preference_vectors(t.preferences, anchors, factors)


def assign_user_clusters(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    p = day_pipeline(t)
    stored = _stored_model(t, p)
    vecs = _user_vectors(t, p, weighted=True)
    return model.assign_clusters(vecs, stored).select(F.col("idx").cast("bigint"), "level1", "level2", "leaf")


def recommend_for_users(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    p = day_pipeline(t)
    stored = _stored_model(t, p)
    _, _, rows2 = p.clusters
    return model.recommend(_user_vectors(t, p, False), _user_vectors(t, p, True), p.features, rows2, stored,
                           t.cluster_labels)


def similar_dongs(spark: SparkSession, root: str) -> DataFrame:
    return model.similar_dongs(day_pipeline(_tables(spark, root)).features)


def approx_similar_dongs(spark: SparkSession, root: str) -> DataFrame:
    return model.approx_similar_dongs(day_pipeline(_tables(spark, root)).features)


def user_dong_matches(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    p = day_pipeline(t)
    return model.user_dong_matches(_user_vectors(t, p, False), p.features)


def category_ranking(spark: SparkSession, root: str) -> DataFrame:
    p = day_pipeline(_tables(spark, root))
    return serving.category_ranking(serving.serving_counts(p.composites, p.day))


def dong_profile(spark: SparkSession, root: str) -> DataFrame:
    return model.dong_profile(day_pipeline(_tables(spark, root)).features)


def facility_listing(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    p = day_pipeline(t)
    served = serving.serving_facilities(matrix.facility_marts(p.facility_rows, t.dongs), p.day)
    return serving.facility_listing(served)


def tag_association(spark: SparkSession, root: str) -> DataFrame:
    return tags.tag_association(_tables(spark, root).posts)


# --- API pages ----------------------------------------------------------------------------

def land_api_pages(spark: SparkSession, root: str) -> DataFrame:
    """Land the day's chosen page bodies unchanged, by service and day."""
    t = _tables(spark, root)
    day = t.latest_day
    parsed = api.parse_pages(api.pages_for(t.api_pages, day=day))
    chosen = api.choose_pages(parsed, ["n_rows", "list_total_count", "body"])
    landed = write_day(t, "landing/api_pages", chosen.select(
        "portal", "service", "std_day", "page_no", "page_id", "n_rows", "list_total_count", "body"), day,
        partition_by=["service"])
    return landed.select("portal", "service", F.col("std_day").cast("date"), F.col("page_no").cast("int"),
                         F.col("page_id").cast("bigint"), F.col("n_rows").cast("int"),
                         F.col("list_total_count").cast("bigint"))


def flatten_api_rows(spark: SparkSession, root: str) -> DataFrame:
    return api.flatten_rows(_tables(spark, root).api_pages)


def api_page_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Per portal, service and day: do the chosen pages cover the announced rows?"""
    t = _tables(spark, root)
    parsed = api.parse_pages(t.api_pages)
    key = ["portal", "service", "std_day"]
    failed = parsed.groupBy(*key).agg(F.count_if(~F.col("successful")).alias("failed_fetches"))
    chosen = api.choose_pages(parsed, ["n_rows", "list_total_count"])
    with_data = F.col("_has_data")
    per = chosen.groupBy(*key).agg(
        F.max(F.when(with_data, F.col("list_total_count"))).alias("announced"),
        F.sum("n_rows").alias("rows_found"),
        F.collect_set(F.when(with_data, F.col("page_no"))).alias("_pages"))
    j = failed.join(per, key, "left")
    expected = F.when(F.col("announced") == 0, F.lit(0)).otherwise(
        F.ceil(F.col("announced") / F.lit(api.PAGE_SIZE)))
    present = F.size(F.filter("_pages", lambda x: (x >= 1) & (x <= expected)))
    j = j.withColumn("expected_pages", F.when(F.col("announced").isNotNull(), expected).cast("bigint"))
    j = j.withColumn("present_pages", F.when(F.col("_pages").isNotNull(), present)
                     .otherwise(F.lit(0)).cast("bigint"))
    j = j.withColumn("rows_found", F.coalesce(F.col("rows_found"), F.lit(0)).cast("bigint"))
    complete = (F.col("announced").isNotNull() & (F.col("present_pages") == F.col("expected_pages"))
                & (F.col("rows_found") == F.col("announced")))
    return j.select(*key, F.col("announced").cast("bigint"), "expected_pages", "present_pages", "rows_found",
                    F.col("failed_fetches").cast("bigint"), F.coalesce(complete, F.lit(False)).alias("complete"))


# --- request log --------------------------------------------------------------------------------

def _log_stream(t: Tables):
    return rq.file_log_stream(t.spark, t.path("request_log"))


def _run_stream(spark: SparkSession, root: str, name: str, start, stream: DataFrame) -> str:
    """Run a stream over all available rows and return its output folder.

    Each job has an output and a checkpoint under its own name, because one
    checkpoint can't serve two queries at the same time.
    """
    path = out_path(_tables(spark, root), f"streams/{name}")
    start(stream, path, stream_checkpoint(spark, f"{source_tag(root)}/{name}"), once=True).awaitTermination()
    return path


def archive_request_log(spark: SparkSession, root: str, name: str = "log_archive") -> DataFrame:
    """Archive the request stream (all available rows, then stop) and return
    the archived rows."""
    path = _run_stream(spark, root, name, rq.archive_stream, _log_stream(_tables(spark, root)))
    return spark.read.schema(logs.ARCHIVE_SCHEMA).json(path)


def read_log_archive(spark: SparkSession, root: str) -> DataFrame:
    return logs.read_log_archive(archive_request_log(spark, root, "typed_log_archive"))


def _publish_events(spark: SparkSession, root: str, name: str) -> str:
    return _run_stream(spark, root, name, rq.publish_stream, rq.session_events(_log_stream(_tables(spark, root))))


def session_events(spark: SparkSession, root: str) -> DataFrame:
    """Publish session events (all available rows, then stop) and return them."""
    topic = _publish_events(spark, root, "session_events")
    raw = spark.read.schema("key STRING, value STRING").json(topic)
    e = F.from_json(F.col("value"), rq.EVENT_SCHEMA)
    part_off = F.split(F.col("key"), ":")
    return raw.select(part_off.getItem(0).cast("int").alias("partition"),
                      part_off.getItem(1).cast("bigint").alias("offset"),
                      e.getField("user").alias("user"), e.getField("url").alias("url"),
                      e.getField("session_id").alias("session_id"),
                      F.timestamp_seconds(e.getField("timestamp")).alias("ts"))


def replay_session_events(spark: SparkSession, root: str) -> DataFrame:
    return rq.replay_events(spark, _publish_events(spark, root, "replayed_session_events"))


def live_dong_popularity(spark: SparkSession, root: str, name: str = "dong_popularity") -> DataFrame:
    path = _run_stream(spark, root, name, rq.popularity_stream, _log_stream(_tables(spark, root)))
    return rq.current_popularity(spark.read.parquet(path))


def popularity_ranking(spark: SparkSession, root: str) -> DataFrame:
    """The ten most viewed neighbourhoods of each day, from the live counts."""
    return rq.popularity_ranking(live_dong_popularity(spark, root, "ranked_popularity"))


def daily_request_counts(spark: SparkSession, root: str) -> DataFrame:
    return logs.daily_request_counts(_tables(spark, root).request_log)


def dong_centre(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return logs.dong_centre(t.request_log, t.dongs)


def view_based_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Three neighbourhoods per signed-in user that users with similar page views opened."""
    return views.recommend_from_views(views.detail_views(_tables(spark, root).request_log))


def recommendation_feedback(spark: SparkSession, root: str) -> DataFrame:
    """How often the neighbourhoods recommended from each leaf cluster were opened afterwards."""
    t = _tables(spark, root)
    return views.feedback(t.served_recommendations, views.detail_views(t.request_log), t.cluster_labels)


def backtest_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """How well page views, popularity and the form foresaw the neighbourhoods users opened next, per month."""
    t = _tables(spark, root)
    return backtest.backtest(views.detail_views(t.request_log), t.served_recommendations)


def tune_preference_weights(spark: SparkSession, root: str) -> DataFrame:
    """The preference weight matrix, adjusted to the recommendations that users opened."""
    t = _tables(spark, root)
    return views.tune_weights(t.preferences, t.weights, t.served_recommendations, views.detail_views(t.request_log))


# --- whole refresh ---------------------------------------------------------------------------------

REFRESH_STEPS = [
    ("load_location_dimension", load_location_dimension),
    ("ingest_district_stats", ingest_district_stats),
    ("ingest_dong_stats", ingest_dong_stats),
    ("land_api_pages", land_api_pages),
    ("ingest_lot_address_facilities", ingest_lot_address_facilities),
    ("ingest_geocoded_facilities", ingest_geocoded_facilities),
    ("ingest_licensed_businesses", ingest_licensed_businesses),
    ("ingest_academies", ingest_academies),
    ("ingest_coordinate_facilities", ingest_coordinate_facilities),
    ("ingest_road_address_facilities", ingest_road_address_facilities),
    ("ingest_region_lookup_facilities", ingest_region_lookup_facilities),
    ("ingest_hours_facilities", ingest_hours_facilities),
    ("ingest_coliving", ingest_coliving),
    ("build_noise_mart", build_noise_mart),
    ("build_district_marts", build_district_marts),
    ("build_dong_marts", build_dong_marts),
    ("build_facility_marts", build_facility_marts),
    ("build_hours_mart", build_hours_mart),
    ("build_count_matrix", build_count_matrix),
    ("build_model_input", build_model_input),
    ("build_serving_counts", build_serving_counts),
    ("build_serving_facilities", build_serving_facilities),
    ("build_dong_coords", build_dong_coords),
]


def refresh_facility_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Run every facility, statistics and mart job for the day, in order.

    Resumable: each finished step is recorded in a per-day run log, and a
    rerun skips steps already finished for the same inputs; every step
    replaces (never appends to) the day's partitions, so a step interrupted
    midway is simply run again.  Returns the run log of the day.
    """
    t = _tables(spark, root)
    day = t.latest_day
    fp = fingerprint(t)
    log_path = out_path(t, "refresh_log")
    schema = "std_day date, step string, inputs string, started timestamp, finished timestamp"
    done = set()
    if sinks.file_states(spark, log_path):
        done = {r["step"] for r in spark.read.schema(schema).parquet(log_path)
                .where((F.col("std_day") == F.lit(str(day)).cast("date")) & (F.col("inputs") == fp))
                .select("step").collect()}
    for name, fn in REFRESH_STEPS:
        if name in done:
            continue
        started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        fn(spark, root).limit(1).count()
        finished = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        spark.createDataFrame([(str(day), name, fp, started, finished)],
                              "std_day string, step string, inputs string, started timestamp, finished timestamp"
                              ).withColumn("std_day", F.col("std_day").cast("date")) \
            .write.mode("append").parquet(log_path)
    log = (spark.read.parquet(log_path)
           .where((F.col("std_day") == F.lit(str(day)).cast("date")) & (F.col("inputs") == fp)))
    latest = F.max_by(F.struct("started", "finished"), F.col("finished"))
    return (log.groupBy("std_day", "step", "inputs").agg(latest.alias("t"))
            .select("std_day", "step", "inputs", "t.started", "t.finished"))

