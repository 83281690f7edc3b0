"""Facility marts and the neighbourhood-by-facility count matrix.

The matrix is one aggregate over the union of every dataset's rows: a
``count_if`` per kind, grouped by neighbourhood, combined map-side before the
shuffle (so a neighbourhood holding a large share of all rows costs one
partial count per task, not a hot partition).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from townscope.catalog import (COMPOSITES, COUNT_COLUMNS, FACILITY_MEASURES, MATRIX_MEASURES,
                               SINGLE_FEATURES)
from townscope.plans import ingest, warehouse
from townscope.sources.tables import Tables, as_day, month_of

MART_COLUMNS = ["kind", "cate_code", "std_day", "src_key", "name", "add_str", "lat", "lon",
                "si_do_code", "si_do", "gu_code", "gu", "dong_code", "dong"]


def facility_marts(rows: DataFrame, dongs: DataFrame) -> DataFrame:
    """Facility rows with full location names (joined on loc_idx)."""
    dim = dongs.select("loc_idx", "si_do_code", "si_do", "gu_code", "gu",
                       F.col("dong_code").alias("_dim_code"), "dong")
    return (rows.join(dim, "loc_idx").drop("dong_code")
            .withColumnRenamed("_dim_code", "dong_code").select(*MART_COLUMNS))


def count_matrix(t: Tables, day, rows: DataFrame | None = None) -> DataFrame:
    """One row per neighbourhood and day: 30 facility counts and the month's
    noise value, zero-filled.  ``day`` is one day or a list of days.

    Counts are grouped by (std_day, loc_idx) before joining the dimension, so
    the join sees one row per neighbourhood instead of one per facility.
    """
    days = [as_day(d) for d in day] if isinstance(day, (list, tuple, set)) else [as_day(day)]
    rows = rows if rows is not None else ingest.facility_rows(t, days if len(days) > 1 else days[0])
    counts = rows.groupBy("std_day", "loc_idx").agg(
        *[F.count_if(F.col("kind") == kind).alias(f"{prefix}_num") for prefix, kind in COUNT_COLUMNS])
    months = {str(month_of(d)) for d in days}
    noise = (warehouse.noise_mart(t)
             .withColumn("_nmonth", F.trunc("std_day", "month"))
             .where(F.col("_nmonth").isin([F.lit(m).cast("date") for m in sorted(months)]))
             .groupBy("_nmonth", F.col("dong_code").alias("_ncode"))
             .agg(F.sum(F.coalesce("noise_vibr", F.lit(0))).alias("noise_vibration_num")))
    day_array = F.array(*[F.lit(str(d)).cast("date") for d in sorted(set(days))])
    dim = (t.dongs.select("loc_idx", "dong_code", "gu", "dong")
           .withColumn("std_day", F.explode(day_array))
           .withColumn("_month", F.trunc("std_day", "month")))
    m = (dim.join(counts, ["std_day", "loc_idx"], "left")
         .join(noise, (F.col("dong_code") == F.col("_ncode")) & (F.col("_month") == F.col("_nmonth")), "left"))
    return m.select("std_day", F.col("dong_code").cast("bigint"), "gu", "dong",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in MATRIX_MEASURES])


def to_admin_dong(matrix: DataFrame, admin_map: DataFrame) -> DataFrame:
    """Measures moved from legal to administrative neighbourhoods by crosswalk share."""
    am = admin_map.select(F.col("legal_code"), "admin_code", "admin_dong", "share")
    j = matrix.join(am, F.col("dong_code") == F.col("legal_code"))
    return j.groupBy("std_day", "admin_code").agg(
        F.min("admin_dong").alias("admin_dong"),
        *[F.sum(F.col(c) * F.col("share")).cast("double").alias(c) for c in MATRIX_MEASURES])


def _sum_or_null(c):
    """Sum that is null as soon as any input is null."""
    return F.when(F.count_if(c.isNull()) == 0, F.sum(c))


def model_input(t: Tables, day, matrix: DataFrame | None = None,
                coliving_rows: DataFrame | None = None) -> DataFrame:
    """The recommender's input at administrative grain for one day."""
    d = as_day(day)
    m = month_of(d)
    matrix = matrix if matrix is not None else count_matrix(t, d)
    admin = to_admin_dong(matrix, t.admin_map)

    col_rows = coliving_rows if coliving_rows is not None else ingest.coliving(t, d)
    coliving = col_rows.groupBy(F.col("dong_code").alias("legal_code")).agg(F.count(F.lit(1)).alias("_coliving"))
    mz = (warehouse.mz_population(t).where(F.col("std_day") == F.lit(str(m)).cast("date"))
          .select(F.col("dong_code").alias("legal_code"), F.col("mz_pop").alias("_mz")))
    area = (warehouse.dong_stats(t)
            .where(F.col("matched_code").isNotNull() & F.col("area_km2").isNotNull()
                   & (F.col("std_day") <= F.lit(str(m)).cast("date")))
            .groupBy(F.col("matched_code").alias("legal_code"))
            .agg(F.max(F.struct("std_day", "area_km2")).getField("area_km2").alias("_area")))
    legal = t.dongs.select(F.col("dong_code").alias("legal_code"), F.col("gu").alias("_gu"))
    per_legal = (t.admin_map.select("legal_code", "admin_code", "share")
                 .join(legal, "legal_code", "left")
                 .join(coliving, "legal_code", "left")
                 .join(mz, "legal_code", "left")
                 .join(area, "legal_code", "left"))
    added = per_legal.groupBy("admin_code").agg(
        F.min("_gu").alias("gu"),
        F.sum(F.coalesce("_coliving", F.lit(0)) * F.col("share")).cast("double").alias("coliving_num"),
        F.sum(F.coalesce("_mz", F.lit(0)) * F.col("share")).cast("double").alias("mz_pop_cnt"),
        _sum_or_null(F.col("_area") * F.col("share")).cast("double").alias("area_km2"))
    out = admin.join(added, "admin_code", "left")
    return out.select("std_day", "admin_code", "admin_dong", "gu", "coliving_num", "mz_pop_cnt",
                      "area_km2", *MATRIX_MEASURES)


def composite_features(model_in: DataFrame) -> DataFrame:
    """Fold counts into the six composite indices; pass the 14 single measures."""
    comps = []
    for name, weights in COMPOSITES.items():
        terms = [F.col(c) * F.lit(w) if w != 1.0 else F.col(c) for c, w in weights.items()]
        comps.append(reduce(lambda a, b: a + b, terms).cast("double").alias(name))
    singles = [F.col(src).cast("double").alias(name) for name, src in SINGLE_FEATURES.items()]
    return model_in.select("admin_code", "admin_dong", "gu", F.col("area_km2").cast("double"),
                           *comps, *singles)


def per_capita(matrix: DataFrame, mz: DataFrame, month) -> DataFrame:
    """Counts per thousand residents, one row per (neighbourhood, measure)."""
    pop = (mz.where(F.col("std_day") == F.lit(str(month)).cast("date"))
           .select(F.col("dong_code").alias("_pcode"), "num_popu"))
    pairs = ", ".join(f"'{c}', {c}" for c in MATRIX_MEASURES)
    long = matrix.select("std_day", "dong_code",
                         F.expr(f"stack({len(MATRIX_MEASURES)}, {pairs}) AS (measure, value)"))
    j = long.join(pop, F.col("dong_code") == F.col("_pcode"), "left")
    return j.select("std_day", "dong_code", "measure", F.col("value").cast("bigint"),
                    F.col("num_popu").cast("bigint"),
                    F.when(F.col("num_popu") != 0, F.col("value") * 1000 / F.col("num_popu"))
                    .cast("double").alias("per_1000"))


def matrix_history_view(matrix: DataFrame) -> DataFrame:
    """The history table's columns: total facility rows and five headline counts."""
    total = reduce(lambda a, b: a + b, [F.col(c) for c in FACILITY_MEASURES])
    return matrix.select("std_day", "dong_code", total.cast("bigint").alias("facility_rows"),
                         "cafe_num", "con_num", "cctv_num", "bus_num", "academy_num")
