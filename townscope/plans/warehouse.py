"""Dimension and statistics tables of the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from townscope.catalog import CATE_CODES
from townscope.operators.location import district_anchors, spread_to_dongs
from townscope.sources.tables import Tables

DONG_COLUMNS = ["loc_idx", "si_do_code", "si_do", "gu_code", "gu", "dong_code", "dong", "lat", "lon"]


class KeyViolation(ValueError):
    """The neighbourhood dimension breaks one of its key rules."""


def location_dimension_violations(dongs: DataFrame) -> DataFrame:
    """Rows describing key violations: null or repeated loc_idx or dong_code,
    and (gu, dong) pairs held by two rows.  Empty when the keys hold."""
    checks = []
    for key in (["loc_idx"], ["dong_code"], ["gu", "dong"]):
        name = "+".join(key)
        dup = (dongs.groupBy(*key).count().where("count > 1")
               .select(F.lit(f"repeated {name}").alias("rule"),
                       F.to_json(F.struct(*key)).alias("value"), F.col("count")))
        checks.append(dup)
    for key in ("loc_idx", "dong_code"):
        nulls = (dongs.where(F.col(key).isNull())
                 .agg(F.count(F.lit(1)).alias("count")).where("count > 0")
                 .select(F.lit(f"null {key}").alias("rule"), F.lit(None).cast("string").alias("value"),
                         "count"))
        checks.append(nulls)
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def validated_location_dimension(dongs: DataFrame) -> DataFrame:
    """The dimension unchanged, after checking its keys; raises KeyViolation.

    The check is one small aggregate job whose result is bounded by the
    number of violations reported (at most 20 are fetched).
    """
    bad = location_dimension_violations(dongs).limit(20).collect()
    if bad:
        raise KeyViolation("; ".join(f"{r['rule']} {r['value']} x{r['count']}" for r in bad))
    return dongs.select(*DONG_COLUMNS)


def district_stats(t: Tables) -> DataFrame:
    """Monthly district statistics, exact duplicates once, anchored to the
    smallest loc_idx of the district name (null when no neighbourhood has it)."""
    stats = t.district_stats.distinct()
    return (stats.join(district_anchors(t.dongs), "gu", "left")
            .select("std_day", "si_do", "gu", "noise_vibr", "area_km2", "num_popu",
                    F.col("anchor_loc_idx").cast("bigint")))


def dong_stats(t: Tables) -> DataFrame:
    """Monthly neighbourhood statistics, exact duplicates once, with the
    matching neighbourhood's loc_idx and code (null when unmatched); an area
    of 0 becomes null."""
    stats = t.dong_stats.distinct()
    dim = t.dongs.select(F.col("gu").alias("_gu"), F.col("dong").alias("_dong"), "loc_idx",
                         F.col("dong_code").alias("matched_code"))
    joined = stats.join(dim, (F.col("gu") == F.col("_gu")) & (F.col("dong") == F.col("_dong")), "left")
    return joined.select("std_day", "si_do", "gu", "dong", "dong_code", "num_popu", "age_20_24",
                         "age_25_29", "age_30_34", "age_35_39",
                         F.when(F.col("area_km2") != 0, F.col("area_km2")).alias("area_km2"),
                         "density", F.col("loc_idx").cast("bigint"), F.col("matched_code").cast("bigint"))


AGE_BANDS = ["age_20_24", "age_25_29", "age_30_34", "age_35_39"]


def mz_population(t: Tables) -> DataFrame:
    """Residents aged 20-39 per neighbourhood and month (matched rows only)."""
    stats = t.dong_stats.distinct()
    dim = t.dongs.select(F.col("gu").alias("_gu"), F.col("dong").alias("_dong"), "dong_code",
                         F.col("gu").alias("d_gu"), F.col("dong").alias("d_dong"))
    joined = stats.drop("dong_code").join(
        dim, (F.col("gu") == F.col("_gu")) & (F.col("dong") == F.col("_dong")))
    agg = joined.groupBy("std_day", "dong_code").agg(
        F.first("d_gu").alias("gu"), F.first("d_dong").alias("dong"),
        *[F.sum(c).cast("bigint").alias(c) for c in AGE_BANDS],
        F.sum("num_popu").cast("bigint").alias("num_popu"))
    mz = sum((F.col(c) for c in AGE_BANDS[1:]), F.col(AGE_BANDS[0]))
    return agg.select("std_day", "dong_code", "gu", "dong", *AGE_BANDS, mz.cast("bigint").alias("mz_pop"),
                      "num_popu",
                      F.when(F.col("num_popu") != 0, mz / F.col("num_popu")).alias("mz_share"))


def noise_mart(t: Tables) -> DataFrame:
    """Each district's monthly noise complaints copied, undivided, to every
    neighbourhood of the district."""
    stats = district_stats(t).where(F.col("anchor_loc_idx").isNotNull())
    spread = spread_to_dongs(stats.select("std_day", "anchor_loc_idx", "noise_vibr"), t.dongs)
    return spread.select("std_day", F.lit(CATE_CODES["NOISE_VIBRATION"]).alias("cate_code"),
                         F.col("dong_code").cast("bigint"), F.col("dong_gu").alias("gu"), "dong",
                         F.col("noise_vibr").cast("bigint"))


def _in_month(stats: DataFrame, month) -> DataFrame:
    return stats.where(F.trunc("std_day", "month") == F.lit(str(month)).cast("date"))


def district_marts(t: Tables, month) -> DataFrame:
    """One month's district population and area, with the names and codes of the
    dimension; districts that it doesn't know are left out."""
    place = t.dongs.select(F.col("loc_idx").alias("anchor_loc_idx"), "si_do_code", "si_do", "gu_code", "gu")
    stats = _in_month(district_stats(t), month).select("std_day", "anchor_loc_idx", "num_popu", "area_km2")
    return stats.join(place, "anchor_loc_idx").select(
        "std_day", "si_do_code", "si_do", "gu_code", "gu", "num_popu", "area_km2").distinct()


def dong_marts(t: Tables, month) -> DataFrame:
    """One month's neighbourhood population and area, with the names and codes of
    the dimension; neighbourhoods that it doesn't know are left out."""
    place = t.dongs.select("loc_idx", "si_do_code", "si_do", "gu_code", "gu", "dong_code", "dong")
    stats = _in_month(dong_stats(t), month).select("std_day", "loc_idx", "num_popu", "area_km2")
    return stats.join(place, "loc_idx").select(
        "std_day", "si_do_code", "si_do", "gu_code", "gu", "dong_code", "dong", "num_popu", "area_km2").distinct()
