"""Tables served to the web pages, and the queries those pages run."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from townscope.catalog import FEATURES


def serving_counts(composites: DataFrame, day) -> DataFrame:
    """The served counts table rows of one day: composite indices and counts."""
    return composites.select(F.lit(str(day)).alias("std_day"), F.col("admin_code").cast("bigint").alias("dong_code"),
                             "gu", F.col("admin_dong").alias("dong"), *FEATURES)


def category_ranking(counts: DataFrame, k: int = 5) -> DataFrame:
    """Top k neighbourhoods per category (value descending, ties by code).

    The rank filter lets Spark keep only k rows per category in each task
    before the shuffle (``WindowGroupLimit``), so a category never gathers
    all neighbourhoods in one task.
    """
    pairs = ", ".join(f"'{f}', {f}" for f in FEATURES)
    long = counts.select("dong_code", "gu", "dong",
                         F.expr(f"stack({len(FEATURES)}, {pairs}) AS (category, value)"))
    w = Window.partitionBy("category").orderBy(F.desc("value"), F.asc("dong_code"))
    return (long.where(F.col("value").isNotNull())
            .withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("category", F.col("rank").cast("int"), F.col("dong_code").cast("bigint"), "gu", "dong",
                    F.col("value").cast("double")))


def serving_facilities(marts: DataFrame, day) -> DataFrame:
    """The served facility listing of one day, coordinates as fixed decimals
    (longitude to 7 places, latitude to 8, rounded half away from zero)."""
    return marts.select(F.col("kind").alias("cate"), "name", F.col("dong_code").cast("bigint"),
                        F.round(F.col("lon"), 7).cast("decimal(38,7)").alias("lon"),
                        F.round(F.col("lat"), 8).cast("decimal(38,8)").alias("lat"),
                        F.lit(str(day)).alias("std_day"), "gu", "dong")


# Order of a neighbourhood's listed facilities: name descending by code point
# with null names last, then latitude and longitude ascending with nulls last.
LISTING_ORDER_SQL = """(l, r) -> CASE
        WHEN l.name IS NULL AND r.name IS NOT NULL THEN 1
        WHEN l.name IS NOT NULL AND r.name IS NULL THEN -1
        WHEN l.name > r.name THEN -1
        WHEN l.name < r.name THEN 1
        WHEN l.lat IS NULL AND r.lat IS NOT NULL THEN 1
        WHEN l.lat IS NOT NULL AND r.lat IS NULL THEN -1
        WHEN l.lat < r.lat THEN -1
        WHEN l.lat > r.lat THEN 1
        WHEN l.lon IS NULL AND r.lon IS NOT NULL THEN 1
        WHEN l.lon IS NOT NULL AND r.lon IS NULL THEN -1
        WHEN l.lon < r.lon THEN -1
        WHEN l.lon > r.lon THEN 1
        ELSE 0 END"""


def facility_listing(served: DataFrame) -> DataFrame:
    """Names and coordinates per (category, district, neighbourhood) as
    parallel lists in one common order (see ``LISTING_ORDER_SQL``).

    The lists are the page's payload, so each row holds its whole group.
    """
    item = F.struct(F.col("name"), F.col("lat").cast("double").alias("lat"),
                    F.col("lon").cast("double").alias("lon"))
    grouped = served.groupBy("cate", "gu", "dong").agg(F.collect_list(item).alias("_items"))
    ordered = grouped.withColumn("_items", F.expr(f"array_sort(_items, {LISTING_ORDER_SQL})"))
    return ordered.select("cate", "gu", "dong",
                          F.expr("transform(_items, x -> x.name)").alias("names"),
                          F.expr("transform(_items, x -> x.lat)").alias("lats"),
                          F.expr("transform(_items, x -> x.lon)").alias("lons"))


def dong_coords(dongs: DataFrame) -> DataFrame:
    return dongs.select(F.col("dong_code").cast("bigint"), "si_do", "gu", "dong",
                        F.col("lat").cast("double"), F.col("lon").cast("double"))
