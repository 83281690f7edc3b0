"""Lookups against an address-point gazetteer, replacing per-row geocoder calls.

Forward lookups are equi-joins on the road-address key.  The reverse lookup
(coordinates -> nearest address point) is an equi-join on grid cells followed
by an exact distance filter; it never forms a cross product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from townscope.functions.geo import angular_radius_deg, haversine_m

MATCH_FIELDS = ["id", "lat", "lon", "lot_address", "gu", "dong", "road_gu", "road_dong",
                "road_address"]


def first_match(gazetteer: DataFrame, require_lot: bool = False) -> DataFrame:
    """One gazetteer row per road address: the one with the smallest id.

    With ``require_lot`` only rows carrying a lot address are considered.
    Output columns: ``match_key`` and ``m_<field>`` for the match's fields.
    The aggregate keeps one candidate per key and task before its shuffle.
    """
    g = gazetteer.where(F.col("lot_address").isNotNull()) if require_lot else gazetteer
    best = F.min(F.struct(*[F.col(c) for c in MATCH_FIELDS])).alias("_m")
    return (g.groupBy(F.col("road_address").alias("match_key")).agg(best)
            .select("match_key", *[F.col(f"_m.{c}").alias(f"m_{c}") for c in MATCH_FIELDS]))


def lookup(df: DataFrame, key_col: str, gazetteer: DataFrame, how: str = "left",
           require_lot: bool = False) -> DataFrame:
    """Join rows to the smallest-id gazetteer row whose road address equals ``key_col``."""
    m = first_match(gazetteer, require_lot)
    return df.join(m, F.col(key_col) == F.col("match_key"), how).drop("match_key")


def region_of_match(prefix: str = "m_") -> tuple:
    """District and neighbourhood of a match: lot record if complete, else road record."""
    lot_ok = F.col(f"{prefix}gu").isNotNull() & F.col(f"{prefix}dong").isNotNull()
    gu = F.when(lot_ok, F.col(f"{prefix}gu")).otherwise(F.col(f"{prefix}road_gu"))
    dong = F.when(lot_ok, F.col(f"{prefix}dong")).otherwise(F.col(f"{prefix}road_dong"))
    source = F.when(F.col(f"{prefix}id").isNull(), F.lit(None)).when(lot_ok, F.lit("lot")).otherwise(F.lit("road"))
    return gu, dong, source


def lon_width(band, r_deg: float):
    """Longitude cell width for a latitude band, wide enough for the radius
    at every latitude of the band and its two neighbours."""
    lo = F.abs((band - 1) * F.lit(r_deg))
    hi = F.abs((band + 2) * F.lit(r_deg))
    max_lat = F.least(F.greatest(lo, hi), F.lit(89.0))
    return F.lit(r_deg * 1.001) / F.cos(F.radians(max_lat))


def nearest_point(points: DataFrame, gazetteer: DataFrame, radius_m: float = 200.0,
                  lat: str = "lat", lon: str = "lon") -> DataFrame:
    """For each distinct (lat, lon), the nearest gazetteer point within the radius.

    Ties in distance go to the smaller id; points with nothing in range give no
    row.  Both sides are keyed by grid cell: a latitude band one radius tall,
    and a longitude cell at least one radius wide at the band's latitudes.
    Each gazetteer point is registered in the 3 x 3 cells around it, so a
    query probes only its own cell and every point within the radius is among
    its candidates.  A cell's points are one list, searched where the query meets
    it, so no table of pairs is ever sorted or stored.  Output: lat, lon,
    gazetteer_id, distance_m, road_address, gu, dong (lot record when complete,
    else road record).
    """
    r_deg = angular_radius_deg(radius_m)

    q = (points.select(F.col(lat).alias("q_lat"), F.col(lon).alias("q_lon")).distinct()
         .withColumn("band", F.floor(F.col("q_lat") / r_deg))
         .withColumn("cell", F.floor(F.col("q_lon") / lon_width(F.col("band"), r_deg))))

    g_band = F.floor(F.col("lat") / r_deg)
    cells = []
    for db in (-1, 0, 1):
        b = g_band + db
        c = F.floor(F.col("lon") / lon_width(b, r_deg))
        for dc in (-1, 0, 1):
            cells.append(F.struct(b.alias("band"), (c + dc).alias("cell")))
    gu, dong, _ = region_of_match("")
    # Points at the same place are equally near to everything, so the smallest id stands for them.
    places = gazetteer.groupBy("lat", "lon").agg(
        F.min(F.struct("id", "road_address", gu.alias("r_gu"), dong.alias("r_dong"))).alias("b"))
    near = (places.select(F.explode(F.array(*cells)).alias("_c"), F.struct("b.id", "lat", "lon").alias("place"))
            .groupBy("_c.band", "_c.cell").agg(F.collect_list("place").alias("places")))

    distances = F.transform("places", lambda p: F.struct(
        haversine_m(F.col("q_lat"), F.col("q_lon"), p["lat"], p["lon"]).alias("distance_m"), p["id"], p["lat"], p["lon"]))
    found = (q.hint("merge").join(near, ["band", "cell"]).select("q_lat", "q_lon", F.array_min(distances).alias("n"))
             .select("q_lat", "q_lon", "n.distance_m", "n.lat", "n.lon").where(F.col("distance_m") <= radius_m))
    return (found.join(places, ["lat", "lon"])
            .select(F.col("q_lat").alias("lat"), F.col("q_lon").alias("lon"),
                    F.col("b.id").alias("gazetteer_id"), "distance_m",
                    F.col("b.road_address").alias("road_address"),
                    F.col("b.r_gu").alias("gu"), F.col("b.r_dong").alias("dong")))
