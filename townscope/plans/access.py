"""How well neighbourhoods are supplied: distances to facilities, and medical care by hour of the week."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from townscope.catalog import HOUR_DAYS
from townscope.functions.cleaning import valid_coordinate
from townscope.functions.geo import EARTH_RADIUS_M, angular_radius_deg, haversine_m
from townscope.operators.gazetteer import lon_width
from townscope.plans.model import materialize

FIRST_RING_M = 500.0
WIDEN = 4
FARTHEST_M = math.pi * EARTH_RADIUS_M


def _cells_around(lat: str, lon: str, r_deg: float):
    """The grid cells, given by latitude band and number, that hold all points within the radius of a point.

    Points near the date line also get the cells on its other side.
    """
    cells = []
    for step in (-1, 0, 1):
        band = F.floor(F.col(lat) / r_deg) + step
        width = lon_width(band, r_deg)
        for turn in (-360, 0, 360):
            middle = F.floor((F.col(lon) + turn) / width)
            for side in (-1, 0, 1):
                cells.append(F.struct(band.alias("band"), (middle + side).alias("cell"),
                                      ((middle + side + 1) * width >= -180).alias("east"),
                                      ((middle + side) * width <= 180).alias("west")))
    return F.filter(F.array_distinct(F.array(*cells)), lambda c: c["east"] & c["west"])


def within_ring(waiting: DataFrame, places: DataFrame, radius: float, last: bool) -> DataFrame:
    """The nearest place of the wanted kind within the radius of each waiting centre; the last ring has no limit.

    A centre is copied to all cells around it.  Spark would take these copies for a small table and send them to every
    task by way of the driver, so the join is made to shuffle.
    """
    r_deg = angular_radius_deg(min(radius, FARTHEST_M) * 1.000001)
    band = F.floor(F.col("lat") / r_deg)
    gridded = places.withColumn("band", band).withColumn("cell", F.floor(F.col("lon") / lon_width(band, r_deg)))
    rings = (waiting.select("*", F.explode(_cells_around("c_lat", "c_lon", r_deg)).alias("_c"))
             .select("*", "_c.band", "_c.cell").drop("_c").distinct())
    return (rings.hint("merge").join(gridded, ["kind", "band", "cell"])
            .withColumn("distance_m", haversine_m("c_lat", "c_lon", "lat", "lon")).where(F.lit(last) | (F.col("distance_m") <= radius))
            .groupBy("dong_code", "kind").agg(F.min(F.struct("distance_m", "place")).alias("best")))


def nearest_facilities(dongs: DataFrame, facilities: DataFrame) -> DataFrame:
    """For every neighbourhood centre and kind, the distance to the nearest facility, and one that lies there.

    The search starts in the grid cells within ``FIRST_RING_M``; only centres that found nothing so near go on to
    cells ``WIDEN`` times as large.  The last ring spans the earth.  Centres within a degree of a pole are not
    searched exactly.  Of equally near facilities the one with the smallest neighbourhood code and name is returned.
    """
    places = materialize(
        facilities.where(valid_coordinate("lat") & valid_coordinate("lon")).groupBy("kind", "lat", "lon")
        .agg(F.min(F.struct(F.col("dong_code").alias("facility_dong_code"), "name")).alias("place")))
    kinds = [r[0] for r in places.select("kind").distinct().collect()]
    waiting = dongs.select(F.col("dong_code").cast("bigint"), F.col("lat").alias("c_lat"), F.col("lon").alias("c_lon"),
                           F.explode(F.array(*map(F.lit, kinds)).cast("array<string>")).alias("kind"))
    found, radius, last = [], FIRST_RING_M, False
    while not last:
        last = radius >= FARTHEST_M
        found.append(materialize(within_ring(waiting, places, radius, last)))
        waiting = materialize(waiting.join(found[-1], ["dong_code", "kind"], "left_anti"))
        last = last or waiting.isEmpty()
        radius *= WIDEN
    best = found[0]
    for ring in found[1:]:
        best = best.unionByName(ring)
    return best.select("dong_code", "kind", "best.distance_m", "best.place.facility_dong_code", "best.place.name")


def open_medical_care(dongs: DataFrame, hours: DataFrame) -> DataFrame:
    """Open hospitals and pharmacies per neighbourhood, day of the week (holidays are an eighth day) and hour.

    A place adds one at its first full hour and takes it away at its closing hour, so the sums up to an hour count the
    open places and no place is copied to all its hours.  Times are ``HHMM``; a place that closes no later than it
    opens stays open until midnight, and one with a missing or malformed time is closed that day.
    """
    days = ", ".join(f"'{d}', start_{d}, end_{d}" for d in HOUR_DAYS)
    times = hours.select("dong_code", "kind", F.expr(f"stack({len(HOUR_DAYS)}, {days}) AS (day, opens, closes)"))
    valid = F.col("opens").rlike(r"\A[0-9]{4}\z") & F.col("closes").rlike(r"\A[0-9]{4}\z")
    opens, closes = (F.ceil(F.col(c).try_cast("int") / 100).cast("int") for c in ("opens", "closes"))
    end = F.when(F.col("closes") <= F.col("opens"), 24).otherwise(F.least(closes, F.lit(24)))
    spans = times.where(valid).select("dong_code", "kind", "day", opens.alias("first"), end.alias("end")).where("first < end")
    changes = (spans.select("dong_code", "kind", "day", F.explode(F.array(
        F.struct(F.col("first").alias("hour"), F.lit(1).alias("n")), F.struct(F.col("end").alias("hour"), F.lit(-1).alias("n"))))
        .alias("c")).groupBy("dong_code", "day", "c.hour")
        .agg(*[F.sum(F.when(F.col("kind") == k, F.col("c.n")).otherwise(0)).alias(n)
               for k, n in (("HOSPITAL", "hospitals"), ("PHARMACY", "pharmacies"))]))
    week = (dongs.select(F.col("dong_code").cast("bigint"), "gu", "dong", F.explode(F.array(*map(F.lit, HOUR_DAYS))).alias("day"))
            .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23)))))
    until = Window.partitionBy("dong_code", "day").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    return week.join(changes, ["dong_code", "day", "hour"], "left").select(
        "dong_code", "gu", "dong", "day", "hour",
        *[F.sum(F.coalesce(n, F.lit(0))).over(until).cast("bigint").alias(n) for n in ("hospitals", "pharmacies")])
