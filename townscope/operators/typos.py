"""Addresses with typing errors, matched to the address that was meant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_ERRORS = 2


def _number(address: str) -> Column:
    """The building number: what follows the last space."""
    return F.substring_index(address, " ", -1)


def _road(address: str) -> Column:
    """All before the building number, the space included."""
    return F.substring(address, F.lit(1), F.length(address) - F.length(_number(address)))


def _with_letters_missing(text: str) -> Column:
    """Hashes of the text and of all its forms with one or two letters left out."""
    without = ("transform(sequence(0, length({t})), i -> transform(sequence(i, length({t})), j -> xxhash64(concat("
               "substring({t}, 1, i), substring({t}, i + 2, greatest(j - i - 1, 0)), "
               "substring({t}, greatest(j, i) + 2, length({t}))))))")
    return F.array_distinct(F.flatten(F.expr(without.format(t=text))))


def close_roads(wanted: DataFrame, known: DataFrame) -> DataFrame:
    """Pairs of distinct ``wanted`` and ``known`` roads at most two letters apart, with their ``distance``.

    Two such texts become equal when at most two letters are left out of each, so they meet on a shared form.  The
    edit distance then checks every pair that met.
    """
    left = wanted.select("wanted", F.explode(_with_letters_missing("wanted")).alias("form"))
    right = known.select("known", F.explode(_with_letters_missing("known")).alias("form"))
    pairs = left.join(right, "form").select("wanted", "known").distinct()
    return (pairs.withColumn("distance", F.levenshtein("wanted", "known", MOST_ERRORS))
            .where(F.col("distance") >= 0))


def correct_addresses(keys: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """For each distinct ``addr_key``, the gazetteer address that was meant.

    Candidates have the same building number and at most two wrong letters.  ``distance`` is the least among them and
    ``candidates`` the number of addresses at it; only a single one is returned, with its smallest id.  Exact matches
    are looked up directly; roads are compared once each, however many numbers they have.
    """
    points = (gazetteer.groupBy("road_address").agg(F.min(F.struct("id", "lat", "lon")).alias("p"))
              .select("road_address", F.col("p.id").alias("gazetteer_id"), "p.lat", "p.lon"))
    exact = keys.join(points.withColumn("addr_key", F.col("road_address")), "addr_key", "left")
    matched = exact.where(F.col("road_address").isNotNull()).select(
        "addr_key", F.lit(0).alias("distance"), F.lit(1).cast("bigint").alias("candidates"), "road_address",
        "gazetteer_id", "lat", "lon")
    missed = exact.where(F.col("road_address").isNull()).select(
        "addr_key", _road("addr_key").alias("wanted"), _number("addr_key").alias("number"))
    parts = points.withColumn("known", _road("road_address")).withColumn("number", _number("road_address"))
    roads = close_roads(missed.select("wanted").distinct(), parts.select("known").distinct())
    found = missed.join(roads, "wanted").join(parts, ["known", "number"])
    # Addresses at the least distance: a partial count per distance, never a list of candidates.
    per_distance = found.groupBy("addr_key", "distance").agg(
        F.count(F.lit(1)).alias("candidates"), F.min(F.struct("road_address", "gazetteer_id", "lat", "lon")).alias("a"))
    least = per_distance.groupBy("addr_key").agg(F.min(F.struct("distance", "candidates", "a")).alias("m"))
    only = F.col("m.candidates") == 1
    corrected = missed.select("addr_key").join(least, "addr_key", "left").select(
        "addr_key", "m.distance", F.coalesce("m.candidates", F.lit(0)).alias("candidates"),
        *[F.when(only, F.col(f"m.a.{c}")).alias(c) for c in ("road_address", "gazetteer_id", "lat", "lon")])
    return matched.unionByName(corrected)
