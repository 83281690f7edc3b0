"""Joins against the neighbourhood dimension.

The dimension grows with the data, so no join here forces a broadcast: Spark
plans a broadcast hash join from the scan's size estimate, and adaptive query
execution re-plans from the measured size (``autoBroadcastJoinThreshold`` is the
size check), falling back to a shuffle join with skew splitting beyond it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def resolve_location(df: DataFrame, dongs: DataFrame, gu: str = "gu", dong: str = "dong",
                     keep: list[str] | None = None) -> DataFrame:
    """Inner join on exact (gu, dong): adds loc_idx and dong_code, drops misses.

    Names are compared as stored; a row matching several dimension rows
    yields one row per match.  Rows without a name leave before the join, where
    they would all meet in one task.
    """
    keep = keep or ["loc_idx", "dong_code"]
    dim = dongs.select(F.col("gu").alias("_d_gu"), F.col("dong").alias("_d_dong"), *keep)
    cond = (F.col(gu) == F.col("_d_gu")) & (F.col(dong) == F.col("_d_dong"))
    named = df.where(F.col(gu).isNotNull() & F.col(dong).isNotNull())
    return named.join(dim, cond, "inner").drop("_d_gu", "_d_dong")


def resolve_location_left(df: DataFrame, dongs: DataFrame, gu: str = "gu", dong: str = "dong",
                          keep: dict[str, str] | None = None) -> DataFrame:
    """Left join on exact (gu, dong); unmatched rows keep null keys."""
    keep = keep or {"loc_idx": "loc_idx", "dong_code": "dong_code"}
    dim = dongs.select(F.col("gu").alias("_d_gu"), F.col("dong").alias("_d_dong"),
                       *[F.col(src).alias(dst) for src, dst in keep.items()])
    cond = (F.col(gu) == F.col("_d_gu")) & (F.col(dong) == F.col("_d_dong"))
    return df.join(dim, cond, "left").drop("_d_gu", "_d_dong")


def district_anchors(dongs: DataFrame) -> DataFrame:
    """The smallest loc_idx of each district name: (gu, anchor_loc_idx)."""
    return dongs.groupBy("gu").agg(F.min("loc_idx").alias("anchor_loc_idx"))


def anchor_district(df: DataFrame, dongs: DataFrame) -> DataFrame:
    """Attach each district-level row to its district's smallest loc_idx (left join)."""
    return df.join(district_anchors(dongs), "gu", "left")


def spread_to_dongs(stat: DataFrame, dongs: DataFrame) -> DataFrame:
    """Copy each anchored district row, undivided, to every dong of the district.

    The anchor's dimension row names the district (si_do, gu).
    """
    anchor = dongs.select(F.col("loc_idx").alias("anchor_loc_idx"),
                          F.col("si_do").alias("_a_si_do"), F.col("gu").alias("_a_gu"))
    members = dongs.select(F.col("si_do").alias("_m_si_do"), F.col("gu").alias("_m_gu"),
                           "dong_code", F.col("gu").alias("dong_gu"), "dong")
    return (stat.join(anchor, "anchor_loc_idx", "inner")
            .join(members, (F.col("_a_si_do") == F.col("_m_si_do")) & (F.col("_a_gu") == F.col("_m_gu")))
            .drop("_a_si_do", "_a_gu", "_m_si_do", "_m_gu"))
