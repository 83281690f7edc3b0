"""Source-quality profiles: null counts and cleaning-fault counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from townscope.functions.cleaning import is_blank, valid_coordinate


def null_profile(df: DataFrame, by: list[str], columns: list[str] | None = None) -> DataFrame:
    """Rows and null count of every column, per group, as a long table.

    One aggregate with a ``count_if`` per column (partial aggregation before
    the shuffle), then a ``stack`` to one row per (group, column).
    """
    columns = columns or df.columns
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(columns)]
    wide = df.groupBy(*by).agg(*aggs)
    pairs = ", ".join(f"'{c}', n{i}" for i, c in enumerate(columns))
    return wide.select(*by, "rows", F.expr(f"stack({len(columns)}, {pairs}) AS (column, nulls)"))


# Kinds whose coordinates come with the file and are used as given.
COORDINATE_KINDS = ["SUBWAY", "FIRE_STA", "CCTV", "HOSPITAL", "SPORT_FACILITY",
                    "ELEMENTARY", "MIDDLE", "HIGH_SCHOOL"]


def facility_reject_counts(facilities: DataFrame, open_status: str, late_days: int = 30) -> DataFrame:
    """Per (std_day, kind): raw rows by the faults that make jobs drop or repair them.

    Duplicates collapse first in a whole-row aggregate (combined map-side, so a
    heavily copied row never lands in one task whole); the fault flags are
    computed once per distinct row and weighted by its copy count.
    """
    cols = facilities.columns
    distinct = facilities.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    w = F.col("copies")

    def weighted(flag):
        return F.sum(F.when(flag, w).otherwise(0))

    bad_coords = F.col("kind").isin(COORDINATE_KINDS) & ~(valid_coordinate("lat") & valid_coordinate("lon"))
    inactive = (F.col("kind") == "RETAIL") & ~F.coalesce(F.col("status") == open_status, F.lit(False))
    late = F.col("loaded_at") > F.col("std_day").cast("timestamp") + F.expr(f"INTERVAL {late_days} DAYS")
    garbled = F.coalesce(F.col("add_old").contains("?"), F.lit(False)) | \
        F.coalesce(F.col("add_str").contains("?"), F.lit(False))
    return (distinct.groupBy("std_day", "kind").agg(
        F.sum(w).alias("rows"),
        (F.sum(w) - F.count(F.lit(1))).alias("duplicate_rows"),
        weighted(is_blank("add_old")).alias("blank_old"),
        weighted(is_blank("add_str")).alias("blank_str"),
        weighted(garbled).alias("garbled"),
        weighted(bad_coords).alias("bad_coords"),
        weighted(inactive).alias("inactive"),
        weighted(late).alias("late"))
        .select("std_day", "kind", *[F.col(c).cast("bigint") for c in
                                     ["rows", "duplicate_rows", "blank_old", "blank_str", "garbled",
                                      "bad_coords", "inactive", "late"]]))
