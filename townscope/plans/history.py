"""The facility stock over all snapshot days: changes from day to day, and one row per unchanged record."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from townscope.plans.model import materialize

# What makes two facility records of different days the same.
RECORD = ["kind", "cate_code", "src_key", "name", "add_str", "lat", "lon", "dong_code"]


def keyed_by_content(rows: DataFrame) -> DataFrame:
    """Give rows whose source has no record numbers a key made of name and place."""
    place = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("name", "lat", "lon", "dong_code")]
    return rows.withColumn("src_key", F.coalesce("src_key", F.sha2(F.concat_ws("|", *place), 256)))


def facility_changes(rows: DataFrame, days: list) -> DataFrame:
    """Per (std_day, kind, dong_code): facilities present, opened and closed.

    A facility is a (kind, src_key) pair; it opened on day d when present on d
    but not on the previous snapshot day, and closed on d when present on the
    previous day but not on d (counted in its previous neighbourhood).  A key with
    rows in several neighbourhoods counts in the one with the smallest code.  The
    first day has no previous day, so its opened and closed are null.  Both
    comparisons are anti-joins on (kind, src_key, day), so no facility's
    history is ever gathered in one task.  All comparisons read the same stored
    list of who was present, so the rows are built only once.
    """
    days = sorted(days)
    nxt = F.create_map(*[x for a, b in zip(days, days[1:]) for x in (F.lit(str(a)).cast("date"),
                                                                     F.lit(str(b)).cast("date"))])
    present = materialize(rows.where(F.col("src_key").isNotNull()).groupBy("std_day", "kind", "src_key")
                          .agg(F.min("dong_code").alias("dong_code")))
    shifted = (present.withColumn("std_day", F.element_at(nxt, F.col("std_day")))
               .where(F.col("std_day").isNotNull()))
    key = ["std_day", "kind", "src_key"]
    opened = present.join(shifted.select(*key), key, "left_anti").withColumn("_o", F.lit(1))
    closed = shifted.join(present.select(*key), key, "left_anti").withColumn("_c", F.lit(1))
    counts = (present.select("std_day", "kind", "dong_code", F.lit(1).alias("_p"), F.lit(0).alias("_o"),
                             F.lit(0).alias("_c"))
              .unionByName(opened.select("std_day", "kind", "dong_code", F.lit(0).alias("_p"), "_o",
                                         F.lit(0).alias("_c")))
              .unionByName(closed.select("std_day", "kind", "dong_code", F.lit(0).alias("_p"),
                                         F.lit(0).alias("_o"), "_c")))
    first = F.col("std_day") == F.lit(str(days[0])).cast("date")
    agg = counts.groupBy("std_day", "kind", "dong_code").agg(
        F.sum("_p").alias("facilities"), F.sum("_o").alias("opened"), F.sum("_c").alias("closed"))
    return agg.select("std_day", "kind", F.col("dong_code").cast("bigint"),
                      F.col("facilities").cast("bigint"),
                      F.when(~first, F.col("opened")).cast("bigint").alias("opened"),
                      F.when(~first, F.col("closed")).cast("bigint").alias("closed"))


def _days(days: list[dt.date]):
    return F.array(*map(F.lit, days)).cast("array<date>")


def versions(present: DataFrame, days: list[dt.date]) -> DataFrame:
    """One row per record, number of copies and run of successive snapshot days with that number.

    ``present`` has a row per record and day, with ``copies`` and the day ``since`` which it has been unchanged.
    Copies are counted beforehand, so a window holds at most one row per snapshot day.
    """
    days_before = F.array_position(_days(days), F.col("day")) - F.row_number().over(
        Window.partitionBy(*RECORD, "copies").orderBy("day"))
    return (present.withColumn("_run", days_before).groupBy(*RECORD, "copies", "_run")
            .agg(F.min("since").alias("first_day"), F.max("day").alias("last_day")).drop("_run"))


def updated_versions(stored: DataFrame | None, marts: DataFrame, days: list[dt.date], changed: list[dt.date]
                     ) -> tuple[DataFrame, list[dt.date]]:
    """Versions after some days were added, replaced or removed, and the last days whose versions they replace.

    ``marts`` holds the rows of the changed days that still exist.  Versions that ended before the day preceding the
    first change stay as they are.  The later unchanged days are read back from ``stored``, not built again.
    """
    earlier = [d for d in days if d < min(changed)]
    open_day = earlier[-1:]
    redone = open_day + [d for d in days if d >= min(changed)]
    present = marts.groupBy(*RECORD, F.col("std_day").alias("day")).agg(F.count(F.lit(1)).alias("copies")).withColumn("since", F.col("day"))
    kept = [d for d in redone if d not in changed]
    if stored is not None and kept:
        covered = F.filter(_days(kept), lambda d: (d >= F.col("first_day")) & (d <= F.col("last_day")))
        back = stored.select(*RECORD, "copies", "first_day", F.explode(covered).alias("day"))
        since = F.when(F.col("day").isin(open_day), F.col("first_day")).otherwise(F.col("day")) if open_day else F.col("day")
        present = present.unionByName(back.withColumn("since", since).drop("first_day"))
    return versions(present, redone), redone
