"""Access to the raw input tables, stored one parquet dataset per table."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from townscope.session import apply_job_conf


class Tables:
    """Lazy handles on the raw tables under one folder (``<root>/<name>.parquet``).

    Every property is a fresh lazy scan, so filters and projections written
    against it reach the parquet reader (pushed filters, pruned columns).
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._api_days: dict[str, DataFrame] = {}
        self._staged = None
        apply_job_conf(spark)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    dongs = property(lambda self: self.read("dongs"))
    admin_map = property(lambda self: self.read("admin_map"))
    dong_stats = property(lambda self: self.read("dong_stats"))
    district_stats = property(lambda self: self.read("district_stats"))
    gazetteer = property(lambda self: self.read("gazetteer"))
    facilities = property(lambda self: self.read("facilities"))
    api_pages = property(lambda self: self.read("api_pages"))
    preferences = property(lambda self: self.read("preferences"))
    request_log = property(lambda self: self.read("request_log"))
    served_recommendations = property(lambda self: self.read("served_recommendations"))
    posts = property(lambda self: self.read("posts"))
    weights = property(lambda self: self.read("weights"))
    cluster_labels = property(lambda self: self.read("cluster_labels"))

    @cached_property
    def latest_day(self) -> dt.date:
        """The most recent snapshot day present in the facility files.

        Computed by one aggregate (answered from parquet footers when
        aggregate push-down applies); it is a single scalar.
        """
        return self.facilities.agg(F.max("std_day")).first()[0]

    def api_rows_for_day(self, day) -> DataFrame:
        """Flattened API rows of one snapshot day (or a list of days), all services.

        Lazy unless the days were staged; a service filter on the lazy form is
        pushed down to the page scan.
        """
        days = day if isinstance(day, (list, tuple, set)) else [day]
        staged = [self._api_days.get(str(d)) for d in days]
        if all(x is not None for x in staged) and len({id(x) for x in staged}) == 1:
            return staged[0].where(F.col("std_day").isin([F.lit(str(d)).cast("date") for d in days]))
        from townscope.sources.api import flatten_rows
        pages = self.api_pages.where(F.col("std_day").isin([F.lit(str(d)).cast("date") for d in days]))
        return flatten_rows(pages)

    def stage_api_days(self, days) -> None:
        """Parse and flatten the days' API pages once, for reuse by every
        dataset (lineage cut in the shared checkpoint folder)."""
        from townscope.session import checkpoint_dir
        days = list(days) if isinstance(days, (list, tuple, set)) else [days]
        todo = [d for d in days if str(d) not in self._api_days]
        if todo:
            checkpoint_dir(self.spark)
            rows = self.api_rows_for_day(todo).checkpoint(eager=True)
            for d in todo:
                self._api_days[str(d)] = rows

    def facility_rows_for_day(self, day) -> DataFrame:
        """Raw facility rows of one day (or a list of days), exact duplicates once.

        Read from the staged copy when every day was staged (partition pruning
        by day and kind), else a lazy filtered scan with a distinct.
        """
        days = day if isinstance(day, (list, tuple, set)) else [day]
        cond = F.col("std_day").isin([F.lit(str(d)).cast("date") for d in days])
        if self._staged is not None and all(str(d) in self._staged.days for d in days):
            return self._staged.read([str(d) for d in days], self.facilities.schema)
        return self.facilities.where(cond).distinct()

    def day_fingerprints(self, days) -> dict:
        """Row count and an order-independent content checksum of each day's
        facility rows (one aggregate; any added, removed or changed row
        changes it)."""
        cond = F.col("std_day").isin([F.lit(str(d)).cast("date") for d in days])
        fac = self.facilities
        rows = (fac.where(cond).groupBy("std_day")
                .agg(F.count(F.lit(1)).alias("n"), content_checksum(fac.columns).alias("sum")).collect())
        return {str(r["std_day"]): f"{r['n']}|{r['sum']}" for r in rows}

    def stage_facility_days(self, days, root: str) -> None:
        """Write the days' distinct facility rows once, partitioned by day and
        kind, so each dataset job reads only its days and kinds instead of
        rescanning and re-deduplicating the table.

        Days whose rows did not change since they were staged are not rewritten.
        Rows are range-partitioned by (day, kind, key) before the write, so each
        task writes a few contiguous partitions and a large kind is split over
        several tasks.
        """
        from townscope.sources.sinks import DayStore
        days = list(days) if isinstance(days, (list, tuple, set)) else [days]
        if self._staged is not None and all(str(d) in self._staged.days for d in days):
            return
        store = DayStore(self.spark, root)
        prints = {str(d): "" for d in days} | self.day_fingerprints(days)
        stale = store.stale(prints) + [d for d in prints if d not in store.days and not prints[d]]
        if stale:
            cond = F.col("std_day").isin([F.lit(d).cast("date") for d in stale])
            parts = max(1, int(self.spark.conf.get("spark.sql.shuffle.partitions")))
            rows = (self.facilities.where(cond).distinct()
                    .repartitionByRange(parts, "std_day", "kind", "src_key"))
            store.put(rows, {d: prints[d] for d in stale}, ["std_day", "kind"])
        self._staged = store


def content_checksum(columns: list[str]):
    """Sum of per-row 64-bit hashes, as a decimal so it cannot overflow."""
    return F.sum(F.xxhash64(*[F.col(c) for c in columns]).cast("decimal(38,0)"))


def as_day(day) -> dt.date:
    if isinstance(day, dt.datetime):
        return day.date()
    if isinstance(day, dt.date):
        return day
    return dt.date.fromisoformat(str(day))


def month_of(day) -> dt.date:
    d = as_day(day)
    return d.replace(day=1)
