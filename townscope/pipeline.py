"""One snapshot day's shared intermediates, materialised once per session.

Many jobs start from the same day's facility rows, count matrix or feature
matrix.  ``DayPipeline`` builds each on first use and cuts its lineage with
``checkpoint()`` in the shared checkpoint folder, so later jobs in the same
session (and MLlib's iterations) read the materialised rows instead of
re-running the whole ingest.  Entries are keyed by the input tables'
fingerprint, so changed inputs are rebuilt.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property, reduce
from threading import RLock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from townscope.catalog import COLIVING_SCHEMA, FACILITY_OUT, FACILITY_SCHEMA
from townscope.plans import ingest, matrix, model, warehouse
from townscope.session import checkpoint_dir, table_path
from townscope.sources.sinks import file_states, latest_run, publish
from townscope.sources.tables import Tables, as_day

INPUTS = ["dongs", "admin_map", "dong_stats", "district_stats", "gazetteer", "facilities",
          "api_pages", "preferences", "weights", "cluster_labels"]


# What the facility tables are built from, and the form they are stored in.
INGEST_INPUTS = ["dongs", "gazetteer", "facilities", "api_pages"]
INGEST_FORM = "1"


def fingerprint(t: Tables, tables: list[str] | None = None) -> str:
    """Changes whenever an input file is added, removed or rewritten, on any storage."""
    states = [state for name in tables or INPUTS for state in file_states(t.spark, t.path(name))]
    return hashlib.sha1("|".join(states).encode()).hexdigest()


def source_tag(root: str) -> str:
    """Short stable name of an input folder, used to namespace written tables."""
    return hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:10]


def _materialize(df: DataFrame) -> DataFrame:
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def out_path(t: Tables, name: str) -> str:
    """Warehouse path of a table written from the inputs under ``t.root``."""
    return table_path(t.spark, f"{source_tag(t.root)}/{name}")


def write_table(t: Tables, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
    """Replace a warehouse table and return the rows just stored."""
    run = publish(df, out_path(t, name), partition_by)
    return t.spark.read.schema(df.schema).parquet(run).select(df.columns)


def write_day(t: Tables, name: str, df: DataFrame, day, columns: list[str] | None = None,
              partition_by: list[str] | None = None) -> DataFrame:
    """Replace all that a warehouse table holds for the day and return the day's rows."""
    return write_table(t, f"{name}/std_day={day}", df, partition_by).select(columns or df.columns)


# Facility tables by the way their rows are located.
RECIPES = {
    "lot_address": ingest.lot_address_facilities,
    "geocoded": ingest.geocoded_facilities,
    "licensed": ingest.licensed_businesses,
    "academy": ingest.academies,
    "region_lookup": ingest.region_lookup_facilities,
    "coliving": ingest.coliving,
    "coordinates": None,
    "road_address": None,
    "hours": None,
}


class shared_step(cached_property):
    """A property built once, also when ingests that run side by side ask for it at the same time."""

    def __init__(self, build: Callable):
        super().__init__(build)
        self._building = RLock()

    def __get__(self, instance, owner=None):
        if instance is None:
            return self
        with self._building:
            return super().__get__(instance, owner)


class DayPipeline:
    def __init__(self, t: Tables, day):
        self.t = t
        self.day = as_day(day)
        self._ingested: dict[str, DataFrame] = {}

    @cached_property
    def inputs(self) -> str:
        """Name of the state of all that the facility tables are built from."""
        return hashlib.sha1((INGEST_FORM + fingerprint(self.t, INGEST_INPUTS)).encode()).hexdigest()[:16]

    def _facility_table(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """The day's stored facility table ``name``; built only when no session has stored it from these inputs."""
        path = out_path(self.t, f"facility/{name}/std_day={self.day}")
        run = latest_run(self.t.spark, path, self.inputs) or publish(build(), path, ["kind"], self.inputs)
        schema = COLIVING_SCHEMA if name == "coliving" else FACILITY_SCHEMA
        return self.t.spark.read.schema(schema).parquet(run).select([c.split()[0] for c in schema.split(", ")])

    @shared_step
    def api_rows(self) -> DataFrame:
        stage_days(self.t, [self.day])
        return self.t.api_rows_for_day(self.day)

    @shared_step
    def located(self) -> DataFrame:
        """Coordinate-only and hours kinds, located once (with reasons)."""
        _ = self.api_rows
        return _materialize(ingest.located_by_coordinates(self.t, self.day, coded=True))

    @property
    def by_coordinates(self) -> DataFrame:
        """Rows of the coordinate-only kinds, with the reason for those not located."""
        return self.located.where(~F.col("kind").isin(ingest.HOURS_KINDS)).select(
            "kind", F.col("std_day").cast("date").alias("std_day"), "src_key", "name", "add_str",
            F.col("lat").cast("double").alias("lat"), F.col("lon").cast("double").alias("lon"), "loc_idx", "dong_code",
            "reason")

    @property
    def hours_wide(self) -> DataFrame:
        return self.located.where(F.col("reason").isNull() & F.col("kind").isin(ingest.HOURS_KINDS))

    @cached_property
    def hours_tables(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """The stored core, weekday and weekend-holiday tables of the kinds with opening hours."""
        return (write_day(self.t, "hours/core", ingest.hours_core(self.hours_wide), self.day),
                write_day(self.t, "hours/weekday", ingest.hours_weekday(self.hours_wide), self.day),
                write_day(self.t, "hours/weekend", ingest.hours_weekend(self.hours_wide), self.day))

    def _kept(self, name: str, rows: DataFrame, columns: list[str]) -> DataFrame:
        """Located rows; the others go to the quarantine table with their reason."""
        rejects = rows.where(F.col("reason").isNotNull()).select("kind", "std_day", "src_key", "name", *columns, "reason")
        write_day(self.t, f"quarantine_{name}", rejects, self.day)
        return ingest.finish(rows.where(F.col("reason").isNull()))

    def _ingest(self, name: str) -> DataFrame:
        _ = self.api_rows
        if name == "coordinates":
            return self._kept(name, self.by_coordinates, ["lat", "lon"])
        if name == "road_address":
            return self._kept(name, _materialize(ingest.road_address_with_reasons(self.t, self.day)), ["add_str"])
        if name == "hours":
            return ingest.finish(self.hours_wide)
        return RECIPES[name](self.t, self.day)

    def ingested(self, name: str) -> DataFrame:
        """The facility table of one recipe, as stored."""
        if name not in self._ingested:
            self._ingested[name] = self._facility_table(name, lambda: self._ingest(name))
        return self._ingested[name]

    @cached_property
    def facility_rows(self) -> DataFrame:
        """All facility tables of the day, as stored; their ingests are independent and run side by side."""
        with ThreadPoolExecutor(len(RECIPES)) as pool:
            tables = list(pool.map(self.ingested, RECIPES))
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables).select(FACILITY_OUT)

    @cached_property
    def count_matrix(self) -> DataFrame:
        return _materialize(matrix.count_matrix(self.t, self.day, self.facility_rows))

    @cached_property
    def model_input(self) -> DataFrame:
        return _materialize(matrix.model_input(self.t, self.day, self.count_matrix, self.ingested("coliving")))

    @cached_property
    def composites(self) -> DataFrame:
        return _materialize(matrix.composite_features(self.model_input))

    @cached_property
    def _features(self):
        feats, scaling = model.feature_matrix(self.composites)
        return _materialize(feats), scaling

    @property
    def features(self) -> DataFrame:
        return self._features[0]

    @property
    def scaling(self) -> model.Scaling:
        return self._features[1]

    @cached_property
    def anchors(self) -> DataFrame:
        return _materialize(model.preference_anchors(self.features))

    @cached_property
    def encoded(self) -> DataFrame:
        return _materialize(model.encode_preferences(self.t.preferences, self.anchors))

    @cached_property
    def weighted(self) -> DataFrame:
        return model.weight_preferences(self.encoded, self.t.weights)

    @cached_property
    def clusters(self):
        """(model, level-1 rows, level-2 rows)."""
        m, rows1, rows2 = model.fit_clusters(self.features)
        return m, rows1, _materialize(rows2)

    @cached_property
    def mz(self) -> DataFrame:
        return warehouse.mz_population(self.t)


def stage_days(t: Tables, days) -> None:
    """Stage the days' distinct facility rows and parsed API pages once."""
    t.stage_facility_days(days, out_path(t, "staging/facilities"))
    t.stage_api_days(days)


_CACHE: dict = {}


def day_pipeline(t: Tables, day=None) -> DayPipeline:
    """The session's pipeline for (input folder, day), rebuilt when inputs change."""
    d = as_day(day) if day is not None else t.latest_day
    fp = fingerprint(t)
    key = (t.spark.sparkContext.applicationId, t.root, str(d))
    hit = _CACHE.get(key)
    if hit is not None and hit[0] == fp:
        return hit[1]
    p = DayPipeline(t, d)
    _CACHE[key] = (fp, p)
    return p
