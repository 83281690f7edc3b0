"""Writers for warehouse tables.

Every run writes its rows to a folder of its own, which counts once its job has
committed.  The latest committed run is the table's content, so a rerun replaces
everything an earlier one stored, an empty result included, and runs at the same
time never touch each other's files.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _folder(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether the path names a single file, on any storage."""
    fs, hadoop_path = _folder(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def publish(df: DataFrame, path: str, partition_by: list[str] | None = None, inputs: str = "") -> str:
    """Write a new run of the table at ``path`` and return the run's folder.

    ``inputs`` may name the state of the inputs, so that a later session can tell whether the run still holds.
    """
    run = f"{path}/run-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}{'-' if inputs else ''}{inputs}"
    df.write.partitionBy(*partition_by or []).parquet(run)
    return run


def latest_run(spark: SparkSession, path: str, inputs: str = "") -> str | None:
    """Folder of the latest committed run of a table, if asked only of runs from these inputs; None without one."""
    fs, folder = _folder(spark, path)
    if not fs.exists(folder):
        return None
    names = sorted((f.getPath().getName() for f in fs.listStatus(folder)), reverse=True)
    return next((f"{path}/{n}" for n in names if n.startswith("run-") and n.endswith(inputs) and
                 fs.exists(_folder(spark, f"{path}/{n}/_SUCCESS")[1])), None)


def file_states(spark: SparkSession, path: str) -> list[str]:
    """Name, size and modification time of every file at ``path``, on any storage."""
    fs, folder = _folder(spark, path)
    found = []
    if fs.exists(folder):
        files = fs.listFiles(folder, True)
        while files.hasNext():
            f = files.next()
            found.append(f"{f.getPath()}:{f.getLen()}:{f.getModificationTime()}")
    return sorted(found)


class DayStore:
    """Rows per day, each day kept in the run that last built it.

    An index names, for every day, that run and a fingerprint of the inputs it was
    built from.  Days are rebuilt together; a rebuilt day replaces its old rows whole.
    """

    INDEX = "day string, print string, run string"

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        index = latest_run(spark, f"{path}/index")
        rows = spark.read.schema(self.INDEX).parquet(index).collect() if index else []
        self.days = {r["day"]: (r["print"], r["run"]) for r in rows}

    def stale(self, prints: dict[str, str]) -> list[str]:
        """Days whose fingerprint differs from the stored one."""
        return sorted(d for d, p in prints.items() if self.days.get(d, ("", ""))[0] != p)

    def put(self, df: DataFrame, prints: dict[str, str], partition_by: list[str]) -> None:
        run = publish(df, f"{self.path}/data", partition_by)
        self.days.update({d: (p, run) for d, p in prints.items()})
        publish(self.spark.createDataFrame([(d, p, r) for d, (p, r) in sorted(self.days.items())], self.INDEX),
                f"{self.path}/index")

    def read(self, days: list[str], schema) -> DataFrame:
        """The stored rows of ``days``; a day filter reaches each run's scan."""
        runs: dict[str, list[str]] = {}
        for d in days:
            runs.setdefault(self.days[d][1], []).append(d)
        parts = [self.spark.read.schema(schema).parquet(run)
                 .where(F.col("std_day").isin([F.lit(d).cast("date") for d in own])) for run, own in runs.items()]
        out = parts[0] if parts else self.spark.createDataFrame([], schema)
        for part in parts[1:]:
            out = out.unionByName(part)
        return out


class Publication:
    """Tables that readers see change together.

    A manifest names the run that holds each table's rows for each day.  All runs are written first; then a new
    manifest takes effect in one step, so readers see either all new tables or all old ones, also when a publisher
    stops half-way.  Publishers must not run at the same time, because the later manifest would undo the other.
    """

    MANIFEST = "published_table string, std_day date, entries bigint, columns string, run string"

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def manifest(self) -> DataFrame:
        """One row per published table and day, with its number of entries and its run."""
        run = latest_run(self.spark, f"{self.path}/manifest")
        return self.spark.read.schema(self.MANIFEST).parquet(run) if run else self.spark.createDataFrame([], self.MANIFEST)

    def switch(self, day, tables: dict[str, DataFrame], entry_keys: dict[str, str], all_days: set[str]) -> DataFrame:
        """Publish the day's tables together and return their manifest rows.

        They replace what was published for the day; other days stay for the tables in ``all_days`` only.  An entry is
        a row, or a distinct value of the table's column in ``entry_keys``.
        """
        rows = []
        for name, df in tables.items():
            run = publish(df, f"{self.path}/{name}")
            stored = self.spark.read.schema(df.schema).parquet(run)
            entries = stored.select(entry_keys[name]).distinct().count() if name in entry_keys else stored.count()
            rows.append((name, day, entries, df.schema.json(), run))
        kept = [tuple(r) for r in self.manifest().collect()
                if r["published_table"] not in tables or (r["published_table"] in all_days and r["std_day"] != day)]
        publish(self.spark.createDataFrame(kept + rows, self.MANIFEST), f"{self.path}/manifest")
        return self.spark.createDataFrame(rows, self.MANIFEST)

    def read(self, name: str, day=None) -> DataFrame:
        """A table's rows as published for a day, by default for the latest one."""
        runs = {r["std_day"]: r for r in self.manifest().where(F.col("published_table") == name).collect()}
        if not runs or (day or max(runs)) not in runs:
            raise LookupError(f"{name} is not published for {day or 'any day'}")
        row = runs[day or max(runs)]
        return self.spark.read.schema(T.StructType.fromJson(json.loads(row["columns"]))).parquet(row["run"])


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append a snapshot as it is (a rerun appends again)."""
    w = df.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def export_csv(df: DataFrame, path: str) -> None:
    """Write a CSV dataset with a header line in every part file.

    Parts are written in parallel; the folder is the dated export.
    """
    df.write.mode("overwrite").option("header", True).csv(path)


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict) -> None:
    """Append rows to a relational table."""
    df.write.jdbc(url, table, mode="append", properties=properties)
