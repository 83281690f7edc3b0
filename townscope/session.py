"""Spark session settings and shared storage locations."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Session settings the jobs are written for.  AQE re-plans joins from runtime
# sizes (turning small sides into broadcast joins with a checked size, and
# splitting skewed partitions); UTC makes date and hour boundaries stable.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.aggregatePushdown": "true",
    "spark.sql.legacy.javaCharsets": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Checkpoint files are removed once the DataFrames using them are gone.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Wide self-joins of feature vectors make constraint inference explode;
    # the jobs state their filters explicitly instead.
    "spark.sql.constraintPropagation.enabled": "false",
}

WAREHOUSE_CONF = "townscope.warehouse.dir"


def build_session(master: str | None = None, app: str = "townscope",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Set the runtime settings the jobs rely on, on an existing session."""
    for key in ("spark.sql.session.timeZone", "spark.sql.sources.partitionOverwriteMode",
                "spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled",
                "spark.sql.legacy.javaCharsets", "spark.sql.constraintPropagation.enabled"):
        spark.conf.set(key, DEFAULT_CONF[key])


def warehouse_dir(spark: SparkSession) -> str:
    """Root folder of the tables the jobs write.

    Taken from ``townscope.warehouse.dir`` when set, else from Spark's own
    ``spark.sql.warehouse.dir``; on a cluster both name shared storage.
    """
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
        root = root.rstrip("/") + "/townscope"
    return root


def table_path(spark: SparkSession, name: str) -> str:
    return warehouse_dir(spark).rstrip("/") + "/" + name


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    Only a local session may leave it out; it then gets a folder under the
    warehouse, registered with the SparkContext so ``DataFrame.checkpoint`` works.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        configured = table_path(spark, "_checkpoints")
    sc.setCheckpointDir(configured)
    return configured


def stream_checkpoint(spark: SparkSession, name: str) -> str:
    """Checkpoint location for a named streaming query, under the shared folder."""
    return table_path(spark, "_stream_checkpoints/" + name)
