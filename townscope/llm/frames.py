"""Helpers shared by the corpus operators: shared storage, folds, text columns."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from townscope.session import checkpoint_dir

FOLDS = 5
HELD_OUT_FOLD = 0


def new_folder(spark: SparkSession, name: str) -> str:
    """Path of a folder that does not exist yet, on the storage all executors share."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a table on shared storage and read back.

    Later steps read the table instead of repeating the work behind it, also after an executor is lost.
    """
    spark = df.sparkSession
    path = new_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` is called that, in any case."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def held_out(key: Column) -> Column:
    """True for the fifth of the keys that models are never fitted on."""
    return F.crc32(key.cast("string").cast("binary")) % FOLDS == HELD_OUT_FOLD


def row_hash(*cols: Column) -> Column:
    """A hash of the columns, spread evenly over the doubles from 0 to 1."""
    return (F.shiftrightunsigned(F.xxhash64(*cols), 11) / F.lit(float(1 << 53))).cast("double")
