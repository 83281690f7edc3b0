"""File and database readers for the raw sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Korean Windows code page; Spark reads it correctly only under this name and
# with ``spark.sql.legacy.javaCharsets`` enabled.
KOREAN_LEGACY_ENCODING = "MS949"


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """CSV with a header line and inferred column types."""
    return spark.read.csv(path, header=True, inferSchema=True)


def read_csv_typed(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """CSV with a header line and a declared schema."""
    return spark.read.schema(schema).csv(path, header=True)


def read_csv_encoded(spark: SparkSession, path: str, schema: StructType | str | None = None,
                     encoding: str = KOREAN_LEGACY_ENCODING) -> DataFrame:
    """CSV in a legacy Korean encoding."""
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    reader = spark.read.option("encoding", encoding).option("header", True)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              partition_column: str | None = None, lower: int | None = None,
              upper: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Scan a relational table, in parallel ranges when a numeric column is given."""
    properties = properties or {}
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower,
                               upperBound=upper, numPartitions=num_partitions,
                               properties=properties)
    return spark.read.jdbc(url, table, properties=properties)


def read_json_typed(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """JSON lines with a declared schema."""
    return spark.read.schema(schema).json(path)
