"""Deterministic surrogate keys.

A row's code is a hash of its content plus its rank among rows identical to
it.  Identical rows are interchangeable, so any assignment of ranks 1..n to a
group of n copies yields the same multiset of (row, code) pairs: the result
does not depend on input order, partitioning or reruns.

Copies are counted by a whole-row aggregate (combined map-side, so a heavily
copied row never travels whole to one task), and each group is re-emitted as
its n coded copies in chunks of at most ``chunk_rows`` rows, the chunks
spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_ROWS = 10000


def content_hash(columns: list[str]):
    """Hash of the exact values; times count to the microsecond."""
    exact = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in columns]), exact), 256)


def with_row_code(df: DataFrame, name: str = "facility_code", columns: list[str] | None = None,
                  chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Add a stable unique code: ``<sha256 of row>-<rank among identical rows>``."""
    columns = columns or df.columns
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    last_chunk = F.floor((F.col("_n") - 1) / chunk_rows)
    chunks = (groups.withColumn("_h", content_hash(columns))
              .withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), last_chunk.cast("bigint"))))
              .repartition("_h", "_chunk"))
    first = F.col("_chunk") * chunk_rows + 1
    last = F.least(F.col("_n"), (F.col("_chunk") + 1) * chunk_rows)
    coded = chunks.withColumn("_r", F.explode(F.sequence(first, last)))
    return coded.select(*df.columns, F.concat_ws("-", F.col("_h"), F.col("_r").cast("string")).alias(name))
