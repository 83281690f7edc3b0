"""Open-data API pages: choosing one clean copy per page and flattening rows.

A page is stored as the raw JSON body the portal returned.  Bodies are parsed
with a declared envelope schema (``<service>: {list_total_count, RESULT, row}``),
keeping every row field as text, so no schema is ever inferred from the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAGE_SIZE = 1000
OK_CODE = "INFO-000"
NO_DATA_CODE = "INFO-200"

# The envelope is read as a map keyed by top-level name, so one declared schema
# serves every service: the service's own entry carries the rows, and a
# top-level RESULT entry (error or no-data bodies) carries only a CODE.
ENVELOPE_SCHEMA = (
    "MAP<STRING, STRUCT<list_total_count: BIGINT, RESULT: STRUCT<CODE: STRING, MESSAGE: STRING>,"
    " row: ARRAY<MAP<STRING, STRING>>, CODE: STRING>>"
)

PAGE_KEY = ["portal", "service", "std_day", "page_no"]


def parse_pages(pages: DataFrame) -> DataFrame:
    """Add the parsed page state: success flag, row count, announced total and rows."""
    env = F.from_json("body", ENVELOPE_SCHEMA)
    svc = F.try_element_at(env, F.col("service"))
    top = F.try_element_at(env, F.lit("RESULT"))
    svc_code = svc.getField("RESULT").getField("CODE")
    has_data = svc.isNotNull() & (svc_code == OK_CODE)
    no_data = (top.getField("CODE") == NO_DATA_CODE) | (svc_code == NO_DATA_CODE)
    rows = F.when(has_data, svc.getField("row"))
    return (pages
            .withColumn("_has_data", F.coalesce(has_data, F.lit(False)))
            .withColumn("_no_data", F.coalesce(no_data, F.lit(False)) & ~F.col("_has_data"))
            .withColumn("successful", F.col("_has_data") | F.col("_no_data"))
            .withColumn("rows", rows)
            .withColumn("n_rows", F.when(F.col("_has_data"), F.coalesce(F.size(rows), F.lit(0)))
                        .when(F.col("_no_data"), F.lit(0)).cast("int"))
            .withColumn("list_total_count",
                        F.when(F.col("_has_data"), svc.getField("list_total_count")).cast("bigint"))
            .drop("_no_data"))


def choose_pages(parsed: DataFrame, payload: list[str]) -> DataFrame:
    """One row per page key: its latest successful fetch, ties to the larger page_id.

    ``max_by`` keeps one candidate per key and task before the shuffle, so a page
    fetched many times never gathers its copies in one task.
    """
    ok = parsed.where("successful")
    order = F.struct("fetched_at", "page_id")
    keep = F.struct(*[F.col(c) for c in ["page_id", "_has_data"] + payload])
    return (ok.groupBy(*PAGE_KEY)
            .agg(F.max_by(keep, order).alias("_chosen"))
            .select(*PAGE_KEY, "_chosen.*"))


def pages_for(pages: DataFrame, service: str | None = None, day=None) -> DataFrame:
    """Filter raw pages to one service and/or day (pushed to the parquet scan)."""
    if service is not None:
        pages = pages.where(F.col("service") == service)
    if day is not None:
        pages = pages.where(F.col("std_day") == F.lit(day).cast("date"))
    return pages


def flatten_rows(pages: DataFrame) -> DataFrame:
    """One row per published record of the chosen pages: fields kept as text.

    Output: portal, service, std_day, page_no, row_pos (1-based), fields.
    """
    chosen = choose_pages(parse_pages(pages), ["rows"])
    return (chosen.where("_has_data")
            .select(*PAGE_KEY, F.posexplode("rows").alias("pos", "fields"))
            .select(*PAGE_KEY, (F.col("pos") + 1).cast("int").alias("row_pos"), "fields"))


def api_rows(pages: DataFrame, service: str, day) -> DataFrame:
    """Flattened rows of one service for one snapshot day."""
    return flatten_rows(pages_for(pages, service, day))


def field(name: str) -> Column:
    """A row field as text; null when the record lacks the key."""
    return F.try_element_at(F.col("fields"), F.lit(name))
