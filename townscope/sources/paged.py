"""A paged open-data API as a Spark data source (Python Data Source API).

The planner asks the first page for the announced total, then plans one input
partition per page, so pages are fetched in parallel by executors instead of
in a loop on one machine.  Page i covers rows (i-1)*size+1 .. i*size, and the
page count is the ceiling of total/size (an exact multiple needs no extra
page).  The fetch function is injected: ``fetch(service, start, end) -> str``
returns the raw JSON body for that row range.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

PAGE_SCHEMA = "service string, page_no int, first_row int, last_row int, body string"


class _Page(InputPartition):
    def __init__(self, page_no: int, first: int, last: int):
        super().__init__(page_no)
        self.page_no, self.first, self.last = page_no, first, last


def announced_total(body: str, service: str) -> int:
    """``list_total_count`` of a page body; 0 when the body has none."""
    try:
        doc = json.loads(body)
    except ValueError:
        return 0
    return int(((doc or {}).get(service) or {}).get("list_total_count") or 0)


def page_ranges(total: int, size: int) -> list[tuple[int, int, int]]:
    return [(i, (i - 1) * size + 1, min(i * size, total)) for i in range(1, math.ceil(total / size) + 1)]


def paged_source(fetch: Callable[[str, int, int], str], name: str = "paged_api") -> type[DataSource]:
    """Build a data source class bound to ``fetch``; register it with
    ``spark.dataSource.register`` and read with
    ``spark.read.format(name).option("service", ...).option("page_size", 1000)``."""

    class _Reader(DataSourceReader):
        def __init__(self, options):
            self.service = options["service"]
            self.size = int(options.get("page_size", 1000))

        def partitions(self):
            first = fetch(self.service, 1, self.size)
            total = announced_total(first, self.service)
            return [_Page(i, a, b) for i, a, b in page_ranges(total, self.size)]

        def read(self, partition: _Page):
            if partition is None:  # no pages announced: Spark still runs one empty task
                return
            body = fetch(self.service, partition.first, partition.last)
            yield (self.service, partition.page_no, partition.first, partition.last, body)

    class _Source(DataSource):
        @classmethod
        def name(cls):
            return name

        def schema(self):
            return PAGE_SCHEMA

        def reader(self, schema):
            return _Reader(self.options)

    return _Source
