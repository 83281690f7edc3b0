"""Sources: the paged API reader and the CSV readers, on made-up inputs."""

import json
import os
import tempfile

from townscope.sources import files
from townscope.sources.api import flatten_rows
from townscope.sources.paged import page_ranges, paged_source


def _fake_fetch_factory(totals):
    # Made-up API: every service answers with rows numbered start..end.
    def fetch(service, start, end):
        total = totals[service]
        rows = [{"ID": str(i), "NAME": f"시설{i}"} for i in range(start, min(end, total) + 1)]
        code = "INFO-000" if total else "INFO-200"
        if not total:
            return json.dumps({"RESULT": {"CODE": code}})
        return json.dumps({service: {"list_total_count": total, "RESULT": {"CODE": code}, "row": rows}},
                          ensure_ascii=False)
    return fetch


def test_page_ranges_use_ceiling_division():
    assert [len(page_ranges(n, 1000)) for n in (0, 999, 1000, 1001)] == [0, 1, 1, 2]
    assert page_ranges(1001, 1000) == [(1, 1, 1000), (2, 1001, 1001)]


def test_paged_source_reads_every_page_once(spark):
    totals = {"svcA": 0, "svcB": 999, "svcC": 1000, "svcD": 2001}
    spark.dataSource.register(paged_source(_fake_fetch_factory(totals), "fake_paged_api"))
    for service, total in totals.items():
        pages = (spark.read.format("fake_paged_api").option("service", service).option("page_size", 1000).load())
        assert pages.count() == len(page_ranges(total, 1000))
        if total:
            flat = flatten_rows(pages.selectExpr("page_no AS page_id", "'p' AS portal", "service",
                                                 "DATE'2026-01-05' AS std_day", "page_no",
                                                 "TIMESTAMP'2026-01-05 00:00:00' AS fetched_at", "body"))
            ids = sorted(int(r.fields["ID"]) for r in flat.collect())
            assert ids == list(range(1, total + 1))


def test_csv_readers_typed_inferred_and_korean_legacy(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    # Made-up rows; the third file is written in the Korean Windows code page.
    utf8 = os.path.join(folder, "a.csv")
    with open(utf8, "w", encoding="utf-8") as f:
        f.write("GU,DONG,AREA\n가람구,다솜동,1.5\n가람구,똠방동,2\n")
    typed = files.read_csv_typed(spark, utf8, "GU string, DONG string, AREA double").collect()
    assert [(r.GU, r.DONG, r.AREA) for r in typed] == [("가람구", "다솜동", 1.5), ("가람구", "똠방동", 2.0)]
    inferred = files.read_csv_inferred(spark, utf8)
    assert dict(inferred.dtypes)["AREA"] == "double"
    legacy = os.path.join(folder, "b.csv")
    with open(legacy, "wb") as f:
        f.write("이름,주소\n똠양꿍,샾거리 1\n".encode("cp949"))
    rows = files.read_csv_encoded(spark, legacy, "name string, addr string").collect()
    assert [(r.name, r.addr) for r in rows] == [("똠양꿍", "샾거리 1")]
