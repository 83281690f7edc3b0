"""Address expressions on small hand-built rows, including malformed ones.

All place names below are made up for the test.
"""

from pyspark.sql import functions as F

from townscope.functions import address


def _one(spark, expr, value):
    df = spark.createDataFrame([(value,)], "v string")
    return df.select(expr(F.col("v")).alias("out")).first()["out"]


def test_dong_from_detail_examples(spark):
    cases = {
        "3층 (대치동)": "대치동",
        "(대치동/한빛상가)": "대치동",
        "(대치동, 한빛빌딩)": None,
        "101동 202호": None,
        "2층": None,
        "종로1가": "종로1가",
        "(가나동)(다라동)": "다라동",
        "": None,
    }
    for text, want in cases.items():
        assert _one(spark, address.dong_from_detail, text) == want, text
    assert _one(spark, address.dong_from_detail, None) is None


def test_address_key_laws(spark):
    base = "가람시 나래구 다솜로 12"
    variants = [base, "가람시  나래구 다솜로   12", " 가람시 나래구 다솜로 12 ", base + "(상가동)",
                base + ", 2층", base + " (상가동), 3층"]
    for v in variants:
        assert _one(spark, address.address_key, v) == base, v
    assert _one(spark, address.address_key, "가람시 나래구 다솜로") is None
    assert _one(spark, address.address_key, "   ") is None
    assert _one(spark, address.address_key, None) is None


def test_lot_tokens_missing_tokens_are_null(spark):
    df = spark.createDataFrame([("가람시 나래구",), ("  가람시\t나래구  다솜동 1-2 ",), ("",), (None,)], "a string")
    parts = address.lot_parts("a")
    rows = df.select(parts["si_do"].alias("s"), parts["gu"].alias("g"), parts["dong"].alias("d")).collect()
    assert [tuple(r) for r in rows] == [("가람시", "나래구", None), ("가람시", "나래구", "다솜동"),
                                        (None, None, None), (None, None, None)]


def test_repair_district(spark):
    df = spark.createDataFrame([
        ("가람시 3000000 다솜로 12", "3000000", "나래구"),
        ("가람시 나래구 다솜로 12", "3000000", "나래구"),
        ("가람시 3000000 다솜로 12", None, "나래구"),
    ], "a string, c string, n string")
    out = [r[0] for r in df.select(address.repair_district("a", "c", "n")).collect()]
    assert out == ["가람시 나래구 다솜로 12", "가람시 나래구 다솜로 12", "가람시 3000000 다솜로 12"]


def test_compose_address_skips_nulls(spark):
    df = spark.createDataFrame([("가람시", None, "다솜로", "12")], "a string, b string, c string, d string")
    assert df.select(address.compose_address("a", "b", "c", "d")).first()[0] == "가람시 다솜로 12"


def test_drop_blank_keeps_textual_sentinels_unless_asked(spark):
    from townscope.functions.cleaning import drop_blank
    # Made-up values covering each missing-value form.
    df = spark.createDataFrame([(v,) for v in [None, "", " ", "None", "NULL", "-", "가람"]], "a string")
    assert sorted(r.a for r in drop_blank(df, ["a"]).collect()) == sorted([" ", "None", "NULL", "-", "가람"])
    strict = drop_blank(df, ["a"], reject_tokens=("None", "NULL", "-"))
    assert sorted(r.a for r in strict.collect()) == sorted([" ", "가람"])
