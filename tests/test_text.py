import datetime as dt

from pyspark.sql import functions as F

from statforge.functions import text as T


def _one(spark, values, fn, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_listing_date(spark):
    got = _one(spark, ["Results for June 14th 2025", "Results for August 1st 2012", "Featured results", None],
               T.listing_date)
    assert got == [dt.date(2025, 6, 14), dt.date(2012, 8, 1), None, None]


def test_guarded_numbers(spark):
    assert _one(spark, ["16", "+3", "-2", "1_0", "", "x", "١٢", None], T.to_int) == [16, 3, -2, None, None, None, None, None]
    assert _one(spark, ["1.05", "67.1", "-", "1,05", "1.5d", ".5", "3."], T.to_double) == [1.05, 67.1, None, None, None, 0.5, 3.0]


def test_kd_pair(spark):
    df = spark.createDataFrame([("46-23",), ("46",), ("-5-3",), (" 7 - 8 ",), ("a-1",), (None,)], "kd string")
    k, d = T.kd_pair("kd")
    rows = [tuple(r) for r in df.select(k, d).collect()]
    assert rows == [(46, 23), (None, None), (None, None), (7, 8), (None, None), (None, None)]


def test_ids_and_urls(spark):
    assert _one(spark, ["/matches/2300614/a-vs-b", "/matches/x/", "", None], T.match_id_of) == [2300614, None, None, None]
    assert _one(spark, ["/matches/1/a", "", None], T.absolute_url) == [
        "https://www.arena-stats.test/matches/1/a", None, None]


def test_challenge_marker(spark):
    page = "<html><title>Just a Moment...</title><div id='cf-challenge-running'>"
    late = "x" * 3000 + "just a moment"
    assert _one(spark, [page, late, "<html>ok</html>"], T.challenge_marker) == ["just a moment", None, None]
    later_first = "<html><div id='CF-Challenge'>Verify you are HUMAN"
    assert _one(spark, [later_first, None], T.challenge_marker) == ["cf-challenge", None]


def test_iso_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    df = spark.createDataFrame([(dt.datetime(2026, 12, 7, 4, 22, 15, 0),)], "t timestamp")
    assert df.select(T.iso_utc("t")).first()[0] == "2026-12-07T04:22:15.000000+00:00"


def test_iso_utc_ignores_the_session_zone(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from statforge.functions.text import iso_utc

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        df = spark.createDataFrame([(dt.datetime(2026, 12, 3, 4, 5, 6, 789),)], "t timestamp")
        df = df.cache()
        utc = df.select(iso_utc("t").alias("s")).first().s
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        other = df.select(iso_utc("t").alias("s")).first().s
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
        df.unpersist()
    assert utc == other == "2026-12-03T04:05:06.000789+00:00"
