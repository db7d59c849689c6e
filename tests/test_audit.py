"""Each rule of the audit finds a row that breaks it, and nothing in rows that agree or are incomplete."""

from pyspark.sql import functions as F

from statforge import schemas
from statforge.operators.audit import audit


def table(spark, name, rows):
    df = spark.createDataFrame(rows, schemas.STORED[name])
    return df.coalesce(1).withColumn("_order", F.struct(F.lit("f").alias("file"), F.monotonically_increasing_id().alias("row")))


def header(match_id, one, two, year=2020):
    return (match_id, "2020-01-01", year, 1, None, "a", "b", one, two, None, None, None, None, None, None)


def line(match_id, order, side, name, kills, deaths, team=1):
    return (match_id, order, team, side, name, kills, deaths, None, None, None, 2020)


def test_every_rule(spark):
    matches = [header(1, 9, 9), header(1, 2, 1), header(2, 13, 7), header(3, 2, 0), header(4, 1, None), header(5, 1, 0), header(1, 0, 0, 2021)]
    maps = [
        (1, 0, "all", 2, 0, 2020), (1, 1, "Nuke", 13, 4, 2020), (1, 2, "Train", 3, 13, 2020), (1, 3, "Dust2", 0, 0, 2020),
        (2, 1, "Nuke", 13, 8, 2020), (3, 1, "Nuke", 13, 1, 2020), (3, 2, "Train", 13, 1, 2020), (4, 0, "all", 1, 1, 2020), (5, 1, "Nuke", 0, 0, 2020),
    ]
    lines = [
        line(1, 1, "both", "x", 9, 9), line(1, 1, "both", "x", 10, 6), line(1, 1, "ct", "x", 6, 2), line(1, 1, "t", "x", 5, 4),
        line(1, 2, "both", "x", 3, 3), line(1, 0, "both", "x", 13, 8), line(1, 1, "both", "X", 1, 1), line(1, 1, "ct", "X", 0, 0),
        line(1, 0, "both", "X", None, 1), line(2, 1, "both", "y", 5, None, 2), line(2, 0, "both", "y", 6, 1, 2),
    ]
    got = audit(table(spark, "match_results", matches), table(spark, "map_results", maps), table(spark, "player_lines", lines))
    assert sorted(tuple(r)[1:] for r in got.collect()) == [
        (1, "map_deaths", 0, 1, "both", "x", 8, 9),
        (1, "series_row", 0, 2, "both", "", 1, 0),
        (1, "series_score", 0, 1, "both", "", 2, 1),
        (1, "side_kills", 1, 1, "both", "x", 10, 11),
        (2, "map_kills", 0, 2, "both", "y", 6, 5),
        (2, "series_score", 0, 2, "both", "", 7, 8),
    ]
