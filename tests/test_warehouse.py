"""Warehouse loads: keep first, insert-or-ignore on a second load, clustered files and lookups that reach the scan."""

from pyspark.sql import functions as F

from statforge.operators import warehouse as W
from statforge.session import new_work_dir

MATCH_COLS = ("match_id long, date string, year int, month int, match_time string, team1 string, team2 string, "
              "score_team1 int, score_team2 int, event string, stage string, format string, match_url string")


def _sources(spark, matches):
    m = spark.createDataFrame(matches, MATCH_COLS).withColumn(
        "_order", F.struct(F.lit("f").alias("file"), F.monotonically_increasing_id().alias("row")))
    maps = spark.createDataFrame([(1, 1, "Nuke", 16, 3, 2020)], "match_id long, map_order int, map_name string, "
                                 "score_team1 int, score_team2 int, year int").withColumn(
        "_order", F.struct(F.lit("f").alias("file"), F.monotonically_increasing_id().alias("row")))
    stats = spark.createDataFrame(
        [(1, 1, 1, "both", "a", 20, 10, 80.0, 70.0, 1.2, 2020), (1, 1, 2, "both", "b", 10, 20, 60.0, 50.0, 0.8, 2020)],
        "match_id long, map_order int, team int, side string, player_name string, kills int, deaths int, "
        "adr double, kast double, rating double, year int").withColumn(
        "_order", F.struct(F.lit("f").alias("file"), F.monotonically_increasing_id().alias("row")))
    return {"match_results": m, "map_results": maps, "player_lines": stats}


def test_load_keeps_first_and_second_load_adds_nothing(spark):
    rows = [
        (2, "2021-01-02", 2021, 1, None, "B", "C", 2, 0, "E", None, "bo3", None),
        (1, "2020-05-01", 2020, 5, None, "A", "B", 16, 3, "E", None, "bo1", None),
        (1, "2020-05-01", 2020, 5, None, "A", "B", 3, 16, "E", None, "bo1", None),  # later repeat: ignored
        (2, "2020-12-31", 2020, 12, None, "B", "C", 0, 2, "E", None, "bo3", None),  # lower year wins
        (3, "2022-02-02", 2022, 2, None, None, "C", 1, 0, "E", None, "bo1", None),  # null team: rejected
    ]
    src = _sources(spark, rows)
    folder = new_work_dir(spark, "t-wh")
    first = W.load_all(src, folder)
    second = W.load_all(src, folder)
    assert second["matches"].count() == 0 and first["matches"].count() == 2
    got = sorted((r.match_id, r.year, r.score_team1) for r in W.matches_by(spark, folder).collect())
    assert got == [(1, 2020, 16), (2, 2020, 0)]


def test_lookups_reach_the_scan(spark, capsys):
    src = _sources(spark, [(1, "2020-05-01", 2020, 5, None, "A", "B", 16, 3, "E", None, "bo1", None)])
    folder = new_work_dir(spark, "t-wh")
    W.load_all(src, folder)
    by_team = W.matches_by(spark, folder, team="B", date_from="2020-01-01", date_to="2020-12-31")
    assert [r.match_id for r in by_team.collect()] == [1]
    stats = W.stats_by(spark, folder, match_id=1, side="both", player="a")
    assert [(r.player_name, r.kills) for r in stats.collect()] == [("a", 20)]
    capsys.readouterr()
    stats.explain("formatted")
    plan = capsys.readouterr().out
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert pushed and "EqualTo(player_name,a)" in pushed[0] and "EqualTo(match_id,1)" in pushed[0]


def test_facts_hold_every_year_unless_bounded(spark):
    matches = spark.createDataFrame([(1, "2027-02-01", 2027, "A", "B", "E")], "match_id long, date string, year int, team1 string, team2 string, event string")
    src = _sources(spark, [(1, "2027-02-01", 2027, 2, None, "A", "B", 16, 3, "E", None, "bo1", None)])
    loaded = {"matches": matches, "maps": src["map_results"], "player_stats": src["player_lines"].drop("year", "_order")}
    assert W.facts(loaded).count() == 2
    assert W.facts(loaded, 2012, 2026).count() == 0
