"""A synced warehouse equals a fresh load, and its list of changes is complete."""

from pyspark.sql import functions as F

from statforge.operators import warehouse as W
from statforge.operators.sync import sync
from statforge.plans.staging import stage
from statforge.schemas import MAP_RESULTS, MATCH_RESULTS, PLAYER_LINES
from statforge.session import new_work_dir


def sources(spark, matches, maps, lines):
    """Stored tables with the given values in their required columns and null elsewhere."""
    def table(schema, names, rows):
        given = spark.createDataFrame([(k, *r) for k, r in enumerate(rows)], "row int, " + names)
        return given.select(*[(F.col(f.name) if f.name in given.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema], F.struct("row").alias("_order"))

    return {
        "match_results": table(MATCH_RESULTS, "match_id long, date string, year int, month int, team1 string, team2 string, score_team1 int, score_team2 int, event string", matches),
        "map_results": table(MAP_RESULTS, "match_id long, map_order int, map_name string, score_team1 int, score_team2 int, year int", maps),
        "player_lines": table(PLAYER_LINES, "match_id long, map_order int, team int, side string, player_name string, kills int, year int", lines),
    }


def test_sync(spark):
    match = lambda k, event="E", score=2: (k, "2020-01-01", 2020, 1, "X", "Y", score, 0, event)
    old = sources(spark, [match(1), match(2), match(3, None)], [(1, 1, "Nuke", 16, 3, 2020), (2, 1, "Nuke", 16, 4, 2020)],
                  [(1, 1, 1, "both", "ann", 5, 2020), (1, 1, 1, "both", "bo", None, 2020)])
    new = sources(spark, [match(1, "e"), match(3, None), match(4), match(4, "later"), match(None)], [(1, 1, "Nuke", 16, 3, 2020), (2, 1, "Nuke", 16, 4, 2020)],
                  [(1, 1, 1, "both", "Ann", 5, 2020), (1, 1, 1, "both", "bo", None, 2020)])
    folder, fresh = new_work_dir(spark, "t-sync"), new_work_dir(spark, "t-fresh")
    W.load_all(old, folder)
    W.load_all(new, fresh)
    found = sorted(tuple(r) for r in sync(new, folder).collect())
    assert found == [
        ("matches", 1, 0, 0, "", "", "update"), ("matches", 2, 0, 0, "", "", "delete"), ("matches", 4, 0, 0, "", "", "insert"),
        ("player_stats", 1, 1, 1, "both", "Ann", "insert"), ("player_stats", 1, 1, 1, "both", "ann", "delete"),
    ]
    for t in W.TARGETS:
        rows = [sorted(W.read_target(spark, f, t).collect(), key=str) for f in (folder, fresh)]
        assert rows[0] == rows[1]
    assert sync(new, folder).collect() == []
    # Into an empty warehouse, as after a stop that left nothing, a sync is a load.
    assert sync(new, new_work_dir(spark, "t-sync")).count() == sum(W.read_target(spark, fresh, t).count() for t in W.TARGETS)


def test_new_rows_are_dealt_by_key_once(spark, monkeypatch):
    plans = {}
    monkeypatch.setattr("statforge.operators.sync.stage", lambda df, name: plans.update({name: df._jdf.queryExecution().executedPlan().toString()}) or stage(df, name))
    rows = sources(spark, [(1, "2020-01-01", 2020, 1, "X", "Y", 2, 0, "E")], [(1, 1, "Nuke", 16, 3, 2020)], [(1, 1, 1, "both", "ann", None, 2020)])
    folder = new_work_dir(spark, "t-sync")
    W.load_all(rows, folder)
    assert sync(rows, folder).collect() == []
    # One exchange for the new rows and one for the old ones; the list of changes needs none.
    assert [plans["sync-" + t.name].count("Exchange hashpartitioning") for t in W.TARGETS] == [2, 2, 2]
    assert "Exchange" not in plans["sync-changes"]
