"""Leaderboard figures beside stored ones, on a few rows made up for the test."""

from statforge.operators.board_gap import board_gap


def test_board_gap(spark):
    board = spark.createDataFrame([
        ("2020", "all", "de_nuke", "both", "All", 2, 5, 9, 40), ("2020", "all", "de_nuke", "both", "All", 1, 5, 7, 30),
        ("all", "all", "all", "both", "All", 1, 5, 90, -4), ("all", "all", "all", "both", "All", 2, 6, 3, None),
        ("all", "Lan", "all", "both", "All", 1, 5, 1, 1), ("all", "all", "all", "CS2", "All", 1, 5, 1, 1),
        ("all", "all", "all", "both", "Top20", 1, 5, 1, 1), ("all", "all", "all", "both", "All", 3, None, 1, 1),
    ], "year string, match_type string, map_name string, cs_version string, ranking_filter string, rank long, player_id long, maps_played long, kd_diff long")
    line = lambda match, order, name, team, kills, deaths, year=2020, side="both", played="Nuke": (match, order, year, "X", "Y", played, team, side, name, kills, deaths)
    facts = spark.createDataFrame([
        line(1, 1, "ann", 1, 20, 10), line(1, 1, "ann2", 1, 5, 9), line(1, 2, "ann", 1, None, 3), line(2, 1, "ann", 2, 1, 2, 2021, played="Dust2"),
        line(1, 0, "ann", 1, 99, 0), line(1, 1, "ann", 1, 99, 0, side="ct"), line(1, 1, "bo", 1, 99, 0),
    ], "match_id long, map_order int, year int, team1 string, team2 string, map_name string, team int, side string, player_name string, kills int, deaths int")
    ids = spark.createDataFrame([("ann", "X", 5), ("ann2", "X", 5), ("ann", "Y", 5), ("bo", "X", None)], "player_name string, team string, player_id long")
    assert sorted(tuple(r) for r in board_gap(board, facts, ids).collect()) == [
        ("2020", "de_nuke", 5, 7, 2, 30, 6), ("all", "all", 5, 90, 3, -4, 5), ("all", "all", 6, 3, 0, None, 0),
    ]
