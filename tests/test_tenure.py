"""Players' time in teams and their leaderboard ids, on a few rows made up for the test."""

from pyspark.sql import functions as F

from statforge.operators.tenure import player_ids, player_team_tenure


def test_tenure_and_ids(spark):
    matches = spark.createDataFrame([
        (1, 1, "2020-01-05", "X", "Y", "ann|bo", None), (2, 2, "2020-01-02", "Y", "X", "", "ann"),
        (3, 2, "2020-01-03", "Y", "X", "", "ann"), (4, 3, "2020-01-09", None, "Z", "cy", "ann"),
    ], "row int, match_id long, date string, team1 string, team2 string, team1_lineup string, team2_lineup string")
    lines = spark.createDataFrame([(1, 1, "bo"), (1, 2, "di"), (1, 2, "di"), (2, 1, "di"), (9, 1, "ed")],
                                  "match_id long, team int, player_name string")
    tenure = player_team_tenure(matches.withColumn("_order", F.struct("row")), lines)
    assert sorted(tuple(r) for r in tenure.collect()) == [
        ("ann", "X", 2, "2020-01-03", 1, "2020-01-05", 2), ("ann", "Z", 3, "2020-01-09", 3, "2020-01-09", 1),
        ("bo", "X", 1, "2020-01-05", 1, "2020-01-05", 1), ("di", "Y", 2, "2020-01-03", 1, "2020-01-05", 2),
    ]
    board = spark.createDataFrame([(5, "ann", "X"), (5, "ann", "X"), (6, "ann", "W"), (7, "bo", "V"), (None, "di", "Y")],
                                  "player_id long, player_name string, team_name string")
    assert sorted(tuple(r) for r in player_ids(tenure, board).collect()) == [
        ("ann", "X", 5, 2, "team"), ("ann", "Z", None, 2, "ambiguous"), ("bo", "X", 7, 1, "name"), ("di", "Y", None, 0, "none"),
    ]
