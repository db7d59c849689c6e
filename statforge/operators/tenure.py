"""Who played for which team, and which leaderboard player that is."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statforge.operators.merge import keep_last


def player_team_tenure(match_results: DataFrame, player_lines: DataFrame) -> DataFrame:
    """Per player and team: first and last match, and the number of matches.

    A player is in a match by its lineup or by any of its player rows.
    ``match_results`` carries its row order; a match stored more than once
    counts as its last row says. Names are compared exactly.
    """
    matches = keep_last(
        match_results.select("match_id", "date", "team1", "team2", "team1_lineup", "team2_lineup", "_order"), ["match_id"], "_order"
    )
    sides = matches.select("match_id", "date", F.inline(F.array(*[
        F.struct(F.lit(n).alias("team_no"), F.col(f"team{n}").alias("team"), F.col(f"team{n}_lineup").alias("lineup")) for n in (1, 2)
    ]))).where(F.col("team").isNotNull())
    named = sides.select("match_id", "date", "team", F.explode(F.split("lineup", r"\|")).alias("player_name"))
    played = player_lines.select("match_id", F.col("team").alias("team_no"), "player_name").distinct()
    seen = sides.join(played, ["match_id", "team_no"]).select("match_id", "date", "team", "player_name")
    match = F.struct("date", "match_id")
    return (
        named.unionByName(seen).where(F.col("player_name") != "").distinct()
        .groupBy("player_name", "team")
        .agg(F.min(match).alias("_first"), F.max(match).alias("_last"), F.count("*").alias("matches"))
        .select(
            "player_name", "team", F.col("_first.match_id").alias("first_match_id"), F.col("_first.date").alias("first_date"),
            F.col("_last.match_id").alias("last_match_id"), F.col("_last.date").alias("last_date"), "matches",
        )
    )


def player_ids(tenure: DataFrame, player_board: DataFrame) -> DataFrame:
    """The leaderboard id of each (player_name, team), by name and team, or by name where only one player has it."""
    known = player_board.where(F.col("player_id").isNotNull()).select("player_name", "player_id", "team_name").distinct()
    by_name = known.groupBy("player_name").agg(
        F.countDistinct("player_id").alias("candidates"), F.min("player_id").alias("_by_name")
    )
    by_team = known.groupBy("player_name", F.col("team_name").alias("team")).agg(
        F.count("*").alias("_in_team"), F.min("player_id").alias("_by_team")
    )
    found = tenure.select("player_name", "team").join(by_name, "player_name", "left").join(by_team, ["player_name", "team"], "left")
    return found.select(
        "player_name", "team",
        F.when(F.col("_in_team") == 1, F.col("_by_team")).when(F.col("candidates") == 1, F.col("_by_name")).alias("player_id"),
        F.coalesce("candidates", F.lit(0)).alias("candidates"),
        F.when(F.col("_in_team") == 1, "team").when(F.col("candidates") == 1, "name")
        .when(F.col("candidates") > 1, "ambiguous").otherwise("none").alias("matched_by"),
    )
