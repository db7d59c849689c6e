"""Matches of players and teams by name, looked up in the warehouse.

The warehouse's files are ordered by match, so a name may be anywhere. Each row
group carries a Bloom filter of its names; a lookup reads only the row groups
whose filter admits one of those it wants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COLUMNS = ["kind", "name", "match_id", "team", "date", "own_team", "opponent", "own_score", "opponent_score"]


def top_names(board: DataFrame, column: str) -> list[str]:
    """Names that lead a leaderboard cell: no more than the board's grid has cells and scrapes."""
    names = board.where((F.col("rank") == 1) & (F.col(column) != "")).select(column).distinct()
    return sorted(r[0] for r in names.collect())


def history(matches: DataFrame, player_stats: DataFrame, players: list[str], teams: list[str]) -> DataFrame:
    """One row per name, match and team of the match that it was found in, with both teams and their series scores.

    Names match exactly. Players are found in any of their rows; rows without a
    loaded match, or of another team than 1 and 2, give nothing.
    """
    sides = F.array(*[
        F.struct(
            F.lit(own).alias("team"), F.col(f"team{own}").alias("own_team"), F.col(f"team{other}").alias("opponent"),
            F.col(f"score_team{own}").alias("own_score"), F.col(f"score_team{other}").alias("opponent_score"),
        ) for own, other in ((1, 2), (2, 1))
    ])
    played = player_stats.where(F.col("player_name").isin(players)).select("match_id", "team", F.col("player_name").alias("name")).distinct()
    by_player = matches.select("match_id", "date", F.inline(sides)).join(played, ["match_id", "team"]).withColumn("kind", F.lit("player"))
    found = matches.where(F.col("team1").isin(teams) | F.col("team2").isin(teams)).select("match_id", "date", F.inline(sides))
    by_team = found.where(F.col("own_team").isin(teams)).withColumns({"name": F.col("own_team"), "kind": F.lit("team")})
    return by_player.select(*COLUMNS).unionByName(by_team.select(*COLUMNS))
