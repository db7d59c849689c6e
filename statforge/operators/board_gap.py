"""Published leaderboard figures beside those that the stored matches give.

A player with fewer stored maps than published ones has matches that were never
landed; equal maps with another kill-death difference point to wrong values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELL = ["year", "map_name", "player_id"]


def published(player_board: DataFrame) -> DataFrame:
    """(year, map_name, player_id, published_maps, published_kd_diff) from cells over all match types and versions; the best rank counts."""
    rows = player_board.where("match_type = 'all' AND cs_version = 'both' AND ranking_filter = 'All' AND player_id IS NOT NULL")
    best = rows.groupBy(*CELL).agg(F.min_by(F.struct("maps_played", "kd_diff"), "rank").alias("best"))
    return best.select(*CELL, F.col("best.maps_played").alias("published_maps"), F.col("best.kd_diff").alias("published_kd_diff"))


def stored(facts: DataFrame, ids: DataFrame) -> DataFrame:
    """(year, map_name, player_id, stored_maps, stored_kd_diff) for single years and maps, and for all of them.

    facts: loaded player lines with map and match. ids: player_id by player_name
    and team. A map where an id played under two names counts once.
    """
    team = F.when(F.col("team") == 1, F.col("team1")).when(F.col("team") == 2, F.col("team2"))
    lines = facts.where("map_order >= 1 AND side = 'both'").select(
        "match_id", "map_order", F.col("year").cast("string").alias("year"), F.concat(F.lit("de_"), F.lower("map_name")).alias("map_name"),
        "player_name", team.alias("team"), (F.col("kills") - F.col("deaths")).alias("kd"),
    )
    known = ids.where("player_id IS NOT NULL").select("player_name", "team", "player_id")
    maps = lines.join(known, ["player_name", "team"]).groupBy(*CELL, "match_id", "map_order").agg(F.sum("kd").alias("kd"))
    single = maps.groupBy(*CELL).agg(F.count("*").alias("maps"), F.sum("kd").alias("kd"))
    wider = single.withColumn("year", F.explode(F.array("year", F.lit("all")))).withColumn("map_name", F.explode(F.array("map_name", F.lit("all"))))
    return wider.groupBy(*CELL).agg(F.sum("maps").alias("stored_maps"), F.sum("kd").alias("stored_kd_diff"))


def board_gap(player_board: DataFrame, facts: DataFrame, ids: DataFrame) -> DataFrame:
    """One row per published player and cell; players without stored rows have 0 there."""
    none = F.lit(0).cast("bigint")
    return published(player_board).join(stored(facts, ids), CELL, "left").select(
        *CELL, "published_maps", F.coalesce("stored_maps", none).alias("stored_maps"),
        "published_kd_diff", F.coalesce("stored_kd_diff", none).alias("stored_kd_diff"),
    )
