"""How many rounds each player adds to a team.

A map's round difference is explained by the players of both sides: each has
one impact, and a side is worth the sum of its players' impacts. The impacts are
those with the smallest squared errors, where large impacts cost something too,
so that a player seen on few maps stays near 0. They solve a linear system with
one equation for each player, which is never built: conjugate gradients only
need what a set of impacts says about each map, and what that says about each
player, two grouped sums. The driver only sees sums over all players.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statforge.operators.strength import measured
from statforge.plans.staging import stage

#: What the square of an impact costs, in squared rounds.
COST = 100.0
#: Largest error of an impact.
PRECISE = 2e-8
MAP = ["match_id", "map_order"]


def appearances(maps: DataFrame, player_stats: DataFrame) -> DataFrame:
    """(match_id, map_order, player_name, sign, rounds) on played maps that have players of both teams.

    sign: 1 in team 1, -1 in team 2, 0 for a name that is in both. rounds: those of team 1 less those of team 2.
    """
    played = maps.where("map_order >= 1 AND NOT (score_team1 = 0 AND score_team2 = 0)").select(
        *MAP, (F.col("score_team1") - F.col("score_team2")).cast("double").alias("rounds")
    )
    lines = player_stats.where("map_order >= 1 AND side = 'both' AND team IN (1, 2)")
    both = lines.groupBy(*MAP).agg(F.min("team").alias("low"), F.max("team").alias("high")).where("low < high").select(*MAP)
    names = lines.groupBy(*MAP, "player_name").agg(F.sum(3 - 2 * F.col("team")).cast("double").alias("sign"))
    return names.join(played.join(both, MAP), MAP)


def player_impact(maps: DataFrame, player_stats: DataFrame) -> DataFrame:
    """(player_name, impact, maps) for everyone on a counted map, from the loaded map and player rows."""
    seen = stage(appearances(maps, player_stats), "appearances")
    start = seen.groupBy("player_name").agg(
        F.count("*").alias("maps"), (F.sum(F.col("sign") * F.col("sign")) + COST).alias("scale"), F.sum(F.col("sign") * F.col("rounds")).alias("left")
    )
    state, found = measured(
        start.select("player_name", "maps", "scale", F.lit(0.0).alias("impact"), "left", (F.col("left") / F.col("scale")).alias("way")),
        "impact-state", error=F.sum(F.col("left") * F.col("left")),
    )
    side = Window.partitionBy(*MAP)
    # No impact is further off than the length of what is left, divided by the cost.
    while found["error"] > (PRECISE * COST) ** 2:
        told = seen.select(*MAP, "player_name", "sign").join(state.select("player_name", "way"), "player_name")
        told = told.withColumn("told", F.sum(F.col("sign") * F.col("way")).over(side))
        bend = told.groupBy("player_name").agg(F.sum(F.col("sign") * F.col("told")).alias("bend"))
        ahead, sums = measured(
            state.join(bend, "player_name").withColumn("bend", F.col("bend") + COST * F.col("way")), "impact-way",
            size=F.sum(F.col("left") * F.col("left") / F.col("scale")), along=F.sum(F.col("way") * F.col("bend")),
            cross=F.sum(F.col("left") * F.col("bend") / F.col("scale")), square=F.sum(F.col("bend") * F.col("bend") / F.col("scale")),
        )
        far = sums["size"] / sums["along"]
        turn = max(1 - 2 * far * sums["cross"] / sums["size"] + far * far * sums["square"] / sums["size"], 0.0)
        left = F.col("left") - far * F.col("bend")
        state, found = measured(ahead.select(
            "player_name", "maps", "scale", (F.col("impact") + far * F.col("way")).alias("impact"), left.alias("left"),
            (left / F.col("scale") + turn * F.col("way")).alias("way"),
        ), "impact-state", error=F.sum(F.col("left") * F.col("left")))
    return state.select("player_name", "impact", "maps")
