"""Training table for match forecasts: each result beside what was known of both teams on earlier days.

What is known is a running total by day of each team, pairing and player, so no
window ever holds more than the days of one of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statforge.operators.analytics import EXACT


def earlier(rows: DataFrame, by: list[str], value: str) -> DataFrame:
    """(by, date, n, total, last): for each day of a group, its non-null values on earlier days, their sum, and the last day that had rows."""
    days = rows.groupBy(*by, "date").agg(F.count(value).alias("n"), F.sum(F.col(value).cast(EXACT)).alias("total"))
    before = Window.partitionBy(*by).orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    return days.select(
        *by, "date", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n"), F.sum("total").over(before).alias("total"),
        F.max("date").over(before).alias("last"),
    )


def mean(total: Column, n: Column) -> Column:
    return F.when(n > 0, total.cast("double") / n)


def match_features(matches: DataFrame, player_stats: DataFrame) -> DataFrame:
    """One row per match between two different teams, with the result for the first one.

    matches: loaded matches with their lineups. matches1, points1 and rest1 are
    the first team's earlier matches, its mean result in them and the days
    since the last; met and met_points count those between the two; rating1 is
    the mean series rating of its lineup's players in all their earlier
    matches. The same for the second team. Matches of one day don't know each other.
    """
    matches = matches.where("team1 <> team2")
    result = F.when(F.col("score_team1") > F.col("score_team2"), 1.0).when(F.col("score_team1") < F.col("score_team2"), 0.0).otherwise(0.5)
    base = matches.select("match_id", "date", "team1", "team2", result.alias("result"), "team1_lineup", "team2_lineup")
    sides = base.select("match_id", "date", F.inline(F.array(*[
        F.struct(F.lit(k).alias("side"), F.col(f"team{k}").alias("team"), F.col(f"team{3 - k}").alias("other"),
                 (F.col("result") if k == 1 else 1 - F.col("result")).alias("result"), F.col(f"team{k}_lineup").alias("lineup"))
        for k in (1, 2)
    ])))
    teams, pairs = earlier(sides, ["team"], "result"), earlier(sides, ["team", "other"], "result")

    rated = player_stats.where("map_order = 0 AND side = 'both'").join(matches.select("match_id", "date"), "match_id")
    named = sides.select("match_id", "side", "date", F.explode(F.array_distinct(F.split("lineup", r"\|"))).alias("player_name"))
    # Days on which a player is only in a lineup count too, as their earlier ratings are asked for then.
    asked = named.select("player_name", "date", F.lit(None).cast("double").alias("rating"))
    players = earlier(rated.select("player_name", "date", "rating").unionByName(asked), ["player_name"], "rating")
    lineups = named.join(players, ["player_name", "date"]).groupBy("match_id", "side").agg(
        mean(F.sum("total"), F.sum("n")).alias("rating")
    )

    known = sides.join(teams, ["team", "date"]).join(lineups, ["match_id", "side"], "left").select(
        "match_id", "side", F.struct(
            F.col("n").alias("matches"), mean(F.col("total"), F.col("n")).alias("points"), F.datediff("date", "last").alias("rest"), "rating"
        ).alias("known"),
    ).groupBy("match_id").agg(*[F.max(F.when(F.col("side") == k, F.col("known"))).alias(f"side{k}") for k in (1, 2)])
    met = pairs.select(F.col("team").alias("team1"), F.col("other").alias("team2"), "date", F.col("n").alias("met"), mean(F.col("total"), F.col("n")).alias("met_points"))
    return base.join(known, "match_id").join(met, ["team1", "team2", "date"]).select(
        "match_id", "date", "team1", "team2", "result",
        *[F.col(f"side{k}.{c}").alias(f"{c}{k}") for c in ("matches", "points", "rest") for k in (1, 2)],
        "met", "met_points", *[F.col(f"side{k}.rating").alias(f"rating{k}") for k in (1, 2)],
    )
