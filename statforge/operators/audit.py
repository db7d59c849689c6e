"""Audit of the stored match tables: values that contradict the other stored rows of their match.

Every rule compares a stored value with what other rows add up to. The rows
that belong together are grouped once for each table, and all rules on them are
read off the same group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statforge import schemas
from statforge.operators.merge import keep_last

FINDING = ["year", "match_id", "rule", "map_order", "team", "side", "player_name", "stored", "derived"]


def findings(checks: DataFrame, rules: list[tuple[str, Column, Column, Column]]) -> DataFrame:
    """Rows of ``checks`` once for each rule (name, team, stored value, derived value) they break; nulls break none."""
    tried = F.array(*[
        F.struct(F.lit(name).alias("rule"), team.cast("int").alias("team"), stored.cast("long").alias("stored"), derived.cast("long").alias("derived"))
        for name, team, stored, derived in rules
    ])
    return checks.select("year", "match_id", "map_order", "side", "player_name", F.explode(tried).alias("c")).select(
        "year", "match_id", "c.rule", "map_order", "c.team", "side", "player_name", "c.stored", "c.derived"
    ).where("stored <> derived")


def series_findings(match_results: DataFrame, map_results: DataFrame) -> DataFrame:
    """Series scores that contradict the series row, or the maps, of their match."""
    one, two = F.col("score_team1"), F.col("score_team2")
    series, played = F.col("map_order") == 0, (F.col("map_order") >= 1) & ~((one == 0) & (two == 0))
    n, unclear = F.count_if(played), F.count_if(~series & (one.isNull() | two.isNull())) > 0

    def from_maps(own: Column, other: Column) -> Column:
        score = F.when(n == 1, F.max(F.when(played, own))).when(n > 1, F.count_if(played & (own > other)))
        return F.when(~unclear, score)

    per_match = map_results.groupBy("year", "match_id").agg(
        F.max(F.when(series, one)).alias("row1"), F.max(F.when(series, two)).alias("row2"),
        from_maps(one, two).alias("maps1"), from_maps(two, one).alias("maps2"),
    )
    checks = match_results.join(per_match, ["year", "match_id"]).withColumns(
        {"map_order": F.lit(0), "side": F.lit("both"), "player_name": F.lit("")}
    )
    return findings(checks, [
        (rule, F.lit(team), F.col(f"score_team{team}"), F.col(f"{derived}{team}"))
        for rule, derived in (("series_row", "row"), ("series_score", "maps")) for team in (1, 2)
    ])


def player_findings(player_lines: DataFrame) -> DataFrame:
    """Kills and deaths that contradict those by side, or those by map."""
    values = ("kills", "deaths")
    side = lambda s, v: F.max(F.when(F.col("side") == s, F.col(v)))
    by_side = player_lines.groupBy("year", "match_id", "map_order", "team", "player_name").agg(
        *[side("both", v).alias(v) for v in values], *[(side("ct", v) + side("t", v)).alias(v + "_derived") for v in values]
    ).withColumn("side", F.lit("both"))
    total, later = F.col("map_order") == 0, F.col("map_order") >= 1
    known = lambda v: F.count_if(later & F.col(v).isNull()) == 0
    by_map = player_lines.groupBy("year", "match_id", "team", "side", "player_name").agg(
        *[F.max(F.when(total, F.col(v))).alias(v) for v in values],
        *[F.when(known(v), F.sum(F.when(later, F.col(v)))).alias(v + "_derived") for v in values],
    ).withColumn("map_order", F.lit(0))
    found = [
        findings(checks, [(f"{kind}_{v}", F.col("team"), F.col(v), F.col(v + "_derived")) for v in values])
        for kind, checks in (("side", by_side), ("map", by_map))
    ]
    return found[0].unionByName(found[1])


def audit(match_results: DataFrame, map_results: DataFrame, player_lines: DataFrame) -> DataFrame:
    """All contradictions in the stored tables (with their ``_order``), of which the last row of each key counts.

    Rules: series_row and series_score (a series score against the match's
    series row, and against its maps), side_kills and side_deaths (a player's
    total against both sides), map_kills and map_deaths (the series total
    against the maps).
    """
    matches, maps, lines = (
        keep_last(df, keys, "_order") for df, keys in (
            (match_results, schemas.MATCH_KEY), (map_results, schemas.MAP_KEY), (player_lines, schemas.PLAYER_KEY)
        )
    )
    return series_findings(matches, maps).unionByName(player_findings(lines)).select(*FINDING)
