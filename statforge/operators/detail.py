"""Nested match details to the three flat stored tables.

A nested match record carries its header fields and an array of maps, each
with six player lists (team 1 and 2 by side both, ct, t). Flattening is a
chain of ``inline``/``explode`` steps, one output per stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statforge import schemas
from statforge.operators.merge import SEQ

PLAYER_LISTS = [
    ("players_team1", 1, "both"), ("players_team2", 2, "both"),
    ("players_team1_ct", 1, "ct"), ("players_team2_ct", 2, "ct"),
    ("players_team1_t", 1, "t"), ("players_team2_t", 2, "t"),
]


def flatten_headers(nested: DataFrame) -> DataFrame:
    return nested.select(*schemas.MATCH_RESULTS.names)


def flatten_maps(nested: DataFrame, keep_place: bool = False) -> DataFrame:
    m = nested.select("match_id", "year", F.posexplode("maps").alias("map_at", "m"))
    return m.select(
        "match_id", F.col("m.order").alias("map_order"), F.col("m.name").alias("map_name"),
        F.col("m.score_team1").alias("score_team1"), F.col("m.score_team2").alias("score_team2"), "year",
        *([_place("map_at")] if keep_place else []),
    )


def flatten_players(nested: DataFrame, keep_place: bool = False) -> DataFrame:
    m = nested.select("match_id", "year", F.posexplode("maps").alias("map_at", "m"))
    lists = F.array(*[
        F.struct(F.lit(team).alias("team"), F.lit(side).alias("side"), F.col("m." + name).alias("players"))
        for name, team, side in PLAYER_LISTS
    ])
    per_list = m.select("match_id", "year", "map_at", F.col("m.order").alias("map_order"), F.explode(lists).alias("l"))
    p = per_list.select(
        "match_id", "year", "map_at", "map_order", "l.team", "l.side", F.posexplode("l.players").alias("player_at", "p")
    )
    return p.select(
        "match_id", "map_order", "team", "side", F.col("p.name").alias("player_name"),
        F.col("p.kills").alias("kills"), F.col("p.deaths").alias("deaths"), F.col("p.adr").alias("adr"),
        F.col("p.kast").alias("kast"), F.col("p.rating").alias("rating"), "year",
        *([_place("map_at", "player_at")] if keep_place else []),
    )


def _place(first: str, second: str | None = None):
    """Order column for merges: rows of a batch come after stored ones, then in the order they have in their record."""
    return F.struct(
        F.lit(1).alias("tier"), F.lit("").alias("file"), F.col(first).cast("bigint").alias("a"),
        (F.col(second) if second else F.lit(0)).cast("bigint").alias("b"),
    ).alias(SEQ)


def flatten(nested: DataFrame) -> dict[str, DataFrame]:
    """Header, map and player rows of nested match records."""
    return {"matches": flatten_headers(nested), "maps": flatten_maps(nested), "stats": flatten_players(nested)}


def to_merge(nested: DataFrame) -> dict[str, DataFrame]:
    """The same rows with their order column, ready to be merged into stored tables.

    A record that comes twice is merged as often; which of its values stay then
    isn't defined where the copies differ.
    """
    headers = flatten_headers(nested).withColumn("map_at", F.lit(0)).withColumn(SEQ, _place("map_at")).drop("map_at")
    return {"matches": headers, "maps": flatten_maps(nested, True), "stats": flatten_players(nested, True)}
