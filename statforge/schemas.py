"""Explicit schemas of every table the engine reads or writes.

Schemas are never inferred: a partition folder named ``year=all`` would read
as a string and ``year=2020`` as an integer, and board years are strings while
match years are integers.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


S, I, L, D, B, TS = StringType(), IntegerType(), LongType(), DoubleType(), BooleanType(), TimestampType()

RAW_PAGES = _schema(
    ("page_id", L), ("crawl_run", L), ("kind", S), ("url", S), ("year", S), ("page_offset", I),
    ("match_id", L), ("match_type", S), ("map_name", S), ("cs_version", S), ("ranking_filter", S),
    ("html", S), ("fetched_at", TS), ("landed_at", TS),
)

# Clean page table: one row per page fetch with its status.
PAGES = StructType(RAW_PAGES.fields + [StructField("status", S, True)])

MATCH_RESULTS = _schema(
    ("match_id", L), ("date", S), ("year", I), ("month", I), ("match_time", S), ("team1", S), ("team2", S),
    ("score_team1", I), ("score_team2", I), ("event", S), ("stage", S), ("format", S), ("match_url", S),
    ("team1_lineup", S), ("team2_lineup", S),
)
MATCH_KEY = ["year", "match_id"]

MAP_RESULTS = _schema(
    ("match_id", L), ("map_order", I), ("map_name", S), ("score_team1", I), ("score_team2", I), ("year", I),
)
MAP_KEY = ["year", "match_id", "map_order"]

PLAYER_LINES = _schema(
    ("match_id", L), ("map_order", I), ("team", I), ("side", S), ("player_name", S), ("kills", I),
    ("deaths", I), ("adr", D), ("kast", D), ("rating", D), ("year", I),
)
PLAYER_KEY = ["year", "match_id", "map_order", "team", "side", "player_name"]

TEAM_BOARD = _schema(
    ("year", S), ("match_type", S), ("map_name", S), ("cs_version", S), ("rank", L), ("team_id", L),
    ("team_name", S), ("country", S), ("maps_played", L), ("kd_diff", L), ("kd_ratio", D), ("rating", D),
    ("scraped_at", S),
)
TEAM_CELL = ["year", "match_type", "map_name", "cs_version"]

PLAYER_BOARD = _schema(
    ("year", S), ("match_type", S), ("map_name", S), ("cs_version", S), ("ranking_filter", S), ("rank", L),
    ("player_id", L), ("player_name", S), ("team_id", L), ("team_name", S), ("country", S),
    ("maps_played", L), ("kd_diff", L), ("kd_ratio", D), ("rating", D), ("scraped_at", S),
)
PLAYER_CELL = ["year", "match_type", "map_name", "cs_version", "ranking_filter"]

CRAWL_PROGRESS = _schema(("combo_key", S), ("board", S), ("status", S), ("marked_at", TS))

# Warehouse targets: the stored tables under not-null, primary and unique keys.
WH_MATCHES = _schema(
    ("match_id", L), ("date", S), ("year", I), ("month", I), ("match_time", S), ("team1", S), ("team2", S),
    ("score_team1", I), ("score_team2", I), ("event", S), ("stage", S), ("format", S), ("match_url", S),
)
WH_MAPS = _schema(("match_id", L), ("map_order", I), ("map_name", S), ("score_team1", I), ("score_team2", I))
WH_PLAYER_STATS = _schema(
    ("match_id", L), ("map_order", I), ("team", I), ("side", S), ("player_name", S), ("kills", I),
    ("deaths", I), ("adr", D), ("kast", D), ("rating", D),
)

STORED = {
    "match_results": MATCH_RESULTS,
    "map_results": MAP_RESULTS,
    "player_lines": PLAYER_LINES,
    "team_board": TEAM_BOARD,
    "player_board": PLAYER_BOARD,
    "crawl_progress": CRAWL_PROGRESS,
    "raw_pages": RAW_PAGES,
}


def names(schema: StructType) -> list[str]:
    return [f.name for f in schema.fields]
