"""Nested match details flatten to header, map and per-player rows, one per list entry and side."""

from statforge.operators import detail

NESTED = (
    "match_id long, date string, year int, month int, match_time string, team1 string, team2 string, "
    "score_team1 int, score_team2 int, event string, stage string, format string, match_url string, "
    "team1_lineup string, team2_lineup string, maps array<struct<order:int, name:string, score_team1:int, "
    "score_team2:int, " + ", ".join(
        f"{n}:array<struct<name:string, kills:int, deaths:int, adr:double, kast:double, rating:double>>"
        for n, _, _ in detail.PLAYER_LISTS) + ">>"
)


def _players(*names):
    return [(n, 10, 5, 80.0, 70.0, 1.1) for n in names]


def test_flatten_nested_record(spark):
    m1 = (1, "Nuke", 16, 3, _players("a", "b"), _players("c"), _players("a"), [], [], [("c", None, None, None, None, None)])
    m2 = (2, "Train", 5, 16, [], [], [], [], [], [])
    rec = (7, "2020-01-02", 2020, 1, "2nd", "X", "Y", 2, 0, "Cup", None, "bo3", "u", "a|b", "c", [m1, m2])
    empty = (8, "2020-01-03", 2020, 1, None, "X", "Z", 1, 0, "Cup", None, "bo1", None, None, None, [])
    flat = detail.flatten(spark.createDataFrame([rec, empty], NESTED))
    assert sorted(r.match_id for r in flat["matches"].collect()) == [7, 8]
    assert sorted(tuple(r) for r in flat["maps"].collect()) == [(7, 1, "Nuke", 16, 3, 2020), (7, 2, "Train", 5, 16, 2020)]
    stats = sorted((r.map_order, r.team, r.side, r.player_name, r.kills) for r in flat["stats"].collect())
    assert stats == [
        (1, 1, "both", "a", 10), (1, 1, "both", "b", 10), (1, 1, "ct", "a", 10),
        (1, 2, "both", "c", 10), (1, 2, "t", "c", None),
    ]
