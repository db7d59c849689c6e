"""Impacts of players against a direct solution of their equations."""

import random

import numpy as np
import pytest

from statforge.operators.impact import COST, player_impact

MAPS = "match_id long, map_order int, map_name string, score_team1 int, score_team2 int"
LINES = "match_id long, map_order int, team int, side string, player_name string"


def test_impact(spark):
    r = random.Random(4)
    names, maps, lines = [f"player {k}" for k in range(40)], [], []
    for k in range(900):
        sides = r.sample(names, 10)
        sides[0] = "everywhere" if k % 3 else sides[0]
        if k % 50 == 0:
            sides[9] = sides[1]  # one name in both teams
        maps.append((k // 3, k % 3 + 1, "Nuke", 16, r.randrange(15)) if r.random() < 0.6 else (k // 3, k % 3 + 1, "Nuke", r.randrange(15), 16))
        lines += [(k // 3, k % 3 + 1, 1 + (n > 4), "both", name) for n, name in enumerate(sides)]
    x, rounds, at = np.zeros((900, 41)), np.array([m[3] - m[4] for m in maps]), {n: k for k, n in enumerate([*names, "everywhere"])}
    played = np.zeros((900, 41), bool)
    for match, order, team, _, name in lines:
        x[match * 3 + order - 1, at[name]] += 3 - 2 * team
        played[match * 3 + order - 1, at[name]] = True
    wanted = np.linalg.solve(x.T @ x + COST * np.eye(41), x.T @ rounds)
    lines += [(0, 0, 1, "both", "series row"), (1, 1, 1, "ct", "one side"), (900, 1, 1, "both", "not played"), (900, 1, 2, "both", "nor this"),
              (901, 1, 2, "both", "no opponent"), (902, 1, 1, "both", "no map"), (902, 1, 2, "both", "no map")]
    maps += [(0, 0, "all", 2, 1), (900, 1, "Nuke", 0, 0), (901, 1, "Nuke", 16, 2)]
    got = player_impact(spark.createDataFrame(maps, MAPS), spark.createDataFrame(lines, LINES)).collect()
    assert {p["player_name"]: p["maps"] for p in got} == {n: played[:, k].sum() for n, k in at.items()}
    for p in got:
        assert p["impact"] == pytest.approx(wanted[at[p["player_name"]]], abs=1e-7)


def test_no_maps(spark):
    assert player_impact(spark.createDataFrame([], MAPS), spark.createDataFrame([], LINES)).collect() == []
