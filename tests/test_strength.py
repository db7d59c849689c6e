"""Team strength against a direct solution of its equations."""

import random

import numpy as np
import pytest

from statforge.operators.strength import team_strength

SCHEMA = "team1 string, team2 string, score_team1 int, score_team2 int"


def direct(matches):
    """Ratings by Newton's method on the whole matrix."""
    teams = sorted({t for m in matches for t in m[:2]})
    at = {t: k for k, t in enumerate(teams)}
    n, points = np.zeros((len(teams), len(teams))), np.zeros(len(teams))
    for a, b, x, y in matches:
        n[at[a], at[b]] += 1
        n[at[b], at[a]] += 1
        points[at[a]] += (x > y) + (x == y) / 2
        points[at[b]] += (y > x) + (x == y) / 2
    r, slope = np.full(len(teams), 1500.0), np.log(10) / 400
    for _ in range(200):
        chance, own = 1 / (1 + 10 ** ((r[None] - r[:, None]) / 400)), 1 / (1 + 10 ** ((1500 - r) / 400))
        left = points + 0.5 - (n * chance).sum(1) - own
        weight = slope * n * chance * (1 - chance)
        step = np.linalg.solve(np.diag(weight.sum(1) + slope * own * (1 - own)) - weight, left)
        r += step * min(1, 100 / np.abs(step).max())
    assert np.abs(step).max() < 1e-6
    return {t: (r[k], int(n[k].sum()), points[k]) for t, k in at.items()}


def test_strength(spark):
    r = random.Random(2)
    skill = {f"team {k}": r.gauss(0, 1) for k in range(25)}
    played = []
    for _ in range(400):
        a, b = r.sample(sorted(skill), 2)
        won = r.random() < 1 / (1 + np.exp(skill[b] - skill[a]))
        played.append((a, b, *r.choice([(2, 0), (2, 1), (1, 1)])) if won else (a, b, 0, 2))
    played += [("unbeaten", "team 1", 2, 0)] * 60 + [("apart", "alone", 1, 0), ("Apart", "alone", 1, 1)]
    wanted = direct(played)
    rows = played + [("team 1", "team 1", 2, 0)]
    got = {t["team"]: (t["rating"], t["matches"], t["points"]) for t in team_strength(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got.keys() == wanted.keys()
    for team, (rating, n, points) in wanted.items():
        assert got[team] == (pytest.approx(rating, rel=1e-5), n, points)


def test_no_matches(spark):
    assert team_strength(spark.createDataFrame([], SCHEMA)).collect() == []
