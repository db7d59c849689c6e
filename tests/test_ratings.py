"""Team Elo equals a plain sequential fold; the rating model recovers a known linear rule on held-out rows."""

import random

import pytest

from statforge.operators import ratings


def _fold(matches):
    r, n, last = {}, {}, {}
    for _, date, a, b, s1, s2 in sorted(matches, key=lambda m: (m[1], m[0])):
        s = 1.0 if s1 > s2 else 0.0 if s1 < s2 else 0.5
        ra, rb = r.get(a, 1500.0), r.get(b, 1500.0)
        ea = 1.0 / (1.0 + 10.0 ** ((rb - ra) / 400.0))
        r[a] = r.get(a, 1500.0) + 32.0 * (s - ea)
        r[b] = r.get(b, 1500.0) + 32.0 * ((1.0 - s) - (1.0 - ea))
        for t in {a, b}:
            n[t] = n.get(t, 0) + 1
            last[t] = max(last.get(t, ""), date)
    return {t: (r[t], n[t], last[t]) for t in r}


def _matches(k, seed=3):
    rnd = random.Random(seed)
    # Made-up teams, one of them in most matches, names differing only in case or accent.
    teams = ["Alpha", "alpha", "Älpha", "Beta", "Gamma", "Delta"]
    out = []
    for i in range(k):
        a = "Alpha" if rnd.random() < 0.6 else rnd.choice(teams)
        b = rnd.choice([t for t in teams if t != a])
        day = f"2020-0{1 + i % 3}-{1 + rnd.randrange(27):02d}"
        # Several matches share a day, so match_id settles the order.
        out.append((100_000_000 + rnd.randrange(10**8), day, a, b, rnd.randrange(3), rnd.randrange(3)))
    return out


@pytest.mark.parametrize("chunk_rows", [1000, 7])
def test_elo_equals_sequential_fold(spark, chunk_rows):
    rows = _matches(60)
    df = spark.createDataFrame(rows, "match_id long, date string, team1 string, team2 string, "
                                     "score_team1 int, score_team2 int")
    got = {r.team: (r.rating, r.matches, r.last_date) for r in ratings.elo(df, chunk_rows=chunk_rows).collect()}
    want = _fold(rows)
    assert set(got) == set(want)
    for t, (rating, n, last) in want.items():
        assert got[t][0] == pytest.approx(rating, abs=1e-9)
        assert got[t][1:] == (n, last)
    assert sum(v[0] for v in got.values()) == pytest.approx(1500.0 * len(got), abs=1e-6)


def test_rating_model_recovers_rule_on_held_out_rows(spark):
    rnd = random.Random(5)
    lines, maps = [], []
    for m in range(400):
        r1, r2 = 16, rnd.randrange(0, 15)
        maps.append((m, 1, "Nuke", r1, r2, 2020))
        for p in range(4):
            k, d = rnd.randrange(5, 30), rnd.randrange(5, 30)
            adr, kast = rnd.uniform(40, 120), rnd.uniform(40, 90)
            rating = 0.2 + 1.5 * k / (r1 + r2) - 0.8 * d / (r1 + r2) + 0.004 * adr + 0.003 * kast
            lines.append((m, 1, 1, "both", f"p{p}", k, d, adr, kast, rating, 2020))
    # Rows the model must skip: a missing stat and an unplayed map.
    lines.append((0, 1, 1, "both", "gap", None, None, 50.0, 60.0, 1.0, 2020))
    maps.append((999, 1, "Inferno", 0, 0, 2020))
    lines.append((999, 1, 1, "both", "p0", 10, 10, 50.0, 60.0, 1.0, 2020))
    pl = spark.createDataFrame(lines, "match_id long, map_order int, team int, side string, player_name string, "
                                      "kills int, deaths int, adr double, kast double, rating double, year int")
    mp = spark.createDataFrame(maps, "match_id long, map_order int, map_name string, score_team1 int, "
                                     "score_team2 int, year int")
    out = {(r.kind, r.term): r.value for r in ratings.fit_rating_model(ratings.rating_features(pl, mp)).collect()}
    assert out[("coefficient", "kpr")] == pytest.approx(1.5, abs=1e-6)
    assert out[("coefficient", "dpr")] == pytest.approx(-0.8, abs=1e-6)
    assert out[("coefficient", "intercept")] == pytest.approx(0.2, abs=1e-6)
    assert out[("metric", "train_rows")] + out[("metric", "test_rows")] == 1600
    assert out[("metric", "test_rows")] > 0
    assert out[("metric", "test_r2")] > 0.999
    assert out[("metric", "test_rmse")] < 1e-6 < out[("metric", "baseline_rmse")]


def test_elo_history_equals_sequential_fold(spark):
    rows = _matches(40, seed=11)
    df = spark.createDataFrame(rows, "match_id long, date string, team1 string, team2 string, "
                                     "score_team1 int, score_team2 int")
    got = sorted(ratings.elo_history(df, chunk_rows=9).collect(), key=lambda r: (r.date, r.match_id))
    r = {}
    assert len(got) == len(rows)
    for (mid, date, a, b, s1, s2), row in zip(sorted(rows, key=lambda m: (m[1], m[0])), got):
        s = 1.0 if s1 > s2 else 0.0 if s1 < s2 else 0.5
        ra, rb = r.get(a, 1500.0), r.get(b, 1500.0)
        ea = 1.0 / (1.0 + 10.0 ** ((rb - ra) / 400.0))
        r[a] = ra + 32.0 * (s - ea)
        r[b] = rb + 32.0 * ((1.0 - s) - (1.0 - ea))
        assert (row.match_id, row.team1, row.team2, row.score1) == (mid, a, b, s)
        assert (row.rating1_before, row.rating2_before, row.expected1) == pytest.approx((ra, rb, ea))
        assert (row.rating1_after, row.rating2_after) == pytest.approx((r[a], r[b]))
        assert row.upset == ((ra < rb and s == 1.0) or (rb < ra and s == 0.0))
