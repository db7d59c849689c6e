"""Jobs on small pages and rows built here, with answers worked out by hand (all names, ids and pages are made up)."""

import datetime as dt
import random
import re

import pytest
from pyspark.sql import functions as F

from statforge import schemas
from statforge.functions.table_functions import register
from statforge.operators import coverage
from statforge.operators import listing as L
from statforge.operators import match_pages as M
from statforge.operators import warehouse as W
from statforge.operators.coverage import selector_coverage
from statforge.operators.history import history
from statforge.plans import queries as q
from statforge.plans import results as R
from statforge.schemas import RAW_PAGES
from statforge.session import new_work_dir
from statforge.sources.pages import landed_pages

from test_pages import MATCH, _result, _row

SITE = "https://www.arena-stats.test"


def listed(*ids):
    rows = "".join(_result(f"/matches/{i}/x", "A", 2, "B", 0) for i in ids)
    return f"<div class='results-holder'><div class='results-sublist'><span class='standard-headline'>Results for June 1st 2020</span>{rows}</div></div>"


@pytest.fixture(scope="module")
def listing(spark):
    """Three counted pages with 7, 6 and 3 matches, one after a gap, and a second, shorter crawl."""
    pages = landed_pages(spark.createDataFrame([
        _row(1, "results", listed(*range(101, 108)), offset=0), _row(2, "results", listed(*range(201, 207)), offset=100),
        _row(3, "results", listed(301, 302, 101), offset=200), _row(5, "results", listed(501), offset=400),
        _row(6, "results", listed(601, 602), offset=0, run=2),
    ], RAW_PAGES))
    rows = L.listing_rows(L.extract_listing(pages))
    return rows, L.listing_prefix(pages, rows)


def test_listing_page_limit(listing):
    got = {n: sorted(r["match_id"] for r in L.page_limit(*listing, n).collect()) for n in (1, 2, 9)}
    first = [*range(101, 108), 601, 602]
    assert got[1] == first
    assert got[2] == sorted(first + [*range(201, 207)])
    assert got[9] == sorted(first + [*range(201, 207), 301, 302, 101])
    with pytest.raises(ValueError):
        L.page_limit(*listing, 0)


def test_head_and_tail(listing):
    rows, prefix = listing
    got = sorted((r["crawl_run"], r["part"], r["n"], r["match_id"]) for r in L.head_tail(L.counted_rows(rows, prefix), prefix).collect())
    assert got == [
        *((1, "head", n, 100 + n) for n in range(1, 6)), (1, "tail", 1, 301), (1, "tail", 2, 302), (1, "tail", 3, 101),
        *((2, part, n, 600 + n) for part in ("head", "tail") for n in (1, 2)),
    ]


PLAYERS = (
    "<a href='/stats?matchType=Lan&amp;x=1'> Lan only </a><a href='/about'>About</a><a href='/stats?maps=de_nuke'>Nuke</a>"
    "<select name='year'><option value='all'>All time</option></select><div class='filter-box'>F</div>"
    "<table class='stats-table'><thead><tr><th>Player</th><th>Maps</th></tr></thead><tbody>"
    "<tr><td><img class='flag' alt='FI'><a href='/stats/players/9/ana'> Ana </a></td><td><a href='/stats/teams/77/alpha'>Alpha</a></td>"
    "<td>1,020</td><td>+33</td><td>1.25</td><td>1.31</td></tr>"
    "<tr><td>cut</td></tr>"
    "<tr><td>nobody</td><td>free agent</td><td>5</td><td>-1,002</td><td>0.5</td></tr></tbody></table>"
)


@pytest.fixture(scope="module")
def boards(spark):
    return landed_pages(spark.createDataFrame([
        _row(30, "player_stats", PLAYERS, year="2020", filters=("", "de_nuke", "", "")),
        _row(30, "player_stats", PLAYERS, year="2020", filters=("", "de_nuke", "", "")),
        _row(31, "player_stats", "<a href='/stats?maps=de_nuke'>Nuke again</a>", year="2021", filters=("", "", "", ""), minutes=3),
        _row(32, "player_stats", None, year="2021", filters=("Lan", "", "", "")), _row(33, "match", PLAYERS, match_id=5),
    ], RAW_PAGES))


def test_selector_coverage(boards):
    wanted = {"player_stats": ["img.flag", "td", ".gone"], "results": [".team"]}
    got = {(r["selector"], r["day"], r["pages"], r["found"], r["elements"]) for r in selector_coverage(boards, wanted).collect()}
    day = dt.date(2026, 12, 1)
    assert got == {("img.flag", day, 2, 1, 1), ("td", day, 2, 1, 12), (".gone", day, 2, 0, 0)}


@pytest.fixture(scope="module")
def folder(spark):
    """A data folder with two match pages, their listing, and a stored match of each year."""
    folder = new_work_dir(spark, "t-known")
    pages = [
        _row(1, "results", listed(101, 102), offset=0), _row(10, "match", MATCH, match_id=101, minutes=5),
        _row(11, "match", "<div class='timeAndEvent'><div class='date'>old</div></div>", match_id=101),
    ]
    spark.createDataFrame(pages, RAW_PAGES).write.parquet(f"{folder}/raw_pages.parquet")
    stored = [(i, f"{y}-01-01", y, 1, None, "X", "Y", 2, 1, "E", None, None, f"{SITE}/matches/{i}/x", None, None) for i, y in ((101, 2020), (7, 2020), (8, 2019), (8, 2019))]
    spark.createDataFrame(stored, schemas.MATCH_RESULTS).write.parquet(f"{folder}/match_results.parquet")
    return folder


def test_part_runs(spark, folder):
    assert sorted(tuple(r) for r in q.maps_part_run(spark, folder).collect()) == [
        (101, 0, "all", 2, 1, 2020), (101, 1, "Nuke", 16, 9, 2020), (101, 3, "Inferno", 0, 0, 2020)
    ]
    assert sorted(tuple(r) for r in q.stats_part_run(spark, folder).collect()) == [
        (101, 0, 1, "both", "p1", None, None, None, None, 1.1, 2020), (101, 1, 1, "both", "P2", 5, 6, 70.0, 50.0, 0.9, 2020)
    ]


def test_force_rebuild(spark, folder):
    got = sorted((r["year"], r["match_id"], r["event"]) for r in q.force_rebuild_years(spark, folder, (2020, 2020)).collect())
    assert got == [(2019, 8, "E"), (2019, 8, "E"), (2020, 101, "Big Cup")]


def test_a_rebuild_parses_only_matches_of_its_years(spark, monkeypatch):
    folder, parsed = new_work_dir(spark, "t-years"), []
    pages = [
        _row(1, "results", listed(101), offset=0), _row(10, "match", MATCH, year="2019", match_id=101), _row(11, "match", MATCH, match_id=None),
        _row(12, "match", MATCH, match_id=103), _row(12, "match", MATCH, match_id=103), _row(13, "match", MATCH, year="2019", match_id=104),
        _row(14, "match", MATCH, match_id=105), _row(15, "match", MATCH, year="2019", match_id=105, minutes=5), _row(16, "match", MATCH, year="all", match_id=106),
    ]
    spark.createDataFrame(pages, RAW_PAGES).write.parquet(f"{folder}/raw_pages.parquet")
    staged = M.stage
    monkeypatch.setattr(M, "stage", lambda df, name: parsed.append((name, staged(df, name))) or parsed[-1][1])
    got = {part: {(r["match_id"], r["year"]) for r in rows.collect()} for part, rows in R.force_rebuild(spark, folder, (2020, 2020)).items()}
    # A match counts under the year it is listed in, its player rows under the year of its latest page.
    assert got == {"matches": {(101, 2020)}, "maps": {(101, 2020)}, "stats": {(103, 2020)}}
    assert {r["page_id"] for r in dict(parsed)["match-pages"].collect()} == {10, 12, 14, 15}


def test_side_tables_stay_in_the_callers_folder(spark, folder, tmp_path):
    q.landed_page_read(spark, folder, str(tmp_path)).count()
    q.listing_rows(spark, folder, str(tmp_path)).count()
    rejects = q.constraint_rejects(spark, folder, str(tmp_path)).count()
    assert spark.read.parquet(f"{tmp_path}/page-quarantine").count() == 0
    assert spark.read.parquet(f"{tmp_path}/listing-quarantine").count() == 0
    assert spark.read.parquet(f"{tmp_path}/rejects").count() == rejects == 1


def rows_read(df):
    """Rows that a query's scans gave out, after running it."""
    df.collect()
    plan, n = df._jdf.queryExecution().executedPlan(), 0
    plan = plan.executedPlan() if hasattr(plan, "executedPlan") and "AdaptiveSparkPlan" in plan.nodeName() else plan
    leaves = plan.collectLeaves()
    for k in range(leaves.size()):
        n += leaves.apply(k).metrics().apply("numOutputRows").value()
    return n


def test_a_lookup_skips_files_without_the_name(spark, tmp_path):
    n = 4000
    lines = spark.range(n).select(
        F.col("id").alias("match_id"), F.lit(1).alias("map_order"), F.lit(1).alias("team"), F.lit("both").alias("side"),
        F.when(F.col("id") == 1234, "Ünique").otherwise(F.concat(F.lit("p"), F.col("id"))).alias("player_name"),
        *[F.lit(None).cast(W.PLAYER_STATS.schema[c].dataType).alias(c) for c in ("kills", "deaths", "adr", "kast", "rating")],
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        W.write_rows(lines, W.PLAYER_STATS, str(tmp_path), "overwrite")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    stats = W.read_target(spark, str(tmp_path), W.PLAYER_STATS)
    assert len(stats.inputFiles()) == 8
    found = stats.where(F.col("player_name").isin(["Ünique"]))
    assert rows_read(stats) == n and rows_read(found) < n / 4 and found.count() == 1


def test_history(spark):
    matches = spark.createDataFrame([(1, "2020-01-01", "Red", "Blue", 2, 1), (2, "2020-01-02", "Blue", "red", 0, 2)],
                                    "match_id long, date string, team1 string, team2 string, score_team1 int, score_team2 int")
    lines = spark.createDataFrame([(1, 1, "ana"), (1, 1, "ana"), (2, 2, "ana"), (2, 1, "Ana"), (3, 1, "ana"), (1, 3, "ana")],
                                  "match_id long, team int, player_name string")
    got = history(matches, lines, ["ana", "ana", "nobody"], ["Red"])
    assert sorted(tuple(r) for r in got.collect()) == [
        ("player", "ana", 1, 1, "2020-01-01", "Red", "Blue", 2, 1), ("player", "ana", 2, 2, "2020-01-02", "red", "Blue", 2, 0),
        ("team", "Red", 1, 1, "2020-01-01", "Red", "Blue", 2, 1),
    ]


def test_selector_coverage_does_not_deal_pages_by_kind(boards, monkeypatch):
    plans = []
    staged = coverage.stage
    monkeypatch.setattr(coverage, "stage", lambda df, name: plans.append(df._jdf.queryExecution().toString()) or staged(df, name))
    selector_coverage(boards, {"team_stats": ["table.stats-table"]}).collect()
    assert plans and not re.search(r"hashpartitioning\(kind#\d+, \d+\)", plans[0])


def test_selector_coverage_sends_counts_and_not_elements(boards, monkeypatch):
    sent = []
    staged = coverage.stage
    monkeypatch.setattr(coverage, "stage", lambda df, name: sent.append(df._jdf.queryExecution().executedPlan().toString()) or staged(df, name))
    rows = selector_coverage(boards, {"player_stats": ["td", "td", ".gone"], "match": ["td"]}).where("selector = 'td'").collect()
    assert {(r["kind"], r["pages"], r["found"], r["elements"]) for r in rows} == {("player_stats", 2, 1, 12), ("match", 1, 1, 12)}
    assert sent and not re.search(r"hashpartitioning\([^)]*\bpos#", sent[0])
