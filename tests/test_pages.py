"""Extraction jobs on small pages built here (all names, ids and pages are made up for the tests)."""

import datetime as dt
from statforge.operators import listing as L
from statforge.operators import match_pages as M
from statforge.operators.crawl_plan import crawl_plan
from statforge.schemas import RAW_PAGES
from statforge.sources.pages import landed_pages

T0 = dt.datetime(2026, 12, 1, 10, 0, 0)


def _row(page_id, kind, html, year="2020", offset=None, match_id=None, run=1, filters=("", "", "", None), minutes=0):
    mt, mp, v, rf = filters
    t = T0 + dt.timedelta(minutes=minutes)
    return (page_id, run, kind, f"https://www.arena-stats.test/p/{page_id}", year, offset, match_id, mt, mp, v, rf,
            html, t, t)


def _result(href, t1, s1, t2, s2, event="Cup"):
    return (f"<div class='result-con'><a href='{href}' class='a-reset'><div class='team'>{t1}</div>"
            f"<td class='result-score'><span>{s1}</span> - <span>{s2}</span></td><div class='team'>{t2}</div>"
            f"<span class='event-name'>{event}</span></a></div>")


RESULTS_0 = (
    "<span class='pagination-data'>1 - 100 of 1,234</span><div class='results-holder'>"
    "<div class='results-sublist'><span class='standard-headline'>Featured results</span>"
    + _result("/matches/9/x", "A", 1, "B", 0) + "</div>"
    "<div class='results-sublist'><span class='standard-headline'>Results for June 14th 2020</span>"
    + _result("/matches/101/a-vs-b", " Alpha ", 2, "Beta", 1)
    + _result("/matches/102/c-vs-d", "Gamma", "-", "Delta", 0)
    + _result("/matches/103/e-vs-f", "Only", 1, "", "")
    + _result("/news/1/x", "X", 1, "Y", 0)
    + _result("/matches/101/a-vs-b", "Alpha", 2, "Beta", 1, "")
    + "</div></div>"
)
RESULTS_100 = (
    "<div class='results-holder'><div class='results-sublist'>"
    "<span class='standard-headline'>Results for June 1st 2020</span>"
    + _result("/matches/104/g-vs-h", "Eta", 0, "Theta", 2) + "</div></div>"
)
EMPTY_PAGE = "<html><body>no results here</body></html>"


def test_listing_rows_and_prefix(spark):
    raw = spark.createDataFrame([
        _row(1, "results", RESULTS_0, offset=0),
        _row(1, "results", RESULTS_0, offset=0),
        _row(2, "results", RESULTS_100, offset=100),
        _row(3, "results", EMPTY_PAGE, offset=200),
        _row(4, "results", RESULTS_100, offset=300),
        _row(5, "results", None, offset=0, run=2),
    ], RAW_PAGES)
    pages = landed_pages(raw)
    ex = L.extract_listing(pages)
    rows = L.listing_rows(ex)
    got = sorted((r.page_id, r.pos, r.match_id, r.team1, r.score1, r.event) for r in rows.collect())
    assert got == [
        (1, 1, 101, "Alpha", 2, "Cup"),
        (1, 5, 101, "Alpha", 2, None),
        (2, 0, 104, "Eta", 0, "Cup"),
        (4, 0, 104, "Eta", 0, "Cup"),
    ]
    q = L.listing_quarantine(ex).collect()
    assert [(r.page_id, r.reason) for r in q] == [(1, "heading_not_a_date")]
    prefix = L.listing_prefix(pages, rows)
    assert sorted((r.crawl_run, r.page_offset, r.page_id) for r in prefix.collect()) == [(1, 0, 1), (1, 100, 2)]
    counts = {r.page_id: (r.total_results, r.total_pages) for r in L.page_counts(ex).collect()}
    assert counts[1] == (1234, 13) and counts[2] == (None, None)
    counted = L.counted_rows(rows, prefix)
    new = L.new_match_ids(counted, spark.createDataFrame([(104, 2020)], "match_id long, year int"))
    assert [(r.match_id, r.pos, r.page_rows) for r in new.collect()] == [(101, 5, 2)]


MATCH = (
    "<div class='timeAndEvent'><div class='time'>15:00</div><div class='date'>8th of July 2020</div>"
    "<div class='event text-ellipsis'><a>Big Cup</a></div><div class='padding'>Quarter-Final of the event</div></div>"
    "<div class='veto-box'><div class='standard-box'>Best of 3 (LAN)</div></div>"
    "<div class='lineups'><div class='lineup'><div class='flagAlign'><div class='text-ellipsis'>p1</div></div>"
    "<div class='flagAlign'><div class='text-ellipsis'>p2</div></div></div><div class='lineup'></div></div>"
    "<div class='mapholder'><div class='mapname'>Nuke</div><div class='results-team-score'>16</div>"
    "<div class='results-team-score'>9</div></div>"
    "<div class='mapholder'><div class='mapname'>TBA</div><div class='results-team-score'>-</div></div>"
    "<div class='mapholder'><div class='mapname'>Inferno</div><div class='results-team-score'>x</div>"
    "<div class='results-team-score'>5</div></div>"
    "<div class='matchstats'>"
    "<div class='stats-content'><table class='table totalstats'><tbody>"
    "<tr><td><span class='player-nick'>p1</span></td><td class='kd eco-adjusted-data'>1-1</td>"
    "<td class='kd traditional-data'>20-10</td><td class='adr traditional-data'>80.5</td>"
    "<td class='kast traditional-data'>70.0%</td><td class='rating'>1.20</td></tr>"
    "<tr><td><span class='player-nick'> </span></td><td class='kd'>1-1</td></tr>"
    "<tr><td><span class='player-nick'>p1</span></td><td class='kd traditional-data'>-</td>"
    "<td class='adr traditional-data'>-</td><td class='kast traditional-data'>-</td><td class='rating'>1.1</td></tr>"
    "</tbody></table></div>"
    "<div class='stats-content'><table class='table totalstats'><tbody>"
    "<tr><td><span class='player-nick'>P2</span></td><td class='kd'>5-6</td><td class='adr'>70</td>"
    "<td class='kast'>50%</td><td class='rating'>0.9</td></tr></tbody></table></div></div>"
)


def test_match_page_rows(spark):
    raw = spark.createDataFrame([
        _row(10, "match", MATCH, match_id=555, minutes=5),
        _row(11, "match", "<div class='timeAndEvent'><div class='date'>old</div></div>", match_id=555, minutes=1),
    ], RAW_PAGES)
    ex = M.extract_match_pages(landed_pages(raw))
    listing = spark.createDataFrame(
        [(555, dt.date(2020, 7, 8), "Alpha", "Beta", 2, 1, "Listed Cup", "https://www.arena-stats.test/matches/555/a")],
        "match_id long, date date, team1 string, team2 string, score1 int, score2 int, event string, match_url string",
    )
    h = M.header_rows(ex, listing).first()
    assert (h.date, h.year, h.month, h.match_time, h.event, h.stage, h.format) == (
        "2020-07-08", 2020, 7, "8th of July 2020", "Big Cup", "Quarter", "bo3")
    assert (h.team1_lineup, h.team2_lineup) == ("p1|p2", None)
    series = spark.createDataFrame([(555, 2020, 2, 1)], "match_id long, year int, score_team1 int, score_team2 int")
    maps = sorted(tuple(r)[:5] for r in M.map_rows(ex, series).collect())
    assert maps == [(555, 0, "all", 2, 1), (555, 1, "Nuke", 16, 9), (555, 3, "Inferno", 0, 0)]
    players = sorted((r.map_order, r.player_name, r.kills, r.deaths, r.adr, r.kast, r.rating)
                     for r in M.player_rows(ex).collect())
    assert players == [(0, "p1", None, None, None, None, 1.1), (1, "P2", 5, 6, 70.0, 50.0, 0.9)]
    al = M.alignment(ex).first()
    assert (al.holders, al.played, al.sections, al.aligned) == (3, 1, 2, True)


BOARD = (
    "<table class='stats-table'><thead><tr><th>Name</th></tr></thead><tbody>"
    "<tr><td><img class='flag' alt='SE'><a href='/stats/teams/77/alpha'>Alpha</a></td><td>1,203</td>"
    "<td>+1,234</td><td>1.05</td><td>1.10</td></tr>"
    "<tr><td>short</td><td>1</td></tr>"
    "<tr><td>No Link</td><td>12</td><td>-3</td><td>0.99</td><td>-</td></tr>"
    "</tbody></table>"
)


def test_crawl_plan_goes_on_where_pages_are_missing(spark):
    announced = RESULTS_0.replace("1,234", "304")
    silent = RESULTS_100
    nothing_listed = "<div class='results-holder'></div>"
    raw = spark.createDataFrame([
        _row(1, "results", announced, offset=0), _row(1, "results", announced, offset=0),
        _row(2, "results", RESULTS_100, offset=200), _row(3, "results", None, offset=200, minutes=5),
        _row(4, "results", RESULTS_100, offset=300),
        _row(5, "results", silent, offset=0, year="all"), _row(6, "results", silent, offset=100, year="all"),
        _row(7, "results", silent, offset=0, run=2), _row(8, "results", nothing_listed, offset=100, run=2),
    ], RAW_PAGES)
    pages = landed_pages(raw)
    plan = crawl_plan(pages, L.extract_listing(pages))
    site = "https://www.arena-stats.test/results"
    dates = "?startDate=2020-01-01&endDate=2020-12-31"
    assert sorted(tuple(r) for r in plan.collect()) == [
        (1, "2020", 0, site + dates, "landed", 4), (1, "2020", 100, site + dates + "&offset=100", "missing", 4),
        (1, "2020", 200, site + dates + "&offset=200", "failed", 4), (1, "2020", 300, site + dates + "&offset=300", "landed", 4),
        (1, "all", 0, site, "landed", None), (1, "all", 100, site + "?offset=100", "landed", None),
        (1, "all", 200, site + "?offset=200", "missing", None),
        (2, "2020", 0, site + dates, "landed", None),
    ]


def test_page_jobs_read_few_pages_per_task_and_batch(spark, tmp_path):
    from statforge.schemas import RAW_PAGES
    from statforge.session import PAGE_SETTINGS
    from statforge.sources.pages import read_raw_pages

    before = {k: spark.conf.get(k, None) for k in PAGE_SETTINGS}
    try:
        for k in PAGE_SETTINGS:
            spark.conf.unset(k)
        spark.createDataFrame([], RAW_PAGES).write.parquet(str(tmp_path / "pages"))
        read_raw_pages(spark, str(tmp_path / "pages"))
        assert {k: spark.conf.get(k) for k in PAGE_SETTINGS} == PAGE_SETTINGS
        spark.conf.set("spark.sql.files.maxPartitionBytes", "1m")
        read_raw_pages(spark, str(tmp_path / "pages"))
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "1m"
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_a_large_batch_of_pages_is_parsed_in_parts():
    import pyarrow as pa
    from pyspark.sql.types import StructType

    from statforge.operators import extract as E

    batch = pa.RecordBatch.from_pydict({"page_id": list(range(200)), "html": ["<p>x</p>"] * 200})
    out = list(E._runner(E.board_page, E.BOARD_FIELDS, StructType(list(E.BOARD_FIELDS.fields)), [])([batch]))
    assert max(b.num_rows for b in out) <= 64
    assert [i for b in out for i in b.column("page_id").to_pylist()] == list(range(200))


def test_readers_hold_few_pages_at_once(spark, tmp_path):
    from statforge.schemas import RAW_PAGES
    from statforge.sources.pages import read_raw_pages

    name = "spark.sql.parquet.columnarReaderBatchSize"
    before = spark.conf.get(name, None)
    spark.conf.unset(name)
    try:
        spark.createDataFrame([], RAW_PAGES).write.parquet(str(tmp_path / "pages"))
        read_raw_pages(spark, str(tmp_path / "pages"))
        assert int(spark.conf.get(name)) * 60_000 < 32 << 20  # pages have up to 60 kB of html
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)
