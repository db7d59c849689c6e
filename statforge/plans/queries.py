"""Named jobs over a folder of tables: each function takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds the landed ``raw_pages`` table and the stored tables
(``match_results``, ``map_results``, ``player_lines``, ``team_board``,
``player_board``, ``crawl_progress``), either as ``NAME.parquet`` or as a
folder ``NAME``. Jobs that write (merges, loads, board runs, quarantines)
write under a fresh folder in the session's shared checkpoint folder and
return what they wrote, read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statforge import schemas
from statforge.operators import completeness as C
from statforge.operators import coverage, features
from statforge.operators import listing as L
from statforge.operators import match_pages as M
from statforge.operators import ratings as RT
from statforge.operators import tenure
from statforge.operators import warehouse as W
from statforge.operators.audit import audit
from statforge.operators.board_gap import board_gap
from statforge.operators.crawl_plan import crawl_plan
from statforge.operators.history import history, top_names
from statforge.operators.impact import player_impact as impact_of_players
from statforge.operators.merge import keep_first, union_relaxed
from statforge.operators.progress import export_json
from statforge.operators.strength import team_strength
from statforge.operators.sync import sync
from statforge.plans import results as R
from statforge.plans.staging import stage
from statforge.session import new_work_dir
from statforge.sources.pages import landed_pages, page_read, read_raw_pages
from statforge.sources.stored import read_stored, table_path



def _side_table(spark: SparkSession, out: str | None, name: str) -> str:
    """Where a job's side table goes: into the caller's folder, or into one that is deleted with the session."""
    return f"{out.rstrip('/')}/{name}" if out else new_work_dir(spark, name)


def _raw(spark: SparkSession, d: str) -> DataFrame:
    return read_raw_pages(spark, table_path(d, "raw_pages"))


def _landed(spark: SparkSession, d: str) -> DataFrame:
    return landed_pages(_raw(spark, d))


def _sources(spark: SparkSession, d: str) -> dict[str, DataFrame]:
    return {n: read_stored(spark, d, n, ordered=True) for n in ("match_results", "map_results", "player_lines")}


def _loaded(spark: SparkSession, d: str) -> dict[str, DataFrame]:
    """The three warehouse tables as a load into empty targets would leave them (not written)."""
    src = _sources(spark, d)
    return {t.name: W.first_rows(t, src[t.source]) for t in W.TARGETS}


def _boards(spark: SparkSession, d: str) -> dict[str, DataFrame]:
    return {"team": read_stored(spark, d, "team_board"), "player": read_stored(spark, d, "player_board")}


def _progress(spark: SparkSession, d: str) -> DataFrame:
    return read_stored(spark, d, "crawl_progress")


# ---- landed pages -------------------------------------------------------------------------------

def landed_page_read(spark: SparkSession, d: str, out: str | None = None) -> DataFrame:
    """One row per page fetch with status ok / failed / challenge / empty_results; non-ok pages quarantined (in ``out``)."""
    pages = stage(page_read(_raw(spark, d)), "landed-pages")
    pages.where(F.col("status") != "ok").write.mode("overwrite").parquet(_side_table(spark, out, "page-quarantine"))
    return pages


# ---- results listing ----------------------------------------------------------------------------

def _listing(spark: SparkSession, d: str):
    pages = _landed(spark, d)
    ex = stage(L.extract_listing(pages), "listing")
    rows = L.listing_rows(ex)
    return pages, ex, rows


def listing_rows(spark: SparkSession, d: str, out: str | None = None) -> DataFrame:
    """Listed matches of usable results pages; undated blocks go to a quarantine table (in ``out``)."""
    _, ex, rows = _listing(spark, d)
    L.listing_quarantine(ex).write.mode("overwrite").parquet(_side_table(spark, out, "listing-quarantine"))
    return rows


def listing_page_count(spark: SparkSession, d: str) -> DataFrame:
    """Per results page: the total result count it announces and the listing pages of 100 that implies."""
    return L.page_counts(L.extract_listing(_landed(spark, d)))


def listing_prefix(spark: SparkSession, d: str) -> DataFrame:
    """Per crawl run and year, the results pages that count: offsets before the first missing, failed or empty page."""
    pages, _, rows = _listing(spark, d)
    return L.listing_prefix(pages, rows)


def listing_page_limit(spark: SparkSession, d: str, n: int = 2) -> DataFrame:
    """Counted listing rows of the first ``n`` counted results pages of each crawl run and year."""
    pages, _, rows = _listing(spark, d)
    return L.page_limit(rows, L.listing_prefix(pages, rows), n)


def _counted(spark: SparkSession, d: str):
    pages, _, rows = _listing(spark, d)
    prefix = L.listing_prefix(pages, rows)
    return L.counted_rows(rows, prefix), prefix


def new_match_ids(spark: SparkSession, d: str) -> DataFrame:
    """Counted listed matches whose id is not yet stored in match_results for that year."""
    counted, _ = _counted(spark, d)
    return L.new_match_ids(counted, read_stored(spark, d, "match_results"))


def results_batch_counts(spark: SparkSession, d: str) -> DataFrame:
    """Per counted results page: matches listed, new, and already stored."""
    counted, prefix = _counted(spark, d)
    return L.batch_counts(counted, prefix, read_stored(spark, d, "match_results"))


def results_crawl_plan(spark: SparkSession, d: str) -> DataFrame:
    """Listing pages each crawl run and year needs, with their URL and whether they are landed, failed or missing."""
    pages, listing, _ = _listing(spark, d)
    return crawl_plan(pages, listing)


def player_team_tenure(spark: SparkSession, d: str) -> DataFrame:
    """Per player and team, first and last match and matches played, from lineups and player rows."""
    return tenure.player_team_tenure(read_stored(spark, d, "match_results", ordered=True), read_stored(spark, d, "player_lines"))


def player_id_lookup(spark: SparkSession, d: str) -> DataFrame:
    """The leaderboard id of each match player and team, with how it was matched."""
    return tenure.player_ids(player_team_tenure(spark, d), read_stored(spark, d, "player_board"))


def sample_head_tail(spark: SparkSession, d: str) -> DataFrame:
    """Per crawl run and year, the first five and last five counted listed matches."""
    counted, prefix = _counted(spark, d)
    return L.head_tail(counted, prefix)


# ---- match pages --------------------------------------------------------------------------------

def match_header_rows(spark: SparkSession, d: str) -> DataFrame:
    """One header row per match: its latest usable match page joined with its chosen listing row."""
    return R.new_tables(R.landed(spark, d))["matches"].select(*schemas.MATCH_RESULTS.names)


def match_map_rows(spark: SparkSession, d: str) -> DataFrame:
    """Map rows of each match page: the series row when stats exist, then one row per named map holder."""
    return R.new_tables(R.landed(spark, d))["maps"].select(*schemas.MAP_RESULTS.names)


def match_player_rows(spark: SparkSession, d: str) -> DataFrame:
    """Per-player stat rows of each match page, by map section, team and side."""
    pages = _landed(spark, d)
    return M.player_rows(M.extract_match_pages(pages)).select(*schemas.PLAYER_LINES.names)


def map_stats_alignment(spark: SparkSession, d: str) -> DataFrame:
    """Per match page, whether map holders and stats sections line up."""
    return M.alignment(M.extract_match_pages(_landed(spark, d)))


def upsert_match_results(spark: SparkSession, d: str) -> DataFrame:
    """match_results after merging the parsed header rows: one row per key, new beats old, later beats earlier."""
    return R.upsert_part(spark, d, "matches")


def upsert_map_results(spark: SparkSession, d: str) -> DataFrame:
    """map_results after merging the parsed map rows with keep-last per key."""
    return R.upsert_part(spark, d, "maps")


def upsert_player_lines(spark: SparkSession, d: str) -> DataFrame:
    """player_lines after merging the parsed per-player rows with keep-last per key."""
    return R.upsert_part(spark, d, "stats")


def maps_todo(spark: SparkSession, d: str) -> DataFrame:
    """Stored matches with a link and no stored map rows in their year."""
    return R.todo(read_stored(spark, d, "match_results", ordered=True), read_stored(spark, d, "map_results"))


def stats_todo(spark: SparkSession, d: str) -> DataFrame:
    """Stored matches with a link and no stored player rows in their year."""
    return R.todo(read_stored(spark, d, "match_results", ordered=True), read_stored(spark, d, "player_lines"))


def maps_part_run(spark: SparkSession, d: str) -> DataFrame:
    """Maps-only rerun for stored matches without map rows; returns the new map rows."""
    return R.part_run(spark, d, "maps")


def stats_part_run(spark: SparkSession, d: str) -> DataFrame:
    """Stats-only rerun for stored matches without player rows; returns the new player rows."""
    return R.part_run(spark, d, "stats")


def force_rebuild_years(spark: SparkSession, d: str, years: tuple[int, int] = (2018, 2020)) -> DataFrame:
    """Drop the chosen years of the stored tables and rebuild them from the retained landed pages."""
    return R.force_rebuild(spark, d, years)["matches"]


def results_full_run(spark: SparkSession, d: str) -> DataFrame:
    """The whole results job: new matches in full plus missing parts of stored ones; returns match_results."""
    return R.full_run(spark, d)["matches"]


# ---- leaderboards -------------------------------------------------------------------------------


def board_relaxed_append(spark: SparkSession, d: str, batch: DataFrame) -> DataFrame:
    """Stored team board plus a batch with other columns or types: union by name, widened types."""
    return union_relaxed(read_stored(spark, d, "team_board"), batch)


def remaining_team_combos(spark: SparkSession, d: str) -> DataFrame:
    """Team grid cells still to crawl: the grid minus the cells marked in crawl_progress."""
    return C.remaining(spark, _progress(spark, d), "team")


def remaining_player_combos(spark: SparkSession, d: str) -> DataFrame:
    """Player grid cells still to crawl: the grid minus the cells marked in crawl_progress."""
    return C.remaining(spark, _progress(spark, d), "player")


def completeness_by_year(spark: SparkSession, d: str) -> DataFrame:
    """Per board and year: grid cells expected, done and missing, and stored rows."""
    return C.by_year(spark, _progress(spark, d), _boards(spark, d))


def completeness_totals(spark: SparkSession, d: str) -> DataFrame:
    """Per board over all years: expected, done, missing, stored rows and whether it is complete."""
    return C.totals(spark, _progress(spark, d), _boards(spark, d))


def missing_combos_top10(spark: SparkSession, d: str) -> DataFrame:
    """Per board and year: the first ten missing cells in grid order and how many more are missing."""
    return C.missing_top(spark, _progress(spark, d), C.BOARDS, 10)


def completeness_json(spark: SparkSession, d: str, out: str | None = None) -> DataFrame:
    """Completeness documents, also written as JSON text files, one document per line (in ``out``)."""
    docs = stage(C.report_docs(spark, _progress(spark, d), _boards(spark, d)), "completeness-docs")
    docs.select("doc").write.mode("overwrite").text(_side_table(spark, out, "completeness-json"))
    return docs


def completeness_text(spark: SparkSession, d: str, out: str | None = None) -> DataFrame:
    """The completeness report as padded text lines, also written as one text file (in ``out``)."""
    lines = stage(C.report_lines(spark, _progress(spark, d), _boards(spark, d)), "completeness-lines")
    lines.orderBy("board", "line_no").select("line").coalesce(1).write.mode("overwrite").text(
        _side_table(spark, out, "completeness-text")
    )
    return lines


def progress_json_export(spark: SparkSession, d: str) -> DataFrame:
    """Per board, the done keys as one sorted JSON array, the crawler's resume format."""
    return export_json(_progress(spark, d))


def stored_match_audit(spark: SparkSession, d: str) -> DataFrame:
    """Stored scores and player totals that contradict the other stored rows of their match."""
    return audit(*_sources(spark, d).values())


def selector_coverage(spark: SparkSession, d: str) -> DataFrame:
    """Per day, how many pages still have each element that the page readers need."""
    return coverage.selector_coverage(_landed(spark, d))


# ---- warehouse ----------------------------------------------------------------------------------

def warehouse_load(spark: SparkSession, d: str, year: int | None = None) -> DataFrame:
    """Load the stored tables into empty warehouse tables (insert-or-ignore, keep first); returns matches."""
    folder, sources = new_work_dir(spark, "warehouse"), _sources(spark, d)
    loaded = W.load_all(sources, folder, year)
    W.load_counts(sources, None, year, loaded).write.mode("overwrite").parquet(os.path.join(folder, "load_counts"))
    return W.read_target(spark, folder, W.MATCHES)


def warehouse_load_maps(spark: SparkSession, d: str, year: int | None = None) -> DataFrame:
    """The warehouse maps table after a load into an empty target."""
    folder = new_work_dir(spark, "warehouse")
    W.load_all(_sources(spark, d), folder, year, [W.MATCHES, W.MAPS])
    return W.read_target(spark, folder, W.MAPS)


def warehouse_load_player_lines(spark: SparkSession, d: str, year: int | None = None) -> DataFrame:
    """The warehouse player stats table after a load into an empty target."""
    folder = new_work_dir(spark, "warehouse")
    W.load_all(_sources(spark, d), folder, year, [W.MATCHES, W.PLAYER_STATS])
    return W.read_target(spark, folder, W.PLAYER_STATS)


def warehouse_load_counts(spark: SparkSession, d: str) -> DataFrame:
    """Per warehouse table: rows read and rows inserted by one load into an empty target."""
    return W.load_counts(_sources(spark, d), None)


def warehouse_reset_load(spark: SparkSession, d: str) -> DataFrame:
    """Reset load: drop the warehouse tables and reload them from the stored tables; returns matches."""
    folder, sources = new_work_dir(spark, "warehouse"), _sources(spark, d)
    W.load_all(sources, folder)
    return W.read_target(spark, W.reset_load(sources, folder), W.MATCHES)


def warehouse_sync(spark: SparkSession, d: str) -> DataFrame:
    """Load the stored tables, merge the landed pages into them, and bring the warehouse up to date; returns every row that changed."""
    folder = new_work_dir(spark, "warehouse")
    W.load_all(_sources(spark, d), folder)
    # A merged table has one row for each key and year, so rows of a year need no order.
    merged = {name: rows.withColumn("_order", F.lit(0)) for name, rows in R.upsert_all(spark, d).items()}
    return sync(merged, folder)


def orphan_rows(spark: SparkSession, d: str) -> DataFrame:
    """Loaded map and player rows whose match is not in the loaded matches table."""
    return W.orphans(_loaded(spark, d))


def constraint_rejects(spark: SparkSession, d: str, out: str | None = None) -> DataFrame:
    """Source rows a warehouse load leaves out, each with its reason (a null or a repeated key); also written to ``out``."""
    rejects = W.rejects(_sources(spark, d))
    path = _side_table(spark, out, "rejects")
    rejects.write.mode("overwrite").parquet(path)
    return spark.read.schema(rejects.schema).parquet(path)


def history_by_name(spark: SparkSession, d: str, players: list[str] | None = None, teams: list[str] | None = None) -> DataFrame:
    """All matches of given players and teams in the warehouse; without names, of those that lead a leaderboard."""
    folder = new_work_dir(spark, "warehouse")
    W.load_all(_sources(spark, d), folder, None, [W.MATCHES, W.PLAYER_STATS])
    boards = _boards(spark, d)
    players = top_names(boards["player"], "player_name") if players is None else players
    teams = top_names(boards["team"], "team_name") if teams is None else teams
    return history(W.read_target(spark, folder, W.MATCHES), W.read_target(spark, folder, W.PLAYER_STATS), players, teams)


def match_facts(spark: SparkSession, d: str, years: tuple[int, int] | None = None) -> DataFrame:
    """Each loaded player line with its map and match header, of all years or of a range (both ends included)."""
    return W.facts(_loaded(spark, d), *(years or ()))


# ---- analyses -----------------------------------------------------------------------------------


def team_elo(spark: SparkSession, d: str) -> DataFrame:
    """Elo rating per team from the loaded matches, folded in (date, match_id) order."""
    return RT.elo(_loaded(spark, d)["matches"])


def player_rating_model(spark: SparkSession, d: str) -> DataFrame:
    """Linear model of the player rating with held-out metrics, from the stored player and map rows."""
    return RT.fit_rating_model(
        RT.rating_features(read_stored(spark, d, "player_lines"), read_stored(spark, d, "map_results"))
    )


def match_features(spark: SparkSession, d: str) -> DataFrame:
    """Training table for match forecasts: each result beside what was known of both teams on earlier days."""
    sources = _sources(spark, d)
    with_lineups = keep_first(W.candidates(W.MATCHES, sources["match_results"]), W.MATCHES.keys, W.LOAD_ORDER)
    return features.match_features(with_lineups, W.first_rows(W.PLAYER_STATS, sources["player_lines"]))


def team_strength_fit(spark: SparkSession, d: str) -> DataFrame:
    """Team ratings from all loaded series results at once, independent of their order."""
    return team_strength(_loaded(spark, d)["matches"])


def player_impact(spark: SparkSession, d: str) -> DataFrame:
    """How many rounds each player adds to a team, from map scores and who played."""
    loaded = _loaded(spark, d)
    return impact_of_players(loaded["maps"], loaded["player_stats"])


def elo_match_history(spark: SparkSession, d: str) -> DataFrame:
    """Per loaded match: both teams' Elo ratings before and after it, the expected score and upset flag."""
    return RT.elo_history(_loaded(spark, d)["matches"])
