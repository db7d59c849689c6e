"""Match pages: header rows, map rows and per-player stat rows.

One usable page per match (its latest fetch) is parsed once; the three stored
tables are Catalyst branches of that one extracted frame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statforge.config import FORMAT_PATTERN, STAGE_PATTERN
from statforge.functions.text import empty_to_null, kd_pair, to_double, to_int
from statforge.operators.extract import extract_match
from statforge.operators.merge import SEQ, seq_new
from statforge.plans.staging import stage
from statforge.sources.pages import to_parse

#: Match ids sent to every reader take 8 bytes each; above this number they aren't sent.
BROADCAST_MATCHES = 1_000_000


def extract_match_pages(landed: DataFrame, matches: DataFrame | None = None) -> DataFrame:
    """Latest usable page of every match, parsed: match_id, page year, fetched_at and the extracted fields.

    Every fetch is parsed where it is read and the latest one (max fetched_at,
    then page_id) is chosen among the parsed rows, so no html is moved.
    ``matches`` (match_id) limits the job to some matches. Up to
    ``BROADCAST_MATCHES`` of them are sent to the readers, so other pages
    aren't parsed; more are matched with the parsed rows instead.
    """
    pages = to_parse(landed, "match").where(F.col("match_id").isNotNull())
    if matches is not None:
        matches = stage(matches.select("match_id").distinct(), "wanted-matches")
        if matches.count() <= BROADCAST_MATCHES:
            pages = pages.join(F.broadcast(matches), "match_id", "left_semi")
    parsed = extract_match(pages, keep=["match_id", "year", "fetched_at"])
    parsed = stage(parsed.withColumn("_row", F.monotonically_increasing_id()), "match-pages")
    latest = parsed.groupBy("match_id").agg(F.max(F.struct("fetched_at", "page_id", "_row"))["_row"].alias("_row"))
    if matches is not None:
        latest = latest.join(matches, "match_id", "left_semi")
    return parsed.join(stage(latest.select("_row"), "latest-match-pages"), "_row", "left_semi").drop("_row")


def _lineup(i: int):
    names = F.get(F.col("lineups"), i)
    return F.when(F.size("lineups") >= 2, F.when(F.size(names) > 0, F.array_join(names, "|")))


def header_rows(extracted: DataFrame, listing: DataFrame) -> DataFrame:
    """Match header rows as stored in match_results: page texts joined to the match's chosen listing row."""
    lst = listing.select(
        "match_id", F.col("date").alias("_date"), "team1", "team2", "score1", "score2",
        F.col("event").alias("_listing_event"), "match_url",
    )
    stage = F.when(F.col("stage_link_found"), empty_to_null("stage_link_text")).otherwise(
        empty_to_null(F.regexp_extract(F.col("banner_text"), STAGE_PATTERN, 0))
    )
    digit = F.coalesce(empty_to_null(F.regexp_extract(F.col("veto_text"), FORMAT_PATTERN, 1)), F.col("page_best_of"))
    return extracted.drop("year").join(lst, "match_id").select(
        "match_id",
        F.date_format("_date", "yyyy-MM-dd").alias("date"),
        F.year("_date").alias("year"),
        F.month("_date").alias("month"),
        F.coalesce(empty_to_null("date_text"), empty_to_null("time_text")).alias("match_time"),
        "team1", "team2",
        F.col("score1").alias("score_team1"),
        F.col("score2").alias("score_team2"),
        F.coalesce(empty_to_null("event_text"), F.col("_listing_event")).alias("event"),
        stage.alias("stage"),
        F.when(digit.isNotNull(), F.concat(F.lit("bo"), digit)).alias("format"),
        "match_url",
        _lineup(0).alias("team1_lineup"),
        _lineup(1).alias("team2_lineup"),
        seq_new().alias(SEQ),
    )


def _holder_scores(h):
    s = h["scores"]
    s1, s2 = to_int(F.get(s, 0)), to_int(F.get(s, 1))
    bad = ((F.size(s) >= 1) & s1.isNull()) | ((F.size(s) >= 2) & s2.isNull())
    return F.when(bad, 0).otherwise(F.coalesce(s1, F.lit(0))), F.when(bad, 0).otherwise(F.coalesce(s2, F.lit(0)))


def _named(h):
    return h["has_name"] & ~F.lower(h["name"]).isin("tba", "")


def map_scores(extracted: DataFrame) -> DataFrame:
    """(page_id, map_order, score_team1, score_team2) of every named map holder of each page."""
    h = extracted.select("page_id", F.explode("holders").alias("h")).where(_named(F.col("h")))
    one, two = _holder_scores(F.col("h"))
    return h.select("page_id", F.col("h.pos").alias("map_order"), one.cast("int").alias("score_team1"), two.cast("int").alias("score_team2"))


def map_rows(extracted: DataFrame, series: DataFrame) -> DataFrame:
    """Map rows: the series row (order 0, 'all', series scores) when the page has stats, then each named holder.

    ``series`` gives (match_id, year, score_team1, score_team2) of the match.
    """
    base = extracted.select("match_id", "n_sections", "holders", seq_new().alias(SEQ)).join(series, "match_id")
    all_row = base.where(F.col("n_sections") > 0).select(
        "match_id", F.lit(0).alias("map_order"), F.lit("all").alias("map_name"),
        F.col("score_team1").cast("int").alias("score_team1"),
        F.col("score_team2").cast("int").alias("score_team2"),
        F.col("year").cast("int").alias("year"), SEQ,
    )
    h = base.select("match_id", "year", SEQ, F.explode("holders").alias("h")).where(_named(F.col("h")))
    s1, s2 = _holder_scores(F.col("h"))
    holder_rows = h.select(
        "match_id", F.col("h.pos").alias("map_order"), F.col("h.name").alias("map_name"),
        s1.cast("int").alias("score_team1"), s2.cast("int").alias("score_team2"), F.col("year").cast("int").alias("year"),
        SEQ,
    )
    return all_row.unionByName(holder_rows)


def player_rows(extracted: DataFrame, year_col: str = "year") -> DataFrame:
    """Per-player stat rows by section (map_order), team and side."""
    s = extracted.select("match_id", F.col(year_col).try_cast("int").alias("year"), seq_new().alias(SEQ), F.inline("stats"))
    kills, deaths = kd_pair("kd")
    return s.select(
        "match_id", "map_order", "team", "side", F.col("name").alias("player_name"),
        kills.alias("kills"), deaths.alias("deaths"),
        to_double("adr").alias("adr"),
        to_double(F.replace(F.col("kast"), F.lit("%"), F.lit(""))).alias("kast"),
        to_double("rating").alias("rating"),
        "year", SEQ,
    )


def alignment(extracted: DataFrame) -> DataFrame:
    """Whether map holders and stats sections line up on each match page."""
    def is_played(h):
        s = h["scores"]
        return _named(h) & (F.size(s) >= 2) & to_int(F.get(s, 0)).isNotNull() & to_int(F.get(s, 1)).isNotNull()

    played = F.size(F.filter("holders", is_played))
    t = extracted.select("match_id", "page_id", "holders", F.col("n_sections").alias("sections"), played.alias("played"))
    first_ok = F.forall(F.filter("holders", lambda h: h["pos"] <= F.col("played")), is_played)
    return t.select(
        "match_id", "page_id", F.size("holders").cast("int").alias("holders"), F.col("played").cast("int"),
        F.col("sections").cast("int"),
        ((F.col("sections") == 0) | ((F.col("sections") - 1 == F.col("played")) & first_ok)).alias("aligned"),
    )
