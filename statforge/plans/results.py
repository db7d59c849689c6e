"""The results job: landed listing and match pages into the stored match, map and player tables.

Pages are parsed once per kind and staged; listing rows, the counted page
prefix and the chosen listing row per match are Catalyst steps over the
staged extraction. Stored tables are year-partitioned Parquet; merges
rewrite only the year partitions they touch, and ``match_results`` is always
written last so that a stop between the writes leaves matches to redo rather
than matches with missing parts.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statforge import schemas
from statforge.operators import listing as L
from statforge.operators import match_pages as M
from statforge.operators.merge import (
    import_table,
    keep_last,
    read_partitioned,
    replace_partitions,
    upsert,
    write_partitioned,
)
from statforge.plans.staging import stage
from statforge.session import new_work_dir
from statforge.sources.pages import landed_pages, read_raw_pages
from statforge.sources.stored import exists, read_stored, table_path

PARTS = ("matches", "maps", "stats")
TABLES = {
    "matches": ("match_results", schemas.MATCH_RESULTS, schemas.MATCH_KEY),
    "maps": ("map_results", schemas.MAP_RESULTS, schemas.MAP_KEY),
    "stats": ("player_lines", schemas.PLAYER_LINES, schemas.PLAYER_KEY),
}


@dataclass
class Landed:
    """Parsed and staged views of the landed pages that the results job branches from."""

    pages: DataFrame
    listing: DataFrame
    rows: DataFrame
    prefix: DataFrame
    counted: DataFrame
    match_pages: DataFrame

    def chosen_per_match(self) -> DataFrame:
        return L.chosen_listing(self.counted, ["match_id"])

    def new_tables(self) -> dict[str, DataFrame]:
        return new_tables(self)


def landed(spark: SparkSession, data_dir: str, years: tuple[int, int] | None = None, match_pages: bool = True) -> Landed:
    raw = read_raw_pages(spark, table_path(data_dir, "raw_pages"))
    if years is not None:
        raw = raw.where(F.col("year").try_cast("int").between(years[0], years[1]))
    return landed_from(raw, match_pages)


def landed_from(raw: DataFrame, match_pages: bool = True) -> Landed:
    """Parse and stage the listing and match pages of a raw page frame."""
    pages = landed_pages(raw)
    listing = stage(L.extract_listing(pages), "listing")
    rows = L.listing_rows(listing)
    prefix = L.listing_prefix(pages, rows)
    counted = L.counted_rows(rows, prefix)
    mp = M.extract_match_pages(pages) if match_pages else None
    return Landed(pages, listing, rows, prefix, counted, mp)


def landed_of_years(spark: SparkSession, data_dir: str, years: tuple[int, int]) -> Landed:
    """``landed``, but only matches that can have rows in the given years have their pages parsed.

    Headers and maps are of the year that the match is listed under, player rows of the year that its page is of.
    """
    src = landed(spark, data_dir, match_pages=False)
    listed = src.chosen_per_match().where(F.year("date").between(*years))
    fetched = src.pages.where((F.col("kind") == "match") & F.col("year").try_cast("int").between(*years))
    src.match_pages = M.extract_match_pages(src.pages, listed.select("match_id").unionByName(fetched.select("match_id")))
    return src


def new_tables(src: Landed) -> dict[str, DataFrame]:
    """Header, map and player rows of every match with a latest usable page, each carrying its fetch order."""
    chosen = src.chosen_per_match()
    header = M.header_rows(src.match_pages, chosen)
    series = header.select("match_id", "year", "score_team1", "score_team2")
    return {
        "matches": header,
        "maps": M.map_rows(src.match_pages, series),
        "stats": M.player_rows(src.match_pages),
    }


def import_stored(spark: SparkSession, data_dir: str, work: str, parts=PARTS) -> dict[str, str]:
    """Copy stored flat tables into year-partitioned tables under ``work``; repeats of a key collapse to the last."""
    paths = {}
    for part in parts:
        name, schema, keys = TABLES[part]
        path = os.path.join(work, name)
        import_table(read_stored(spark, data_dir, name, ordered=True), schema, keys, path)
        paths[part] = path
    return paths


def upsert_part(spark: SparkSession, data_dir: str, part: str) -> DataFrame:
    """Merge freshly parsed rows of one part into its stored table (keep-last per key); returns the table."""
    work = new_work_dir(spark, "upsert-" + part)
    paths = import_stored(spark, data_dir, work, [part])
    name, schema, keys = TABLES[part]
    if part == "stats":  # player rows need no listing
        pages = landed_pages(read_raw_pages(spark, table_path(data_dir, "raw_pages")))
        rows = M.player_rows(M.extract_match_pages(pages))
    else:
        rows = new_tables(landed(spark, data_dir))[part]
    return upsert(rows, paths[part], schema, keys)


def upsert_all(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Merge freshly parsed rows into all three stored tables, parsing each page once; returns the tables by name."""
    paths = import_stored(spark, data_dir, new_work_dir(spark, "upsert-all"))
    rows = new_tables(landed(spark, data_dir))
    return {name: upsert(rows[part], paths[part], schema, keys) for part, (name, schema, keys) in TABLES.items()}


def todo(match_results: DataFrame, other: DataFrame) -> DataFrame:
    """Stored matches with a link and no rows in ``other`` for the same match and year.

    match_url comes from the last stored row (table order) with a link.
    """
    linked = match_results.where(F.col("match_url").isNotNull())
    last = linked.groupBy("year", "match_id").agg(F.max_by("match_url", F.col("_order")).alias("match_url"))
    have = other.select("year", "match_id").distinct()
    return last.join(have, ["year", "match_id"], "left_anti").select("year", "match_id", "match_url")


def part_todo(match_results: DataFrame, other: DataFrame) -> DataFrame:
    """``todo`` with the series scores of the stored row that gives the link."""
    need = todo(match_results, other)
    rows = match_results.join(need, ["year", "match_id", "match_url"], "left_semi")
    series = rows.groupBy("year", "match_id").agg(F.max_by(F.struct("score_team1", "score_team2"), F.col("_order")).alias("_s"))
    return need.join(series, ["year", "match_id"]).select(*need.columns, "_s.*")


def part_rows(extracted: DataFrame, need: DataFrame, part: str) -> DataFrame:
    """Map or player rows of parsed match pages, for the years that the matches to do are stored under."""
    if part == "maps":
        return M.map_rows(extracted, need.select("match_id", "year", "score_team1", "score_team2"))
    return M.player_rows(extracted.drop("year").join(need.select("match_id", "year"), "match_id"))


def part_run(spark: SparkSession, data_dir: str, part: str) -> DataFrame:
    """Maps-only or stats-only rerun for stored matches that lack that part; returns the new rows.

    The new rows are merged into the stored table with keep-last; the other
    tables are not touched.
    """
    name, schema, keys = TABLES[part]
    need = part_todo(read_stored(spark, data_dir, "match_results", ordered=True), read_stored(spark, data_dir, name))
    src_pages = landed_pages(read_raw_pages(spark, table_path(data_dir, "raw_pages")))
    rows = part_rows(M.extract_match_pages(src_pages, need), need, part)
    rows = stage(keep_last(rows, keys, keep_order=True), "new-" + part)
    work = new_work_dir(spark, "part-run")
    path = import_stored(spark, data_dir, work, [part])[part]
    upsert(rows, path, schema, keys)
    return rows.select(*schema.names)


def force_rebuild(spark: SparkSession, data_dir: str, years: tuple[int, int], parts=PARTS) -> dict[str, DataFrame]:
    """Drop the chosen year partitions of the chosen parts and rebuild them from retained landed pages.

    Each rebuilt part holds one row per key from the latest fetch. Years and
    parts not chosen keep their rows exactly (repeats included). Returns all
    three tables after the run.
    """
    work = new_work_dir(spark, "rebuild")
    chosen_years = list(range(years[0], years[1] + 1))
    fresh = new_tables(landed_of_years(spark, data_dir, years)) if parts else {}
    out = {}
    for part in PARTS:
        name, schema, keys = TABLES[part]
        path = os.path.join(work, name)
        write_partitioned(read_stored(spark, data_dir, name).select(*schema.names), path)
        if part in parts:
            rebuilt = keep_last(fresh[part].where(F.col("year").isin(chosen_years)), keys).select(*schema.names)
            staged = stage(rebuilt, "rebuild-" + name)
            replace_partitions(path, schema, staged, chosen_years)
        out[part] = read_partitioned(spark, path, schema)
    return out


def lacking(fresh: dict[str, DataFrame], stored: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Of freshly parsed rows, those that the stored tables need: new matches in full, and parts that stored ones lack."""
    saved = stored["matches"].select("year", "match_id").distinct()
    new_headers = fresh["matches"].join(saved, ["year", "match_id"], "left_anti")
    new_ids = new_headers.select("match_id").distinct()
    out = {"matches": new_headers}
    for part in ("maps", "stats"):
        have = stored[part].select("year", "match_id").distinct()
        want = new_ids.unionByName(saved.join(have, ["year", "match_id"], "left_anti").select("match_id")).distinct()
        out[part] = fresh[part].join(want, "match_id", "left_semi")
    return out


def full_run_into(
    spark: SparkSession, raw_path: str, tables: dict[str, str], years: tuple[int, int] | None = None
) -> dict[str, DataFrame]:
    """Whole results job over the landed pages at ``raw_path`` into year-partitioned stored tables in place.

    ``tables`` maps each part (``matches``, ``maps``, ``stats``) to the folder
    of its year-partitioned table. New matches are added in full; stored
    matches without map or stat rows get those parts from their latest page.
    Only the year partitions that receive rows are rewritten (staged first),
    maps and player rows before match headers, so a stop between writes
    leaves matches to redo rather than matches with missing parts. Running it
    again adds nothing.
    """
    raw = read_raw_pages(spark, raw_path)
    if years is not None:
        raw = raw.where(F.col("year").try_cast("int").between(years[0], years[1]))
    src = landed_from(raw)
    for part in PARTS:
        if not exists(spark, tables[part]):
            write_partitioned(spark.createDataFrame([], TABLES[part][1]), tables[part])
    stored = {p: read_partitioned(spark, tables[p], TABLES[p][1]) for p in PARTS}
    rows = {p: stage(keep_last(r, TABLES[p][2], keep_order=True), "run-" + p) for p, r in lacking(new_tables(src), stored).items()}
    for part in ("maps", "stats", "matches"):
        _, schema, keys = TABLES[part]
        upsert(rows[part], tables[part], schema, keys)
    return {p: read_partitioned(spark, tables[p], TABLES[p][1]) for p in PARTS}


def full_run(spark: SparkSession, data_dir: str, years: tuple[int, int] | None = None) -> dict[str, DataFrame]:
    """Whole results job for a year range over ``data_dir``, run against year-partitioned copies of its
    stored tables (made in a fresh work folder); returns the three tables after the run."""
    work = new_work_dir(spark, "results")
    paths = import_stored(spark, data_dir, work)
    return full_run_into(spark, table_path(data_dir, "raw_pages"), paths, years)
