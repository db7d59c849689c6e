"""Completeness of the leaderboard crawl: grid cells expected, done and missing per year.

A cell is done when its exact combo_key is in the progress table for its
board, whatever the status. Stored rows are counted from the board table.
All aggregates are over the grid (a fixed 4,032 cells per board) or are
grouped counts of the board table, so nothing here grows a single group
beyond the grid size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statforge.operators.grid import YEARS, grid

BOARDS = ["team", "player"]


def year_order(c="year"):
    """'all' first, then years ascending."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col == "all", F.lit("0")).otherwise(col)


def marked_keys(progress: DataFrame, board: str) -> DataFrame:
    return progress.where(F.col("board") == board).select("combo_key").distinct()


def remaining(spark: SparkSession, progress: DataFrame, board: str) -> DataFrame:
    """Grid cells of the board whose combo_key is not marked (exact comparison)."""
    return (
        grid(spark, board)
        .join(marked_keys(progress, board), "combo_key", "left_anti")
        .select("grid_pos", "combo_key", "url")
    )


def _flagged(spark: SparkSession, progress: DataFrame, board: str) -> DataFrame:
    done = marked_keys(progress, board).withColumn("_done", F.lit(True))
    cells = grid(spark, board).select("grid_pos", "year", "combo_key")
    return cells.join(done, "combo_key", "left").withColumn("board", F.lit(board))


def _stored_rows(spark: SparkSession, boards: dict[str, DataFrame]) -> DataFrame:
    parts = [df.groupBy("year").agg(F.count(F.lit(1)).alias("rows")).withColumn("board", F.lit(b)) for b, df in boards.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def by_year(spark: SparkSession, progress: DataFrame, boards: dict[str, DataFrame]) -> DataFrame:
    """Per board and grid year: expected, done, missing, stored rows, complete."""
    cells = None
    for b in boards:
        f = _flagged(spark, progress, b)
        cells = f if cells is None else cells.unionByName(f)
    per_year = cells.groupBy("board", "year").agg(
        F.count(F.lit(1)).alias("expected"), F.count_if(F.col("_done").isNotNull()).alias("done")
    )
    out = per_year.join(_stored_rows(spark, boards), ["board", "year"], "left").select(
        "board", "year", "expected", "done", (F.col("expected") - F.col("done")).alias("missing"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
    )
    return out.withColumn("complete", F.col("missing") == 0)


def totals(spark: SparkSession, progress: DataFrame, boards: dict[str, DataFrame], years: DataFrame | None = None) -> DataFrame:
    """Per board over all years: expected, done, missing, all stored rows, complete."""
    years = years if years is not None else by_year(spark, progress, boards)
    sums = years.groupBy("board").agg(
        F.sum("expected").cast("bigint").alias("expected"), F.sum("done").cast("bigint").alias("done"),
        F.sum("missing").cast("bigint").alias("missing"),
    )
    rows = _stored_rows(spark, boards).groupBy("board").agg(F.sum("rows").cast("bigint").alias("rows"))
    return sums.join(rows, "board", "left").select(
        "board", "expected", "done", "missing", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        (F.col("missing") == 0).alias("complete"),
    )


def missing_cells(spark: SparkSession, progress: DataFrame, boards: list[str]) -> DataFrame:
    out = None
    for b in boards:
        f = _flagged(spark, progress, b).where(F.col("_done").isNull()).select("board", "year", "grid_pos", "combo_key")
        out = f if out is None else out.unionByName(f)
    return out


def missing_top(spark: SparkSession, progress: DataFrame, boards: list[str], k: int = 10) -> DataFrame:
    """Per board and year, the first k missing cells in grid order and how many more are missing."""
    m = missing_cells(spark, progress, boards)
    w = Window.partitionBy("board", "year")
    ranked = m.withColumn("n", F.row_number().over(w.orderBy("grid_pos"))).withColumn(
        "_missing", F.count(F.lit(1)).over(w)
    )
    return ranked.where(F.col("n") <= k).select(
        "board", "year", F.col("n").cast("int").alias("n"), "combo_key",
        F.greatest(F.col("_missing") - F.least(F.col("_missing"), F.lit(k)), F.lit(0)).cast("bigint").alias("more"),
    )


def report_docs(spark: SparkSession, progress: DataFrame, boards: dict[str, DataFrame]) -> DataFrame:
    """One JSON document per board: totals and one entry per year with all its missing keys in grid order."""
    years = by_year(spark, progress, boards)
    tot = totals(spark, progress, boards, years)
    miss = missing_cells(spark, progress, list(boards)).groupBy("board", "year").agg(
        F.array_sort(F.collect_list(F.struct("grid_pos", "combo_key"))).alias("_m")
    )
    entries = years.join(miss, ["board", "year"], "left").select(
        "board",
        year_order().alias("_yo"),
        F.struct(
            "year", "expected", "done", F.col("missing").alias("gap"), "rows", "complete",
            F.coalesce(F.transform("_m", lambda s: s["combo_key"]), F.array().cast("array<string>")).alias("missing"),
        ).alias("entry"),
    )
    per_board = entries.groupBy("board").agg(F.array_sort(F.collect_list(F.struct("_yo", "entry"))).alias("_y"))
    doc = F.to_json(F.struct(
        "expected", "done", F.col("missing").alias("gap"), "rows", "complete",
        F.transform("_y", lambda s: s["entry"]).alias("years"),
    ))
    return tot.join(per_board, "board").select("board", doc.alias("doc"))


def _number(column: str) -> Column:
    return F.format_number(column, 0)


def report_lines(spark: SparkSession, progress: DataFrame, boards: dict[str, DataFrame], k: int = 10) -> DataFrame:
    """The completeness of each board as text lines: a summary, then every year, each followed by its next cells to crawl.

    A year's line tells whether it is done or open, cells crawled and to go, and
    stored rows. Under an open year stand its first ``k`` missing cells.
    """
    years = by_year(spark, progress, boards)
    summary = totals(spark, progress, boards, years).select(
        "board", F.lit(None).cast("string").alias("year"),
        F.array(F.concat(
            F.initcap("board"), F.lit(" leaderboard: "), _number("done"), F.lit(" of "), _number("expected"),
            F.lit(" cells crawled, "), _number("rows"), F.lit(" rows stored"),
        )).alias("lines"),
    )
    missing = missing_top(spark, progress, list(boards), k).groupBy("board", "year").agg(
        F.array_sort(F.collect_list(F.struct("n", "combo_key"))).alias("cells"), F.max("more").alias("more")
    )
    year_line = F.concat(
        F.when(F.col("complete"), "[done] ").otherwise("[open] "), F.rpad("year", 4, " "),
        F.lpad(_number("done"), 8, " "), F.lit(" crawled"), F.lpad(_number("missing"), 8, " "), F.lit(" to go"),
        F.lpad(_number("rows"), 14, " "), F.lit(" rows"),
    )
    next_cells = F.transform("cells", lambda c: F.concat(F.lit("       next: "), c["combo_key"]))
    others = F.when(F.col("more") > 0, F.array(F.concat(F.lit("       and "), _number("more"), F.lit(" others"))))
    none = F.array().cast("array<string>")
    per_year = years.join(missing, ["board", "year"], "left").select(
        "board", "year", F.concat(F.array(year_line), F.coalesce(next_cells, none), F.coalesce(others, none)).alias("lines")
    )
    lines = summary.unionByName(per_year).select("board", year_order().alias("_year"), "year", F.posexplode("lines").alias("n", "line"))
    w = Window.partitionBy("board").orderBy(F.col("year").isNotNull(), "_year", "n")
    return lines.select("board", F.row_number().over(w).cast("int").alias("line_no"), "line")


def grid_years() -> list[str]:
    return list(YEARS)
