"""Constrained warehouse load: not-null columns, primary and unique keys, insert-or-ignore.

The stored year tables are loaded into three warehouse tables. A source row
is inserted when its required columns are non-null, it is the first row of
its key in (year, table order), and the key is not yet in the target. Rows
already in the target are never updated; a reset load rebuilds the tables
from scratch. Foreign keys from maps and player rows to matches are declared
but not enforced: orphans are loaded and reported.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statforge import schemas
from statforge.operators.merge import keep_first
from statforge.session import new_work_dir
from statforge.sources.stored import exists


@dataclass(frozen=True)
class Target:
    name: str
    source: str
    schema: object
    keys: list[str]
    required: list[str]
    names: tuple[str, ...] = ()  #: columns that lookups search, besides those of the key


MATCHES = Target("matches", "match_results", schemas.WH_MATCHES, ["match_id"],
                 ["match_id", "date", "year", "month", "team1", "team2", "score_team1", "score_team2"], ("team1", "team2"))
MAPS = Target("maps", "map_results", schemas.WH_MAPS, ["match_id", "map_order"],
              ["match_id", "map_order", "map_name", "score_team1", "score_team2"])
PLAYER_STATS = Target("player_stats", "player_lines", schemas.WH_PLAYER_STATS,
                      ["match_id", "map_order", "team", "side", "player_name"],
                      ["match_id", "map_order", "team", "side", "player_name"], ("player_name",))
TARGETS = [MATCHES, MAPS, PLAYER_STATS]

LOAD_ORDER = "_load_order"


def _with_load_order(source: DataFrame) -> DataFrame:
    """Load order = (year, then table order); ``source`` carries ``_order`` from an ordered read."""
    return source.withColumn(LOAD_ORDER, F.struct(F.col("year").alias("y"), F.col("_order").alias("o")))


def first_null(t: Target) -> Column:
    """Name of the first required column (in target column order) that is null, else null."""
    out = F.lit(None).cast("string")
    for c in reversed([c for c in t.schema.names if c in t.required]):
        out = F.when(F.col(c).isNull(), F.lit("null:" + c)).otherwise(out)
    return out


def candidates(t: Target, source: DataFrame, year: int | None = None) -> DataFrame:
    """Source rows of the chosen year that pass the not-null rule, with their load order."""
    src = source if year is None else source.where(F.col("year") == year)
    ok = F.lit(True)
    for c in t.required:
        ok = ok & F.col(c).isNotNull()
    return _with_load_order(src.where(ok))


def first_rows(t: Target, source: DataFrame, year: int | None = None) -> DataFrame:
    """Keep-first per key among rows passing the not-null rule; target columns only."""
    cand = candidates(t, source, year).select(*t.schema.names, LOAD_ORDER)
    return keep_first(cand, t.keys, LOAD_ORDER).select(*t.schema.names)


def read_target(spark: SparkSession, folder: str, t: Target) -> DataFrame | None:
    path = os.path.join(folder, t.name)
    return spark.read.schema(t.schema).parquet(path) if exists(spark, path) else None


def insert_or_ignore(t: Target, source: DataFrame, folder: str, year: int | None = None) -> DataFrame:
    """Append the new keys of ``source`` to the target table in ``folder``; returns the rows inserted.

    The rows to insert are staged before the append, so the target is never
    written while it is being read.
    """
    spark = source.sparkSession
    rows = first_rows(t, source, year)
    existing = read_target(spark, folder, t)
    if existing is not None:
        rows = rows.join(existing.select(*t.keys), t.keys, "left_anti")
    staged = new_work_dir(spark, "insert-" + t.name)
    rows.write.mode("overwrite").parquet(staged)
    new = spark.read.schema(t.schema).parquet(staged)
    write_rows(new, t, folder, "append")
    return new


def clustered(rows: DataFrame, t: Target) -> DataFrame:
    """Rows laid out for lookups: files hold ranges of match_id, rows sorted by the table's key.

    Parquet keeps min/max per row group, so a lookup by match (or by key)
    reads only the row groups whose range holds it; this stands in for the
    indexes a database would keep on these columns.
    """
    return rows.repartitionByRange("match_id").sortWithinPartitions(*t.keys)


#: Names that the Bloom filter of a row group is sized for.
NAMES = 20_000


def write_rows(rows: DataFrame, t: Target, folder: str, mode: str) -> None:
    """Write rows of a target, clustered, with a Bloom filter of its names in each row group."""
    out = clustered(rows, t).write.mode(mode).option("compression", "zstd")
    for name in t.names:
        out = out.option(f"parquet.bloom.filter.enabled#{name}", "true").option(f"parquet.bloom.filter.expected.ndv#{name}", str(NAMES))
    out.parquet(os.path.join(folder, t.name))


def load_all(
    sources: dict[str, DataFrame], folder: str, year: int | None = None, targets: list[Target] = TARGETS
) -> dict[str, DataFrame]:
    """Load the chosen tables; returns the rows each one inserted.

    Loaded rows whose match isn't loaded are reported in the table
    ``orphan_rows`` of the same folder.
    """
    inserted = {t.name: insert_or_ignore(t, sources[t.source], folder, year) for t in targets}
    write_orphans(folder, next(iter(sources.values())).sparkSession)
    return inserted


def write_orphans(folder: str, spark: SparkSession) -> None:
    loaded = {t.name: read_target(spark, folder, t) for t in TARGETS}
    report = orphans({name: rows for name, rows in loaded.items() if rows is not None})
    if report is not None:
        report.write.mode("overwrite").parquet(os.path.join(folder, "orphan_rows"))


def reset_load(sources: dict[str, DataFrame], folder: str, year: int | None = None) -> str:
    """Replace the three tables in ``folder`` by what the sources give; returns the folder.

    All new rows are staged first, so the tables are replaced only when
    everything is ready, also if the sources were read from them.
    """
    spark = next(iter(sources.values())).sparkSession
    fresh = new_work_dir(spark, "warehouse")
    for t in TARGETS:
        first_rows(t, sources[t.source], year).write.mode("overwrite").parquet(os.path.join(fresh, t.name))
    for t in TARGETS:
        rows = spark.read.schema(t.schema).parquet(os.path.join(fresh, t.name))
        write_rows(rows, t, folder, "overwrite")
    write_orphans(folder, spark)
    return folder


def load_counts(
    sources: dict[str, DataFrame], folder: str | None, year: int | None = None, loaded: dict[str, DataFrame] | None = None
) -> DataFrame:
    """Per table: rows read, rejected by the not-null rule, ignored as later repeats or present keys, inserted.

    ``loaded`` gives the rows that a load inserted; without it they are worked out from the sources.
    """
    out = None
    for t in TARGETS:
        src = sources[t.source]
        src = src if year is None else src.where(F.col("year") == year)
        spark = src.sparkSession
        existing = read_target(spark, folder, t) if folder else None
        read_n = src.groupBy(F.lit(t.name).alias("table_name")).agg(
            F.count(F.lit(1)).alias("read"), F.count_if(first_null(t).isNotNull()).alias("rejected_null")
        )
        firsts = loaded[t.name] if loaded else first_rows(t, src)
        if existing is not None and not loaded:
            firsts = firsts.join(existing.select(*t.keys), t.keys, "left_anti")
        ins = firsts.groupBy(F.lit(t.name).alias("table_name")).agg(F.count(F.lit(1)).alias("inserted"))
        row = read_n.join(ins, "table_name", "left").fillna(0, ["inserted"]).select(
            F.lit(t.name).alias("table_name"), "read", "rejected_null",
            (F.col("read") - F.col("rejected_null") - F.col("inserted")).alias("ignored"), "inserted",
        )
        out = row if out is None else out.unionByName(row)
    return out


def rejects(sources: dict[str, DataFrame], year: int | None = None) -> DataFrame:
    """Every source row a load into empty tables leaves out, with its key text and the reason."""
    out = None
    for t in TARGETS:
        src = sources[t.source]
        src = src if year is None else src.where(F.col("year") == year)
        ordered = _with_load_order(src)
        reason_null = first_null(t)
        key_text = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in t.keys])
        nulls = ordered.where(reason_null.isNotNull()).select(
            F.lit(t.name).alias("table_name"), key_text.alias("row_key"), F.col("year").cast("int").alias("year"),
            reason_null.alias("reason"),
        )
        cand = candidates(t, src)
        winners = cand.groupBy(*t.keys).agg(F.min(LOAD_ORDER).alias("_win"))
        dups = cand.join(winners, t.keys).where(F.col(LOAD_ORDER) != F.col("_win")).select(
            F.lit(t.name).alias("table_name"), key_text.alias("row_key"), F.col("year").cast("int").alias("year"),
            F.lit("duplicate_key").alias("reason"),
        )
        part = nulls.unionByName(dups)
        out = part if out is None else out.unionByName(part)
    return out


def orphans(loaded: dict[str, DataFrame]) -> DataFrame:
    """Loaded map and player rows whose match_id is not a loaded match, counted per match."""
    ids = loaded["matches"].select("match_id").distinct()
    out = None
    for name in (n for n in ("maps", "player_stats") if n in loaded):
        part = (
            loaded[name].join(ids, "match_id", "left_anti").groupBy("match_id")
            .agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "match_id", "rows")
        )
        out = part if out is None else out.unionByName(part)
    return out


def facts(loaded: dict[str, DataFrame], first_year: int | None = None, last_year: int | None = None) -> DataFrame:
    """Each loaded player line with its loaded map row and match header; a year bounds the matches if given."""
    m = loaded["matches"]
    if first_year is not None:
        m = m.where(F.col("year") >= first_year)
    if last_year is not None:
        m = m.where(F.col("year") <= last_year)
    m = m.select(
        "match_id", "date", "year", "team1", "team2", "event"
    )
    mp = loaded["maps"].select(
        "match_id", "map_order", "map_name",
        F.col("score_team1").alias("map_score_team1"), F.col("score_team2").alias("map_score_team2"),
    )
    p = loaded["player_stats"]
    return p.join(m, "match_id").join(mp, ["match_id", "map_order"]).select(
        "match_id", "date", "year", "team1", "team2", "event", "map_order", "map_name",
        "map_score_team1", "map_score_team2", "team", "side", "player_name", "kills", "deaths", "adr", "kast", "rating",
    )


def matches_by(
    spark: SparkSession, folder: str, year: int | None = None, team: str | None = None,
    date_from: str | None = None, date_to: str | None = None, match_id: int | None = None,
) -> DataFrame:
    """Warehouse matches filtered by year, team (either side), date range (yyyy-MM-dd, inclusive) or id.

    The filters are plain column predicates, so they reach the Parquet scan
    and skip row groups outside the asked range.
    """
    df = spark.read.schema(MATCHES.schema).parquet(os.path.join(folder, MATCHES.name))
    if match_id is not None:
        df = df.where(F.col("match_id") == match_id)
    if year is not None:
        df = df.where(F.col("year") == year)
    if team is not None:
        df = df.where((F.col("team1") == team) | (F.col("team2") == team))
    if date_from is not None:
        df = df.where(F.col("date") >= date_from)
    if date_to is not None:
        df = df.where(F.col("date") <= date_to)
    return df


def stats_by(
    spark: SparkSession, folder: str, match_id: int | None = None, map_order: int | None = None,
    player: str | None = None, side: str | None = None,
) -> DataFrame:
    """Warehouse player stat rows filtered by match, map section, exact player name or side."""
    df = spark.read.schema(PLAYER_STATS.schema).parquet(os.path.join(folder, PLAYER_STATS.name))
    for col, value in (("match_id", match_id), ("map_order", map_order), ("player_name", player), ("side", side)):
        if value is not None:
            df = df.where(F.col(col) == value)
    return df
