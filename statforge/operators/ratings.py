"""Ratings learned from match history: team Elo ratings and a model of the player rating.

Elo is a fold over all matches in (date, match_id) order: each update reads
the two teams' ratings as the previous matches left them, so no two matches
of one team can be rated independently and a very active team chains most
of the history. The fold is therefore run over consecutive order ranges
("chunks") one after another. The matches are staged once, partitioned by
chunk, and each chunk is one grouped task that folds its matches on top of
the ratings the previous chunk wrote. Only the rating table (one row per
team, bounded by the team pool) moves from chunk to chunk, through the
shared folder, never through the driver. Counts and last dates per team are
ordinary distributed aggregates. The same fold also gives each match's
ratings before and after it (the rating history).

The player rating model is a least-squares fit of the site's rating on
per-round kills and deaths, damage per round and KAST (the share of rounds
with a kill, assist, survival or trade), on rounds-normalised map rows. It
is learned with Spark ML on a deterministic train split by match and scored
on the held-out matches against a constant-mean baseline.
"""

from __future__ import annotations

import math
import os

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from statforge.session import new_work_dir, ship_package

# Elo parameters: every team starts at 1500, K-factor 32, logistic scale 400.
START, K, SCALE = 1500.0, 32.0, 400.0

# Matches folded by one task; the chunk count grows with the table, the task size does not.
CHUNK_ROWS = 2_000_000

STATE = StructType([StructField("team", StringType()), StructField("rating", DoubleType())])
_STAGED = StructType([
    StructField("_chunk", LongType()), StructField("_kind", LongType()), StructField("_key", LongType()),
    StructField("match_id", LongType()), StructField("date", StringType()),
    StructField("team1", StringType()), StructField("team2", StringType()),
    StructField("s", DoubleType()), StructField("rating", DoubleType()),
])
# Output of one folded chunk: kind 0 = a team's rating after the chunk, kind 1 = one rated match.
_FOLDED = StructType([
    StructField("kind", LongType()), StructField("team", StringType()), StructField("rating", DoubleType()),
    StructField("match_id", LongType()), StructField("date", StringType()),
    StructField("team1", StringType()), StructField("team2", StringType()),
    StructField("rating1_before", DoubleType()), StructField("rating2_before", DoubleType()),
    StructField("expected1", DoubleType()), StructField("score1", DoubleType()),
    StructField("rating1_after", DoubleType()), StructField("rating2_after", DoubleType()),
])


def order_key() -> F.Column:
    """(date, match_id) as one sortable number: days since 1970 times 10^9 plus the id (ids are under 10^9)."""
    days = F.datediff(F.to_date("date"), F.lit("1970-01-01").cast("date")).cast("long")
    return days * F.lit(1_000_000_000) + F.col("match_id")


def _series_score() -> F.Column:
    return (
        F.when(F.col("score_team1") > F.col("score_team2"), 1.0)
        .when(F.col("score_team1") < F.col("score_team2"), 0.0)
        .otherwise(0.5)
    )


def _fold(pdf: pd.DataFrame) -> pd.DataFrame:
    """Fold one chunk: carried-in ratings (kind 0) then matches (kind 1) in key order.

    Returns the ratings after the chunk and one row per match with the
    ratings before and after it.
    """
    state = pdf[pdf["_kind"] == 0]
    ratings = dict(zip(state["team1"], state["rating"]))
    games = pdf[pdf["_kind"] == 1].sort_values("_key", kind="stable")
    before1, before2, expected, after1, after2 = [], [], [], [], []
    for a, b, s in zip(games["team1"], games["team2"], games["s"]):
        ra, rb = ratings.get(a, START), ratings.get(b, START)
        ea = 1.0 / (1.0 + 10.0 ** ((rb - ra) / SCALE))
        ratings[a] = ratings.get(a, START) + K * (s - ea)
        ratings[b] = ratings.get(b, START) + K * ((1.0 - s) - (1.0 - ea))
        before1.append(ra)
        before2.append(rb)
        expected.append(ea)
        after1.append(ratings[a])
        after2.append(ratings[b])
    teams = pd.DataFrame({"kind": 0, "team": list(ratings), "rating": list(ratings.values())})
    played = pd.DataFrame({
        "kind": 1, "match_id": games["match_id"].to_numpy(), "date": games["date"].to_numpy(),
        "team1": games["team1"].to_numpy(), "team2": games["team2"].to_numpy(),
        "rating1_before": before1, "rating2_before": before2, "expected1": expected,
        "score1": games["s"].to_numpy(), "rating1_after": after1, "rating2_after": after2,
    })
    return pd.concat([teams, played], ignore_index=True).reindex(columns=_FOLDED.names)


def _chunk_bounds(games: DataFrame, total: int, chunk_rows: int) -> list[int]:
    """Upper key bounds splitting the key range into chunks of about ``chunk_rows`` matches."""
    n = max(1, math.ceil(total / chunk_rows))
    if n == 1:
        return []
    probs = [i / n for i in range(1, n)]
    qs = games.approxQuantile("_key", probs, 1.0 / (4 * n))
    return sorted({int(q) for q in qs})


def fold_elo(
    matches: DataFrame, chunk_rows: int = CHUNK_ROWS, folder: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Run the Elo fold over ``matches``: (rated match rows of all chunks, team ratings after the last chunk).

    ``matches`` holds one row per match with non-null teams and scores (the
    loaded warehouse matches).
    """
    spark = matches.sparkSession
    ship_package(spark)
    work = folder or new_work_dir(spark, "elo")
    games = matches.select(
        order_key().alias("_key"), "match_id", "date", "team1", "team2", _series_score().alias("s")
    )
    total = games.count()
    bounds = _chunk_bounds(games, total, chunk_rows)
    chunk = F.lit(0).cast("long")
    if bounds:
        arr = F.array(*[F.lit(b).cast("long") for b in bounds])
        chunk = F.size(F.filter(arr, lambda b: b < F.col("_key"))).cast("long")
    staged_path = os.path.join(work, "matches")
    (
        games.select(
            chunk.alias("_chunk"), F.lit(1).cast("long").alias("_kind"), "_key", "match_id", "date",
            "team1", "team2", "s", F.lit(None).cast("double").alias("rating"),
        )
        .repartition("_chunk")
        .write.mode("overwrite").partitionBy("_chunk").parquet(staged_path)
    )
    staged = spark.read.schema(_STAGED).parquet(staged_path)
    state = spark.createDataFrame([], STATE)
    outputs = []
    for c in range(len(bounds) + 1):
        carried = state.select(
            F.lit(c).cast("long").alias("_chunk"), F.lit(0).cast("long").alias("_kind"),
            F.lit(None).cast("long").alias("_key"), F.lit(None).cast("long").alias("match_id"),
            F.lit(None).cast("string").alias("date"), F.col("team").alias("team1"),
            F.lit(None).cast("string").alias("team2"), F.lit(None).cast("double").alias("s"), "rating",
        )
        part = staged.where(F.col("_chunk") == c).select(*_STAGED.names)
        folded = carried.unionByName(part).groupBy("_chunk").applyInPandas(_fold, _FOLDED)
        path = os.path.join(work, f"folded-{c}")
        folded.write.mode("overwrite").parquet(path)
        outputs.append(path)
        state = spark.read.schema(_FOLDED).parquet(path).where(F.col("kind") == 0).select("team", "rating")
    return spark.read.schema(_FOLDED).parquet(*outputs).where(F.col("kind") == 1), state


def elo(matches: DataFrame, chunk_rows: int = CHUNK_ROWS, folder: str | None = None) -> DataFrame:
    """Per team: Elo rating after its last match, matches played and last match date."""
    _, last = fold_elo(matches, chunk_rows, folder)
    per_team = (
        matches.select("date", F.explode(F.array_distinct(F.array("team1", "team2"))).alias("team"))
        .groupBy("team").agg(F.count(F.lit(1)).alias("matches"), F.max("date").alias("last_date"))
    )
    return last.join(per_team, "team").select("team", "rating", "matches", "last_date")


def elo_history(matches: DataFrame, chunk_rows: int = CHUNK_ROWS, folder: str | None = None) -> DataFrame:
    """Per match, in fold order: both teams' ratings before and after, team 1's expected and actual score,
    and whether the result was an upset (the side rated lower before the match won)."""
    h, _ = fold_elo(matches, chunk_rows, folder)
    upset = (
        ((F.col("rating1_before") < F.col("rating2_before")) & (F.col("score1") == 1.0))
        | ((F.col("rating2_before") < F.col("rating1_before")) & (F.col("score1") == 0.0))
    )
    return h.select(
        "match_id", "date", "team1", "team2", "rating1_before", "rating2_before", "expected1", "score1",
        "rating1_after", "rating2_after", upset.alias("upset"),
    )


# ---- player rating model ------------------------------------------------------------------------

FEATURES = ["kpr", "dpr", "adr", "kast"]


def rating_features(player_lines: DataFrame, maps: DataFrame) -> DataFrame:
    """Rated per-map, both-sides player rows with per-round kills and deaths.

    Rounds of a map are the sum of its two scores; map rows of unplayed maps
    (no rounds) and rows missing a stat are left out.
    """
    rounds = maps.where(F.col("map_order") >= 1).groupBy("match_id", "map_order").agg(
        F.max(F.col("score_team1") + F.col("score_team2")).alias("rounds")
    )
    rows = player_lines.where(
        (F.col("map_order") >= 1) & (F.col("side") == "both") & F.col("rating").isNotNull()
        & F.col("kills").isNotNull() & F.col("deaths").isNotNull() & F.col("adr").isNotNull()
        & F.col("kast").isNotNull()
    )
    j = rows.join(rounds, ["match_id", "map_order"]).where(F.col("rounds") > 0)
    return j.select(
        "match_id", "map_order", "player_name",
        (F.col("kills") / F.col("rounds")).alias("kpr"),
        (F.col("deaths") / F.col("rounds")).alias("dpr"),
        F.col("adr").cast("double").alias("adr"),
        F.col("kast").cast("double").alias("kast"),
        F.col("rating").cast("double").alias("rating"),
    )


def held_out(test_share: float = 0.2) -> F.Column:
    """Deterministic split by match: a match's rows are all train or all test."""
    return (F.abs(F.xxhash64("match_id")) % 1000) < int(test_share * 1000)


def fit_rating_model(features: DataFrame, test_share: float = 0.2) -> DataFrame:
    """Least-squares model of rating on FEATURES: one row per coefficient, then the fit's metrics.

    Rows: ``kind`` = coefficient (``term`` a feature or ``intercept``) or
    metric (``train_rows``, ``test_rows``, ``test_rmse``, ``test_r2``,
    ``baseline_rmse`` = RMSE of predicting the train mean).
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    spark = features.sparkSession
    marked = features.withColumn("_test", held_out(test_share))
    vec = VectorAssembler(inputCols=FEATURES, outputCol="features")
    train = vec.transform(marked.where(~F.col("_test")))
    test = vec.transform(marked.where(F.col("_test")))
    model = LinearRegression(featuresCol="features", labelCol="rating", solver="normal", regParam=0.0).fit(train)
    train_stats = train.agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean")).first()
    scored = model.transform(test).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("prediction") - F.col("rating")) ** 2).alias("mse"),
        F.avg((F.col("rating") - F.lit(train_stats["mean"])) ** 2).alias("base"),
        F.variance("rating").alias("var"),
    ).first()
    rows = [("coefficient", f, float(c)) for f, c in zip(FEATURES, model.coefficients.toArray())]
    rows.append(("coefficient", "intercept", float(model.intercept)))
    mse, base = scored["mse"], scored["base"]
    r2 = None
    if mse is not None and base:
        r2 = 1.0 - mse / base
    rows += [
        ("metric", "train_rows", float(train_stats["n"])),
        ("metric", "test_rows", float(scored["n"])),
        ("metric", "test_rmse", None if mse is None else math.sqrt(mse)),
        ("metric", "test_r2", r2),
        ("metric", "baseline_rmse", None if base is None else math.sqrt(base)),
    ]
    schema = StructType([
        StructField("kind", StringType()), StructField("term", StringType()), StructField("value", DoubleType()),
    ])
    return spark.createDataFrame(rows, schema)
