"""Team strength from all series results at once.

Ratings are chosen so that every team's total score equals the total it was
expected to get. This has one solution, whatever the order of the matches. It
is found by Newton's method; each of its linear systems is solved by conjugate
gradients, where a round is a join of the pairings with one value per team and
one grouped sum. The driver only sees sums over all teams.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from statforge.plans.staging import stage

ANCHOR = 1500.0
SLOPE = math.log(10) / 400
#: Newton steps end below this many rating points, far less than the next step's error; none is longer than ``LONGEST``.
PRECISE, LONGEST = 0.01, 400.0


def expected(difference: Column) -> Column:
    """Expected score against a team rated lower by ``difference``."""
    return 1 / (1 + F.exp(-SLOPE * difference))


def pairings(matches: DataFrame) -> DataFrame:
    """(team, other, n, points) for each team and each of its opponents; matches of a team with itself don't count."""
    points = F.when(F.col("score_team1") > F.col("score_team2"), 1.0).when(F.col("score_team1") < F.col("score_team2"), 0.0).otherwise(0.5)
    both = F.array(
        F.struct(F.col("team1").alias("team"), F.col("team2").alias("other"), points.alias("points")),
        F.struct(F.col("team2").alias("team"), F.col("team1").alias("other"), (1 - points).alias("points")),
    )
    rows = matches.where("team1 <> team2").select(F.inline(both))
    return rows.groupBy("team", "other").agg(F.count("*").alias("n"), F.sum("points").alias("points"))


def measured(df: DataFrame, name: str, **sums: Column) -> tuple[DataFrame, dict[str, float]]:
    """Stage a table, and get aggregates over it from the same pass."""
    seen = Observation()
    staged = stage(df.observe(seen, *[c.alias(k) for k, c in sums.items()]), name)
    return staged, {k: v or 0.0 for k, v in seen.get.items()}


def newton_step(pairs: DataFrame, teams: DataFrame) -> tuple[DataFrame, float]:
    """(team, step) towards the solution from ``teams`` (team, rating, matches, points), and the longest step."""
    other = teams.select(F.col("team").alias("other"), F.col("rating").alias("other_rating"))
    chance = expected(F.col("rating") - F.col("other_rating"))
    games = stage(pairs.join(teams.select("team", "rating"), "team").join(other, "other").select(
        "team", "other", (F.col("n") * chance).alias("due"), (SLOPE * F.col("n") * chance * (1 - chance)).alias("weight")
    ), "pairing-weights")
    own = expected(F.col("rating") - ANCHOR)
    sums = games.groupBy("team").agg(F.sum("due").alias("due"), F.sum("weight").alias("weight"))
    start = teams.join(sums, "team").select(
        "team", (F.col("weight") + SLOPE * own * (1 - own)).alias("scale"), F.lit(0.0).alias("step"),
        (F.col("points") + 0.5 - F.col("due") - own).alias("left"),
    )
    start = start.withColumn("way", F.col("left") / F.col("scale"))
    state, seen = measured(start, "strength-state", size=F.sum(F.col("left") * F.col("way")))
    size = first = seen["size"]
    while size > 1e-5 * first:
        pull = games.join(state.select(F.col("team").alias("other"), "way"), "other").groupBy("team").agg(F.sum(F.col("weight") * F.col("way")).alias("pull"))
        state, seen = measured(
            state.join(pull, "team").withColumn("bend", F.col("scale") * F.col("way") - F.col("pull")).drop("pull"), "strength-state",
            along=F.sum(F.col("way") * F.col("bend")), cross=F.sum(F.col("left") * F.col("bend") / F.col("scale")),
            square=F.sum(F.col("bend") * F.col("bend") / F.col("scale")),
        )
        if seen["along"] <= 0:
            break
        far = size / seen["along"]
        after = max(size - 2 * far * seen["cross"] + far * far * seen["square"], 0.0)
        left = F.col("left") - far * F.col("bend")
        state = state.select(
            "team", "scale", (F.col("step") + far * F.col("way")).alias("step"), left.alias("left"),
            (left / F.col("scale") + after / size * F.col("way")).alias("way"),
        )
        size = after
    steps, seen = measured(state.select("team", "step"), "strength-steps", longest=F.max(F.abs("step")))
    return steps, seen["longest"]


def team_strength(matches: DataFrame) -> DataFrame:
    """Per team: rating, matches and points (1 for a series won, 0.5 for a draw).

    A team rated 400 above another is expected to score ten times as much. Each
    team gets one more match in the sums, a draw against a fixed opponent rated
    1500, so that ratings of unbeaten and winless teams are finite.
    """
    pairs = stage(pairings(matches), "pairings")
    teams = stage(pairs.groupBy("team").agg(
        F.sum("n").alias("matches"), F.sum("points").alias("points"), F.lit(ANCHOR).alias("rating")
    ), "strength")
    longest = math.inf
    while longest > PRECISE:
        steps, longest = newton_step(pairs, teams)
        part = min(1.0, LONGEST / longest) if longest else 1.0
        teams = stage(teams.join(steps, "team").select(
            "team", "matches", "points", (F.col("rating") + part * F.col("step")).alias("rating")
        ), "strength")
    return teams.select("team", "rating", "matches", "points")
