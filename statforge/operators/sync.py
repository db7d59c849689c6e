"""Bring a loaded warehouse up to date with its stored tables, and list what changed.

An insert-or-ignore load never alters a row that is there. A sync does: after
it, the warehouse is what a load of the stored tables into an empty one gives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statforge.operators import warehouse as W
from statforge.plans.staging import stage

#: Key columns of the change list, with what stands there for tables that lack them.
KEYS = {"match_id": None, "map_order": 0, "team": 0, "side": "", "player_name": ""}


def compare(t: W.Target, old: DataFrame, new: DataFrame) -> DataFrame:
    """Each key of either table with the rest of its new row (``after``) and its change, null if there is none; null equals null."""
    rest = [c for c in t.schema.names if c not in t.keys]
    before, after = (rows.select(*t.keys, F.struct(*rest).alias(name)) for rows, name in ((old, "before"), (new, "after")))
    change = F.when(F.col("before").isNull(), "insert").when(F.col("after").isNull(), "delete").when(~F.col("before").eqNullSafe(F.col("after")), "update")
    return before.join(after, t.keys, "full_outer").select(*t.keys, "after", change.alias("change"))


def changes(t: W.Target, compared: DataFrame) -> DataFrame:
    """(table_name, all of ``KEYS``, change) for each key whose row differs."""
    return compared.where("change IS NOT NULL").select(
        F.lit(t.name).alias("table_name"), *[F.col(k) if k in t.keys else F.lit(other).alias(k) for k, other in KEYS.items()], "change"
    )


def sync(sources: dict[str, DataFrame], folder: str) -> DataFrame:
    """Make the three tables in ``folder`` equal to a load of ``sources`` into an empty warehouse; returns the changes.

    All new rows and the list of changes are written elsewhere first. Tables
    without a change are left alone, so a second sync writes nothing. After a
    sync that was stopped, the next one sets right what is left to do.
    """
    spark = next(iter(sources.values())).sparkSession
    compared, found = {}, None
    for t in W.TARGETS:
        old = W.read_target(spark, folder, t)
        old = spark.createDataFrame([], t.schema) if old is None else old
        # Compared before they are staged, as the new rows are already dealt by key then.
        compared[t.name] = stage(compare(t, old, W.first_rows(t, sources[t.source])), "sync-" + t.name)
        part = changes(t, compared[t.name])
        found = part if found is None else found.unionByName(part)
    found = stage(found, "sync-changes")
    changed = {r["table_name"] for r in found.select("table_name").distinct().collect()}
    for t in W.TARGETS:
        if t.name in changed or W.read_target(spark, folder, t) is None:
            wanted = compared[t.name].where("change IS NULL OR change <> 'delete'").select(*t.keys, "after.*").select(*t.schema.names)
            W.write_rows(wanted, t, folder, "overwrite")
    if changed:
        W.write_orphans(folder, spark)
    return found
