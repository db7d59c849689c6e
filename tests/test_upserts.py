"""Keyed upserts equal a direct pandas merge: the last stored row per key, replaced by any new row of that key."""

import pytest

from oracle_compare import duck, rows
from statforge.plans import queries as q

CASES = [
    ("match_results", q.match_header_rows, q.upsert_match_results, ["year", "match_id"]),
    ("map_results", q.match_map_rows, q.upsert_map_results, ["year", "match_id", "map_order"]),
    ("player_lines", q.match_player_rows, q.upsert_player_lines,
     ["year", "match_id", "map_order", "team", "side", "player_name"]),
]


@pytest.mark.parametrize("table,new_job,upsert_job,keys", CASES, ids=[c[0] for c in CASES])
def test_upsert_equals_direct_merge(spark, sf0001, table, new_job, upsert_job, keys):
    old = duck(sf0001, f"SELECT *, row_number() OVER () AS _pos FROM {table}")
    last_old = old.sort_values("_pos").drop_duplicates(keys, keep="last").drop(columns="_pos")
    new = new_job(spark, sf0001).toPandas()
    assert not new.duplicated(keys).any()
    new_keys = set(map(tuple, new[keys].itertuples(index=False, name=None)))
    kept = last_old[[k not in new_keys for k in last_old[keys].itertuples(index=False, name=None)]]
    got = upsert_job(spark, sf0001).toPandas()
    cols = list(got.columns)
    want = rows(kept, cols) + rows(new, cols)
    assert rows(got, cols) == sorted(want, key=lambda r: tuple("" if x is None else str(x) for x in r))
