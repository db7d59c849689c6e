"""The completeness JSON documents parse to the same values as the totals and per-year tables."""

import json

from statforge.plans import queries as q


def test_json_docs_equal_tables(spark, sf001):
    docs = {r.board: json.loads(r.doc) for r in q.completeness_json(spark, sf001).collect()}
    totals = {r.board: r for r in q.completeness_totals(spark, sf001).collect()}
    years = {(r.board, r.year): r for r in q.completeness_by_year(spark, sf001).collect()}
    assert set(docs) == set(totals) == {"team", "player"}
    for board, doc in docs.items():
        t = totals[board]
        assert list(doc) == ["expected", "done", "gap", "rows", "complete", "years"]
        assert (doc["expected"], doc["done"], doc["gap"], doc["rows"], doc["complete"]) == (
            t.expected, t.done, t.missing, t.rows, t.complete)
        order = [y["year"] for y in doc["years"]]
        assert order[0] == "all" and order[1:] == sorted(order[1:])
        assert {(board, y) for y in order} == {k for k in years if k[0] == board}
        for y in doc["years"]:
            r = years[(board, y["year"])]
            assert (y["expected"], y["done"], y["gap"], y["rows"], y["complete"]) == (
                r.expected, r.done, r.missing, r.rows, r.complete)
            assert len(y["missing"]) == y["gap"] == len(set(y["missing"]))
        assert sum(len(y["missing"]) for y in doc["years"]) == doc["gap"]
    remaining = {r.combo_key for r in q.remaining_team_combos(spark, sf001).collect()}
    assert {k for y in docs["team"]["years"] for k in y["missing"]} == remaining
