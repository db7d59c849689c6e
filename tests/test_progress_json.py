"""Progress resume files: export then import gives back each board's distinct keys, sorted by code point."""

import datetime as dt
import json

from statforge.operators.progress import export_json, import_json, write_json_files
from statforge.session import new_work_dir

T = dt.datetime(2026, 12, 1)


def test_export_import_round_trip(spark):
    # Made-up progress marks: a repeat, a null key, keys differing only in case or a trailing space.
    rows = [
        ("2020|all|all|both", "team", "ok", T), ("2020|all|all|both", "team", "ok", T),
        ("all|Majors|de_nuke|CS2", "team", "empty", T), ("all|majors|de_nuke|CS2 ", "team", None, T),
        (None, "team", "ok", T), ("2021|all|all|both|All", "player", "failed", T),
    ]
    progress = spark.createDataFrame(rows, "combo_key string, board string, status string, marked_at timestamp")
    exported = {r.board: r for r in export_json(progress).collect()}
    team = json.loads(exported["team"].keys_json)
    assert team == sorted({"2020|all|all|both", "all|Majors|de_nuke|CS2", "all|majors|de_nuke|CS2 "})
    assert exported["team"].n_keys == 3 and json.loads(exported["player"].keys_json) == ["2021|all|all|both|All"]
    folder = new_work_dir(spark, "t-progress")
    write_json_files(export_json(progress), folder)
    back = sorted((r.board, r.combo_key) for r in import_json(spark, folder, ["team", "player", "absent"]).collect())
    assert back == sorted([("team", k) for k in team] + [("player", "2021|all|all|both|All")])


def test_write_json_files_one_document_per_board(spark):
    progress = spark.createDataFrame([("b", "team", "ok", T), ("a", "team", "ok", T)],
                                     "combo_key string, board string, status string, marked_at timestamp")
    folder = new_work_dir(spark, "t-progress-files")
    write_json_files(export_json(progress), folder)
    with open(f"{folder}/team.json", encoding="utf-8") as fh:
        assert json.load(fh) == ["a", "b"]
