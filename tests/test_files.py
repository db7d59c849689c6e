"""Saved page files and match references."""

import os

from statforge.session import new_work_dir
from statforge.sources.files import read_saved_pages, resolve_refs

SITE = "https://www.arena-stats.test"


def test_resolve_refs(spark):
    # Made-up references: good URLs and ids, and bad ones that go to quarantine.
    refs = [f"{SITE}/matches/2300010/a-vs-b", " 2300011 ", "2300012", "abc", "", f"{SITE}/results", "-5", None]
    got = {r.ref: (r.url, r.match_id, r.ok) for r in resolve_refs(spark.createDataFrame([(x,) for x in refs], "ref string")).collect()}
    assert got[f"{SITE}/matches/2300010/a-vs-b"] == (f"{SITE}/matches/2300010/a-vs-b", 2300010, True)
    assert got["2300012"] == (f"{SITE}/matches/2300012", 2300012, True)
    assert got[" 2300011 "][1:] == (2300011, True)
    for bad in ("abc", "", f"{SITE}/results", "-5", None):
        assert got[bad] == (None, None, False)


def test_read_saved_pages(spark):
    folder = new_work_dir(spark, "t-saved")
    pages = {"2300010.html": "<html>a\n</html>", "2300011.html": "<p>\r\nx</p>\n\n", "notes.html": "x", "12.htm": "y"}
    for name, body in pages.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write(body)
    got = sorted((r.match_id, r.html) for r in read_saved_pages(spark, folder).collect())
    assert got == [(2300010, "<html>a\n</html>"), (2300011, "<p>\r\nx</p>\n\n")]
