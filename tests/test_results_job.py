"""The whole results job keeps stored rows and adds each new match exactly as its header row reads."""

from oracle_compare import rows
from statforge.plans import queries as q
from statforge.sources.stored import read_stored


def test_full_run_adds_new_matches_whole(spark, sf0001):
    after = q.results_full_run(spark, sf0001).toPandas()
    stored = read_stored(spark, sf0001, "match_results").toPandas()
    headers = q.match_header_rows(spark, sf0001).toPandas()
    assert after["date"].notna().all() and after["month"].notna().all()
    stored_keys = set(zip(stored.year, stored.match_id))
    new = headers[[(y, m) not in stored_keys for y, m in zip(headers.year, headers.match_id)]]
    assert len(new) > 0
    got_keys = set(zip(after.year, after.match_id))
    assert got_keys == stored_keys | set(zip(new.year, new.match_id))
    added = after[[(y, m) not in stored_keys for y, m in zip(after.year, after.match_id)]]
    cols = list(headers.columns)
    assert rows(added, cols) == rows(new, cols)


def test_part_runs_fill_the_gaps(spark, sf0001):
    for job, todo in ((q.maps_part_run, q.maps_todo), (q.stats_part_run, q.stats_todo)):
        got = job(spark, sf0001).toPandas()
        need = set(todo(spark, sf0001).toPandas().match_id)
        assert got.notna()[["match_id", "map_order", "year"]].all().all()
        assert set(got.match_id) <= need


def test_full_run_in_place_twice_equals_once(spark, sf0001):
    from statforge.plans import results as R
    from statforge.session import new_work_dir
    from statforge.sources.stored import table_path

    paths = R.import_stored(spark, sf0001, new_work_dir(spark, "t-run"))
    raw = table_path(sf0001, "raw_pages")
    once = {p: df.toPandas() for p, df in R.full_run_into(spark, raw, paths).items()}
    twice = {p: df.toPandas() for p, df in R.full_run_into(spark, raw, paths).items()}
    for part in R.PARTS:
        cols = list(once[part].columns)
        assert rows(once[part], cols) == rows(twice[part], cols)
    fresh = q.results_full_run(spark, sf0001).toPandas()
    cols = list(fresh.columns)
    assert rows(once["matches"], cols) == rows(fresh, cols)
