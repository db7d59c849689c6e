"""Batch counts, new ids and the counted page prefix agree with each other and with a direct count."""

from oracle_compare import duck
from statforge.plans import queries as q


def test_batch_counts_equal_direct_counts(spark, sf001):
    prefix = q.listing_prefix(spark, sf001).toPandas()
    rows = q.listing_rows(spark, sf001).toPandas()
    stored = duck(sf001, "SELECT DISTINCT year, match_id FROM match_results WHERE match_id IS NOT NULL")
    stored_keys = set(zip(stored.year.astype(int), stored.match_id.astype(int)))
    pages = set(zip(prefix.crawl_run, prefix.year, prefix.page_offset))
    counted = rows[[k in pages for k in zip(rows.crawl_run, rows.year, rows.page_offset)]]

    def is_new(r):
        return (int(r.year), int(r.match_id)) not in stored_keys

    counts = q.results_batch_counts(spark, sf001).toPandas()
    assert set(zip(counts.crawl_run, counts.year, counts.page_offset)) <= pages
    for c in counts.itertuples():
        on_page = counted[(counted.crawl_run == c.crawl_run) & (counted.year == c.year)
                          & (counted.page_offset == c.page_offset)]
        new = sum(is_new(r) for r in on_page.itertuples())
        assert (c.listed, c.new, c.skipped) == (len(on_page), new, len(on_page) - new)

    ids = q.new_match_ids(spark, sf001).toPandas()
    want = {(r.year, int(r.match_id)) for r in counted.itertuples() if is_new(r)}
    assert set(zip(ids.year, ids.match_id.astype(int))) == want
    assert not ids.duplicated(["year", "match_id"]).any()
