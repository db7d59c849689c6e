WITH p AS (SELECT DISTINCT ON (page_id) * FROM raw_pages)
SELECT page_id, crawl_run, kind, url, year, page_offset, match_id, fetched_at, landed_at, CASE WHEN html IS NULL THEN 'failed'
            WHEN (CASE WHEN contains(lower(substr(html, 1, 3000)), 'just a moment') THEN 'just a moment'
            WHEN contains(lower(substr(html, 1, 3000)), 'cf-challenge') THEN 'cf-challenge'
            WHEN contains(lower(substr(html, 1, 3000)), 'challenge-running') THEN 'challenge-running'
            WHEN contains(lower(substr(html, 1, 3000)), 'verify you are human') THEN 'verify you are human'
            WHEN contains(lower(substr(html, 1, 3000)), 'ddos protection by cloudflare') THEN 'ddos protection by cloudflare' END) IS NOT NULL THEN 'challenge'
            WHEN kind = 'results' AND NOT (contains(html, 'result-con') OR contains(html, 'results-sublist')
                                            OR contains(html, 'results-holder')) THEN 'empty_results'
            ELSE 'ok' END AS status FROM p
