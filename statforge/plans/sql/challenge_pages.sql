WITH p AS (SELECT DISTINCT ON (page_id) * FROM raw_pages WHERE html IS NOT NULL)
SELECT page_id, kind, url, fetched_at, marker
FROM (SELECT *, CASE WHEN contains(lower(substr(html, 1, 3000)), 'just a moment') THEN 'just a moment'
            WHEN contains(lower(substr(html, 1, 3000)), 'cf-challenge') THEN 'cf-challenge'
            WHEN contains(lower(substr(html, 1, 3000)), 'challenge-running') THEN 'challenge-running'
            WHEN contains(lower(substr(html, 1, 3000)), 'verify you are human') THEN 'verify you are human'
            WHEN contains(lower(substr(html, 1, 3000)), 'ddos protection by cloudflare') THEN 'ddos protection by cloudflare' END AS marker FROM p) WHERE marker IS NOT NULL
