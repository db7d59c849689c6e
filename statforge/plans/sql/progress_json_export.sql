SELECT board, count(DISTINCT combo_key) AS n_keys,
       to_json(list_sort(list(DISTINCT combo_key) FILTER (WHERE combo_key IS NOT NULL)))::VARCHAR AS keys_json
FROM crawl_progress WHERE combo_key IS NOT NULL GROUP BY board
