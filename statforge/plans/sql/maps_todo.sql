WITH mr AS (SELECT *, row_number() OVER () AS rn FROM match_results)
SELECT year, match_id, arg_max(match_url, rn) AS match_url
FROM mr
WHERE match_url IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM map_results m WHERE m.match_id = mr.match_id AND m.year = mr.year)
GROUP BY year, match_id
