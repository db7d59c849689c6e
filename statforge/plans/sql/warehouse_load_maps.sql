WITH src AS (SELECT *, row_number() OVER () AS rn FROM map_results)
SELECT match_id, map_order, map_name, score_team1, score_team2
FROM src
WHERE match_id IS NOT NULL AND map_order IS NOT NULL AND map_name IS NOT NULL
  AND score_team1 IS NOT NULL AND score_team2 IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY match_id, map_order ORDER BY year, rn) = 1
