WITH src AS (SELECT *, row_number() OVER () AS rn FROM player_lines)
SELECT match_id, map_order, team, side, player_name, kills, deaths, adr, kast, rating
FROM src
WHERE match_id IS NOT NULL AND map_order IS NOT NULL AND team IS NOT NULL AND side IS NOT NULL
  AND player_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY match_id, map_order, team, side, player_name ORDER BY year, rn) = 1
