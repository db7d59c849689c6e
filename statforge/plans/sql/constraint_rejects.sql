WITH mr AS (SELECT *, row_number() OVER () AS rn FROM match_results),
mp AS (SELECT *, row_number() OVER () AS rn FROM map_results),
pl AS (SELECT *, row_number() OVER () AS rn FROM player_lines),
m AS (
  SELECT 'matches' AS table_name, coalesce(CAST(match_id AS VARCHAR), '') AS row_key, year,
         CASE WHEN match_id IS NULL THEN 'null:match_id' WHEN date IS NULL THEN 'null:date'
              WHEN year IS NULL THEN 'null:year' WHEN month IS NULL THEN 'null:month'
              WHEN team1 IS NULL THEN 'null:team1' WHEN team2 IS NULL THEN 'null:team2'
              WHEN score_team1 IS NULL THEN 'null:score_team1' WHEN score_team2 IS NULL THEN 'null:score_team2'
              WHEN row_number() OVER (PARTITION BY match_id, (date IS NULL OR year IS NULL OR month IS NULL OR team1 IS NULL
                     OR team2 IS NULL OR score_team1 IS NULL OR score_team2 IS NULL) ORDER BY year, rn) > 1 THEN 'duplicate_key'
         END AS reason
  FROM mr),
p AS (
  SELECT 'maps' AS table_name, coalesce(CAST(match_id AS VARCHAR), '') || '|' || coalesce(CAST(map_order AS VARCHAR), '') AS row_key, year,
         CASE WHEN match_id IS NULL THEN 'null:match_id' WHEN map_order IS NULL THEN 'null:map_order'
              WHEN map_name IS NULL THEN 'null:map_name' WHEN score_team1 IS NULL THEN 'null:score_team1'
              WHEN score_team2 IS NULL THEN 'null:score_team2'
              WHEN row_number() OVER (PARTITION BY match_id, map_order, (map_name IS NULL OR score_team1 IS NULL
                     OR score_team2 IS NULL) ORDER BY year, rn) > 1 THEN 'duplicate_key'
         END AS reason
  FROM mp),
s AS (
  SELECT 'player_stats' AS table_name, coalesce(CAST(match_id AS VARCHAR), '') || '|' || coalesce(CAST(map_order AS VARCHAR), '')
           || '|' || coalesce(CAST(team AS VARCHAR), '') || '|' || coalesce(side, '') || '|' || coalesce(player_name, '') AS row_key,
         year,
         CASE WHEN match_id IS NULL THEN 'null:match_id' WHEN map_order IS NULL THEN 'null:map_order'
              WHEN team IS NULL THEN 'null:team' WHEN side IS NULL THEN 'null:side'
              WHEN player_name IS NULL THEN 'null:player_name'
              WHEN row_number() OVER (PARTITION BY match_id, map_order, team, side, player_name ORDER BY year, rn) > 1
                THEN 'duplicate_key'
         END AS reason
  FROM pl)
SELECT * FROM m WHERE reason IS NOT NULL
UNION ALL SELECT * FROM p WHERE reason IS NOT NULL
UNION ALL SELECT * FROM s WHERE reason IS NOT NULL
