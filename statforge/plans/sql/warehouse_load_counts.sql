WITH m AS (
  SELECT count(*) AS read,
         count(*) FILTER (WHERE match_id IS NULL OR date IS NULL OR year IS NULL OR month IS NULL OR team1 IS NULL
                          OR team2 IS NULL OR score_team1 IS NULL OR score_team2 IS NULL) AS rejected_null,
         (SELECT count(DISTINCT match_id) FROM match_results
          WHERE match_id IS NOT NULL AND date IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL AND team1 IS NOT NULL
            AND team2 IS NOT NULL AND score_team1 IS NOT NULL AND score_team2 IS NOT NULL) AS inserted
  FROM match_results),
p AS (
  SELECT count(*) AS read,
         count(*) FILTER (WHERE match_id IS NULL OR map_order IS NULL OR map_name IS NULL OR score_team1 IS NULL
                          OR score_team2 IS NULL) AS rejected_null,
         (SELECT count(*) FROM (SELECT DISTINCT match_id, map_order FROM map_results
          WHERE match_id IS NOT NULL AND map_order IS NOT NULL AND map_name IS NOT NULL AND score_team1 IS NOT NULL
            AND score_team2 IS NOT NULL)) AS inserted
  FROM map_results),
s AS (
  SELECT count(*) AS read,
         count(*) FILTER (WHERE match_id IS NULL OR map_order IS NULL OR team IS NULL OR side IS NULL
                          OR player_name IS NULL) AS rejected_null,
         (SELECT count(*) FROM (SELECT DISTINCT match_id, map_order, team, side, player_name FROM player_lines
          WHERE match_id IS NOT NULL AND map_order IS NOT NULL AND team IS NOT NULL AND side IS NOT NULL
            AND player_name IS NOT NULL)) AS inserted
  FROM player_lines)
SELECT 'matches' AS table_name, read, rejected_null, read - rejected_null - inserted AS ignored, inserted FROM m
UNION ALL SELECT 'maps', read, rejected_null, read - rejected_null - inserted, inserted FROM p
UNION ALL SELECT 'player_stats', read, rejected_null, read - rejected_null - inserted, inserted FROM s
