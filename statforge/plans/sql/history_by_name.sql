WITH m AS (
  SELECT * FROM (SELECT *, row_number() OVER () AS rn FROM match_results)
  WHERE match_id IS NOT NULL AND date IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL
    AND team1 IS NOT NULL AND team2 IS NOT NULL AND score_team1 IS NOT NULL AND score_team2 IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY year, rn) = 1),
sides AS (
  SELECT match_id, 1 AS team, date, team1 AS own_team, team2 AS opponent, score_team1 AS own_score, score_team2 AS opponent_score FROM m
  UNION ALL SELECT match_id, 2, date, team2, team1, score_team2, score_team1 FROM m),
players AS (SELECT DISTINCT player_name AS name FROM player_board WHERE rank = 1 AND player_name <> ''),
teams AS (SELECT DISTINCT team_name AS name FROM team_board WHERE rank = 1 AND team_name <> ''),
played AS (SELECT DISTINCT match_id, team, player_name AS name FROM player_lines WHERE match_id IS NOT NULL AND map_order IS NOT NULL AND side IS NOT NULL)
SELECT 'player' AS kind, name, s.* FROM sides s JOIN played USING (match_id, team) WHERE name IN (SELECT name FROM players)
UNION ALL
SELECT 'team', own_team, * FROM sides WHERE own_team IN (SELECT name FROM teams)
