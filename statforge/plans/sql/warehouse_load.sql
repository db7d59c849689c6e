WITH src AS (SELECT *, row_number() OVER () AS rn FROM match_results)
SELECT match_id, date, year, month, match_time, team1, team2, score_team1, score_team2, event, stage, format, match_url
FROM src
WHERE match_id IS NOT NULL AND date IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL
  AND team1 IS NOT NULL AND team2 IS NOT NULL AND score_team1 IS NOT NULL AND score_team2 IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY year, rn) = 1
