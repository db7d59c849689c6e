WITH
mr AS (SELECT *, row_number() OVER () AS rn FROM match_results),
lm AS (SELECT * FROM mr WHERE match_id IS NOT NULL AND date IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL
         AND team1 IS NOT NULL AND team2 IS NOT NULL AND score_team1 IS NOT NULL AND score_team2 IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY year, rn) = 1),
mp AS (SELECT *, row_number() OVER () AS rn FROM map_results),
lp AS (SELECT * FROM mp WHERE match_id IS NOT NULL AND map_order IS NOT NULL AND map_name IS NOT NULL
         AND score_team1 IS NOT NULL AND score_team2 IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY match_id, map_order ORDER BY year, rn) = 1),
pl AS (SELECT *, row_number() OVER () AS rn FROM player_lines),
ls AS (SELECT * FROM pl WHERE match_id IS NOT NULL AND map_order IS NOT NULL AND team IS NOT NULL AND side IS NOT NULL
         AND player_name IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY match_id, map_order, team, side, player_name ORDER BY year, rn) = 1),
facts AS (
  SELECT m.match_id, m.date, m.year, m.team1, m.team2, m.event, p.map_order, p.map_name,
         p.score_team1 AS map_score_team1, p.score_team2 AS map_score_team2, s.team, s.side, s.player_name,
         s.kills, s.deaths, s.adr, s.kast, s.rating
  FROM ls s JOIN lm m ON s.match_id = m.match_id JOIN lp p ON s.match_id = p.match_id AND s.map_order = p.map_order)
, t AS (SELECT year, event, team1 AS t FROM lm UNION ALL SELECT year, event, team2 FROM lm)
SELECT g.year, g.event, g.matches, coalesce(d.teams, 0) AS teams, g.first_date, g.last_date
FROM (SELECT year, event, count(*) AS matches, min(date) AS first_date, max(date) AS last_date FROM lm GROUP BY year, event) g
LEFT JOIN (SELECT year, event, count(DISTINCT t) AS teams FROM t GROUP BY year, event) d
  ON g.year = d.year AND g.event IS NOT DISTINCT FROM d.event
