WITH m AS (
  SELECT * FROM (SELECT *, row_number() OVER () AS rn FROM match_results)
  WHERE match_id IS NOT NULL AND date IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL
    AND team1 IS NOT NULL AND team2 IS NOT NULL AND score_team1 IS NOT NULL AND score_team2 IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY year, rn) = 1),
b AS (SELECT *, CASE WHEN score_team1 > score_team2 THEN 1.0 WHEN score_team1 < score_team2 THEN 0.0 ELSE 0.5 END AS result FROM m WHERE team1 <> team2),
s AS (
  SELECT match_id, date, team1 AS team, team2 AS other, result::DOUBLE AS result FROM b
  UNION ALL SELECT match_id, date, team2, team1, 1 - result FROM b),
p AS (
  SELECT match_id, player_name, rating FROM (SELECT *, row_number() OVER () AS rn FROM player_lines)
  WHERE match_id IS NOT NULL AND map_order IS NOT NULL AND team IS NOT NULL AND side IS NOT NULL AND player_name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY match_id, map_order, team, side, player_name ORDER BY year, rn) = 1 AND map_order = 0 AND side = 'both'),
r AS (SELECT p.player_name, p.rating, b.date FROM p JOIN b USING (match_id) WHERE rating IS NOT NULL),
lineup AS (
  SELECT DISTINCT match_id, date, 1 AS side, unnest(string_split(team1_lineup, '|')) AS player_name FROM b
  UNION ALL SELECT DISTINCT match_id, date, 2, unnest(string_split(team2_lineup, '|')) FROM b),
rated AS (
  SELECT l.match_id, l.side, avg(r.rating) AS rating FROM lineup l JOIN r ON r.player_name = l.player_name AND r.date < l.date GROUP BY ALL),
team AS (
  SELECT a.match_id, a.team, count(e.match_id) AS n, avg(e.result) AS points, date_diff('day', max(e.date)::DATE, any_value(a.date)::DATE)::INT AS rest
  FROM s a LEFT JOIN s e ON e.team = a.team AND e.date < a.date GROUP BY ALL),
pair AS (
  SELECT a.match_id, a.team, count(e.match_id) AS n, avg(e.result) AS points
  FROM s a LEFT JOIN s e ON e.team = a.team AND e.other = a.other AND e.date < a.date GROUP BY ALL)
SELECT b.match_id, b.date, b.team1, b.team2, b.result::DOUBLE AS result, t1.n AS matches1, t2.n AS matches2, t1.points AS points1, t2.points AS points2,
       t1.rest AS rest1, t2.rest AS rest2, q.n AS met, q.points AS met_points, r1.rating AS rating1, r2.rating AS rating2
FROM b JOIN team t1 ON t1.match_id = b.match_id AND t1.team = b.team1 JOIN team t2 ON t2.match_id = b.match_id AND t2.team = b.team2
JOIN pair q ON q.match_id = b.match_id AND q.team = b.team1
LEFT JOIN rated r1 ON r1.match_id = b.match_id AND r1.side = 1 LEFT JOIN rated r2 ON r2.match_id = b.match_id AND r2.side = 2
