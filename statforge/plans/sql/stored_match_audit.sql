WITH mr AS (
  SELECT * FROM (SELECT *, row_number() OVER () AS rn FROM match_results)
  QUALIFY row_number() OVER (PARTITION BY year, match_id ORDER BY rn DESC) = 1),
mp AS (
  SELECT * FROM (SELECT *, row_number() OVER () AS rn FROM map_results)
  QUALIFY row_number() OVER (PARTITION BY year, match_id, map_order ORDER BY rn DESC) = 1),
pl AS (
  SELECT * FROM (SELECT *, row_number() OVER () AS rn FROM player_lines)
  QUALIFY row_number() OVER (PARTITION BY year, match_id, map_order, team, side, player_name ORDER BY rn DESC) = 1),
scores AS (
  SELECT year, match_id, 1 AS team, score_team1 AS score FROM mr UNION ALL SELECT year, match_id, 2, score_team2 FROM mr),
map_scores AS (
  SELECT year, match_id, map_order, 1 AS team, score_team1 AS own, score_team2 AS other FROM mp
  UNION ALL SELECT year, match_id, map_order, 2, score_team2, score_team1 FROM mp),
played AS (
  SELECT year, match_id, team, CASE WHEN count(*) = 1 THEN max(own) ELSE count(*) FILTER (own > other) END AS derived
  FROM map_scores WHERE map_order >= 1 AND NOT (own = 0 AND other = 0) GROUP BY ALL),
totals AS (
  SELECT year, match_id, team, side, player_name, sum(kills) AS kills, sum(deaths) AS deaths,
         count(*) - count(kills) AS no_kills, count(*) - count(deaths) AS no_deaths
  FROM pl WHERE map_order >= 1 GROUP BY ALL),
found AS (
  SELECT s.year, s.match_id, 'series_row' AS rule, 0 AS map_order, s.team, 'both' AS side, '' AS player_name,
         s.score AS stored, m.own AS derived
  FROM scores s JOIN map_scores m USING (year, match_id, team) WHERE m.map_order = 0
  UNION ALL
  SELECT s.year, s.match_id, 'series_score', 0, s.team, 'both', '', s.score, p.derived
  FROM scores s JOIN played p USING (year, match_id, team)
  UNION ALL
  SELECT b.year, b.match_id, r.rule, b.map_order, b.team, 'both', b.player_name,
         CASE r.rule WHEN 'side_kills' THEN b.kills ELSE b.deaths END,
         CASE r.rule WHEN 'side_kills' THEN c.kills + t.kills ELSE c.deaths + t.deaths END
  FROM pl b JOIN pl c USING (year, match_id, map_order, team, player_name)
  JOIN pl t USING (year, match_id, map_order, team, player_name)
  CROSS JOIN (VALUES ('side_kills'), ('side_deaths')) r(rule)
  WHERE b.side = 'both' AND c.side = 'ct' AND t.side = 't'
  UNION ALL
  SELECT z.year, z.match_id, r.rule, 0, z.team, z.side, z.player_name,
         CASE r.rule WHEN 'map_kills' THEN z.kills ELSE z.deaths END,
         CASE r.rule WHEN 'map_kills' THEN CASE WHEN no_kills = 0 THEN t.kills END ELSE CASE WHEN no_deaths = 0 THEN t.deaths END END
  FROM pl z JOIN totals t USING (year, match_id, team, side, player_name)
  CROSS JOIN (VALUES ('map_kills'), ('map_deaths')) r(rule)
  WHERE z.map_order = 0)
SELECT year, match_id, rule, map_order, team, side, player_name, CAST(stored AS BIGINT) AS stored, CAST(derived AS BIGINT) AS derived
FROM found WHERE stored <> derived
