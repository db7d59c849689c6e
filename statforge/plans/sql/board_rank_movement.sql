WITH b AS (SELECT * FROM team_board WHERE team_id IS NOT NULL),
r AS (SELECT year, match_type, map_name, cs_version, scraped_at, team_id, min(rank) AS rank
      FROM b GROUP BY ALL),
s AS (SELECT DISTINCT year, match_type, map_name, cs_version, scraped_at, scraped_at::TIMESTAMPTZ AS t FROM b),
sp AS (SELECT *, lag(scraped_at) OVER (PARTITION BY year, match_type, map_name, cs_version ORDER BY t, scraped_at) AS prev
       FROM s)
SELECT r.year, r.match_type, r.map_name, r.cs_version, r.scraped_at, r.team_id, r.rank, q.rank AS prev_rank,
       q.rank - r.rank AS change
FROM r JOIN sp ON r.year = sp.year AND r.match_type = sp.match_type AND r.map_name = sp.map_name
                AND r.cs_version = sp.cs_version AND r.scraped_at = sp.scraped_at
LEFT JOIN r q ON q.year = r.year AND q.match_type = r.match_type AND q.map_name = r.map_name
             AND q.cs_version = r.cs_version AND q.scraped_at = sp.prev AND q.team_id = r.team_id
WHERE sp.prev IS NOT NULL
