WITH b AS (SELECT *, row_number() OVER () AS rn, scraped_at::TIMESTAMPTZ AS t FROM team_board),
l AS (SELECT * FROM b
      QUALIFY t = max(t) OVER (PARTITION BY year, match_type, map_name, cs_version))
SELECT year, match_type, map_name, cs_version, rank, team_id, team_name, country, maps_played, kd_diff, kd_ratio,
       rating, scraped_at
FROM l QUALIFY row_number() OVER (PARTITION BY year, match_type, map_name, cs_version, rank ORDER BY rn DESC) = 1
