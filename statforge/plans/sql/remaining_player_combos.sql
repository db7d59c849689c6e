WITH g AS (
  SELECT i::INT AS grid_pos,
         CASE WHEN i // 252 = 0 THEN 'all' ELSE CAST(2011 + i // 252 AS VARCHAR) END AS year,
         (['', 'Majors', 'BigEvents', 'MvpEvents', 'Lan', 'Online'])[(i // 42) % 6 + 1] AS mt,
         (['', 'de_ancient', 'de_anubis', 'de_dust2', 'de_inferno', 'de_mirage', 'de_nuke', 'de_overpass',
           'de_cache', 'de_cobblestone', 'de_season', 'de_train', 'de_tuscan', 'de_vertigo'])[(i // 3) % 14 + 1] AS mp,
         (['', 'CS2', 'CSGO'])[i % 3 + 1] AS v
  FROM range(4032) t(i)),
grid AS (
  SELECT grid_pos, year,
         year || '|' || CASE WHEN mt = '' THEN 'all' ELSE mt END || '|' || CASE WHEN mp = '' THEN 'all' ELSE mp END
           || '|' || CASE WHEN v = '' THEN 'both' ELSE v END || '|All' AS combo_key,
         'https://www.arena-stats.test/stats/players?rankingFilter=All&'
           || CASE WHEN year = 'all' THEN 'startDate=all' ELSE 'startDate=' || year || '-01-01&endDate=' || year || '-12-31' END
           || CASE WHEN mt <> '' THEN '&matchType=' || mt ELSE '' END
           || CASE WHEN mp <> '' THEN '&maps=' || mp ELSE '' END
           || CASE WHEN v <> '' THEN '&csVersion=' || v ELSE '' END AS url
  FROM g)
SELECT grid_pos, combo_key, url FROM grid WHERE combo_key NOT IN (SELECT combo_key FROM crawl_progress WHERE board = 'player' AND combo_key IS NOT NULL)
