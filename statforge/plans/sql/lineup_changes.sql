WITH mr AS (SELECT *, row_number() OVER () AS rn FROM match_results),
m AS (SELECT * FROM mr QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY rn DESC) = 1),
pairs AS (SELECT match_id, date, team1 AS team, team1_lineup AS lineup FROM m WHERE team1_lineup IS NOT NULL
          UNION ALL SELECT match_id, date, team2, team2_lineup FROM m WHERE team2_lineup IS NOT NULL),
sets AS (SELECT match_id, date, team,
                list_distinct(list_filter(string_split(lineup, '|'), lambda x: x <> '')) AS names FROM pairs),
seq AS (SELECT *, lag(match_id) OVER w AS prev_match_id, lag(names) OVER w AS prev
        FROM sets WINDOW w AS (PARTITION BY team ORDER BY date, match_id)),
d AS (SELECT team, match_id, date, prev_match_id,
             list_sort(list_filter(names, lambda x: NOT list_contains(prev, x))) AS added,
             list_sort(list_filter(prev, lambda x: NOT list_contains(names, x))) AS removed
      FROM seq WHERE prev_match_id IS NOT NULL)
SELECT * FROM d WHERE len(added) > 0 OR len(removed) > 0
