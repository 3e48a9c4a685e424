-- uses: drafted_values
SELECT season, draft_round, coalesce(position, 'ALL') AS position, count(*) AS players,
       avg(vor) AS mean_vor, median(vor) AS median_vor, avg((vor > 0)::INT) AS hit_rate,
       first(player_id ORDER BY vor DESC, player_id) AS best_player_id
FROM (SELECT *, ceil(pick / 12)::INT AS draft_round FROM drafted_values)
GROUP BY season, draft_round, ROLLUP (position)
