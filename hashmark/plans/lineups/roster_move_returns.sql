-- uses: roster_moves, league_weights, stat_amounts
SELECT league_id, m.week, roster_id, m.player_id, move, other_roster_id,
       count(DISTINCT a.week)::INT AS games_after,
       round(coalesce(sum(amount * weight), 0), 6) AS pts_after,
       if(move = 'add', pts_after, 0 - pts_after) AS gain
FROM roster_moves AS m JOIN league_weights AS w USING (league_id)
LEFT JOIN stat_amounts AS a
    ON a.season = w.season AND a.player_id = m.player_id AND a.stat = w.stat AND a.week >= m.week
GROUP BY league_id, m.week, roster_id, m.player_id, move, other_roster_id
