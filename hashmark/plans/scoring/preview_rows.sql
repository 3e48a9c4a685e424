-- uses: score_weekly, match_sides
SELECT season, 'scored' AS preview,
       (row_number() OVER (PARTITION BY season ORDER BY player_id, week, seq))::INT AS row_no,
       player_id AS id, week, fantasy_pts
FROM score_weekly
QUALIFY row_no <= 10
UNION ALL
SELECT season, side, (row_number() OVER (PARTITION BY season, side ORDER BY id))::INT AS row_no,
       id, NULL, NULL
FROM (SELECT DISTINCT season, side, id FROM match_sides WHERE id IS NOT NULL)
QUALIFY row_no <= 10
