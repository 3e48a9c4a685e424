-- uses: game_sides
WITH sides AS (
    SELECT *, (SELECT count(*) FROM game_sides AS other
               WHERE other.league_id = us.league_id AND other.week = us.week
                 AND other.score < us.score) AS outscored
    FROM game_sides AS us
), records AS (
    SELECT league_id, roster_id, season, (count(*) FILTER (score > conceded))::INT AS wins,
           (count(*) FILTER (score < conceded))::INT AS losses,
           (count(*) FILTER (score = conceded))::INT AS ties,
           round(sum(score), 6) AS points_for, round(sum(conceded), 6) AS points_against,
           sum(outscored)::INT AS all_play_wins
    FROM sides
    GROUP BY ALL
)
SELECT *, (row_number() OVER (PARTITION BY league_id ORDER BY 2 * wins + ties DESC,
                              points_for DESC, roster_id))::INT AS standing
FROM records
