-- Every delivered box score with its normalised id, finite stats and half-PPR points.
-- uses: normalized_ids
WITH cleaned AS (
    SELECT seq, id AS gsis_id, season::SMALLINT AS season, week::TINYINT AS week,
           opponent_team, landed_at,
           CASE WHEN isfinite(passing_yards) THEN passing_yards END AS pass_yds,
           passing_tds::DOUBLE AS pass_tds,
           CASE WHEN isfinite(interceptions) THEN interceptions END AS pass_ints,
           CASE WHEN isfinite(rushing_yards) THEN rushing_yards END AS rush_yds,
           rushing_tds::DOUBLE AS rush_tds,
           receptions::DOUBLE AS rec_rec,
           CASE WHEN isfinite(receiving_yards) THEN receiving_yards END AS rec_yds,
           receiving_tds::DOUBLE AS rec_tds,
           CASE WHEN isfinite(fumbles_lost) THEN fumbles_lost END AS fumbles_lost
    FROM weekly_stats LEFT JOIN normalized_ids ON written = player_id
)
SELECT *, 0.04 * coalesce(pass_yds, 0) + 4 * coalesce(pass_tds, 0) - 2 * coalesce(pass_ints, 0)
          + 0.1 * coalesce(rush_yds, 0) + 6 * coalesce(rush_tds, 0) + 0.5 * coalesce(rec_rec, 0)
          + 0.1 * coalesce(rec_yds, 0) + 6 * coalesce(rec_tds, 0)
          - 2 * coalesce(fumbles_lost, 0) AS pts
FROM cleaned
