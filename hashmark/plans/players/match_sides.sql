-- The ids on both sides of the match between box scores and crosswalk.
-- uses: build_crosswalk, normalized_ids
SELECT season::SMALLINT AS season, side, written, id
FROM (
    SELECT season, 'stats_ids' AS side, player_id AS written
    FROM weekly_stats WHERE week BETWEEN 1 AND 18
    UNION SELECT season, 'roster_ids', gsis_id FROM build_crosswalk
) LEFT JOIN normalized_ids USING (written)
