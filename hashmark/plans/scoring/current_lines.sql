-- The newest version of each regular-season box score, with its host id.
-- uses: stat_versions, build_crosswalk, normalized_ids
WITH newest AS (
    SELECT * FROM stat_versions
    WHERE week BETWEEN 1 AND 18
    QUALIFY row_number() OVER (
        PARTITION BY gsis_id, season, week, CASE WHEN gsis_id IS NULL THEN seq END
        ORDER BY seq DESC) = 1
), hosts AS (
    SELECT season, id, arg_min(sleeper_id, seq) AS player_id
    FROM build_crosswalk JOIN normalized_ids ON written = gsis_id
    GROUP BY ALL
)
SELECT newest.*, player_id
FROM newest LEFT JOIN hosts ON hosts.season = newest.season AND id = gsis_id
