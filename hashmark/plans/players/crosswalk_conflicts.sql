-- Subjects that have more than one value within a season.
-- uses: normalized_ids
WITH listed AS (
    SELECT * FROM season_rosters LEFT JOIN normalized_ids ON written = player_id
), claims AS (
    SELECT season, 'split_player' AS kind, id AS subject, sleeper_id AS value FROM listed
    UNION ALL SELECT season, 'shared_host_id', sleeper_id, id FROM listed
    UNION ALL SELECT season, 'namesake', player_name, sleeper_id FROM listed
    UNION ALL SELECT season, 'position', sleeper_id, position FROM listed
)
SELECT season::SMALLINT AS season, kind, subject, list_sort(list(DISTINCT value)) AS variants,
       count(*) AS listings
FROM claims
WHERE subject IS NOT NULL AND value IS NOT NULL
GROUP BY ALL
HAVING count(DISTINCT value) >= 2
