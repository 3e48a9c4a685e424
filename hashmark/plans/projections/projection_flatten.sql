-- uses: projection_entries
WITH stat_groups AS (
    SELECT seq, entry_no, season, week, player_id, unnest(['pass_', 'rush_', 'rec_']) AS prefix,
           unnest(json_extract(e, ['$.Passing', '$.Rushing', '$.Receiving'])) AS stats
    FROM projection_entries
), members AS (
    SELECT *, prefix || lower(unnest(json_keys(stats))) AS stat,
           unnest(json_extract_string(stats, '$.*')) AS written,
           generate_subscripts(json_keys(stats), 1) AS place
    FROM stat_groups
)
SELECT seq, entry_no, stat, season, week, player_id,
       TRY_CAST(regexp_extract(written, '^[-+.0-9eE]+$') AS DOUBLE) AS value
FROM members
QUALIFY place = max(place) OVER (PARTITION BY seq, entry_no, stat)
UNION ALL
SELECT seq, entry_no, 'fumbles_lost', season, week, player_id,
       coalesce(TRY_CAST(regexp_extract(e ->> '$.fumblesLost', '^[-+.0-9eE]+$') AS DOUBLE), 0)
FROM projection_entries
