-- uses: season_vor
SELECT width, season, player_id, position, vor,
       CASE WHEN position IS NULL THEN NULL WHEN vor IS NULL THEN 99
            ELSE greatest(1, floor(-vor / width)) END::INT AS tier
FROM (SELECT *, unnest([20, 1]) AS width FROM season_vor)
