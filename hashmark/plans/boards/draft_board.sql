-- uses: draftable_players, ingest_adp
WITH priced AS (
    SELECT *, vor / nullif(adp, 0) AS value_vs_adp
    FROM draftable_players
    LEFT JOIN (SELECT season, player_id, adp FROM ingest_adp WHERE source = 'grouped'
        AND teams = 12)
    USING (season, player_id)
)
SELECT season,
       (row_number() OVER (PARTITION BY season ORDER BY tier, value_vs_adp DESC,
                           fantasy_pts_season DESC, player_id, adp))::INT AS board_rank,
       * EXCLUDE (season)
FROM priced
QUALIFY board_rank <= 150
