-- uses: draftable_players, adp_file_csv, adp_file_json, build_crosswalk
WITH entries AS (
    SELECT * FROM adp_file_csv UNION ALL SELECT * FROM adp_file_json
), prices AS (
    SELECT file_id, sleeper_id AS player_id, adp
    FROM entries JOIN build_crosswalk USING (season, full_name)
), priced AS (
    SELECT *, vor / nullif(adp, 0) AS value_vs_adp
    FROM (SELECT DISTINCT file_id, season FROM entries)
    JOIN draftable_players USING (season)
    LEFT JOIN prices USING (file_id, player_id)
)
SELECT file_id, season,
       (row_number() OVER (PARTITION BY file_id ORDER BY tier, value_vs_adp DESC,
                           fantasy_pts_season DESC, player_id, adp))::INT AS board_rank,
       * EXCLUDE (file_id, season)
FROM priced
QUALIFY board_rank <= 150
