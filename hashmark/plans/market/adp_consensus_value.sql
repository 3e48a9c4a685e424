-- uses: season_vor, ingest_adp
SELECT season, player_id, position, vor, mean AS adp, spread AS adp_stdev,
       vor / mean AS value_vs_adp
FROM season_vor
LEFT JOIN (
    SELECT season, player_id, avg(adp) AS mean, stddev_samp(adp) AS spread
    FROM ingest_adp WHERE adp > 0 GROUP BY ALL
) USING (season, player_id)
