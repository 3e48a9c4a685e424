-- Each league's weight for each of the nine stats.
-- uses: current_leagues
SELECT league_id, season, stat,
       coalesce(TRY_CAST(regexp_extract(doc ->> ('$.scoring_settings.' || stat), '^[-+.0-9eE]+$')
                         AS DOUBLE), 0) AS weight
FROM (
    SELECT *, unnest(['pass_yds', 'pass_tds', 'pass_ints', 'rush_yds', 'rush_tds', 'rec_rec',
                      'rec_yds', 'rec_tds', 'fumbles_lost']) AS stat
    FROM current_leagues
)
