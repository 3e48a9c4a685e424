-- uses: league_weights
WITH rule_sets AS (
    SELECT * EXCLUDE (league_id), count(*) AS leagues
    FROM league_weights
    PIVOT (max(weight) FOR stat IN ('pass_yds', 'pass_tds', 'pass_ints', 'rush_yds', 'rush_tds',
                                    'rec_rec', 'rec_yds', 'rec_tds', 'fumbles_lost'))
    GROUP BY ALL
)
SELECT season,
       (row_number() OVER (PARTITION BY season ORDER BY leagues DESC, pass_yds, pass_tds, pass_ints,
                           rush_yds, rush_tds, rec_rec, rec_yds, rec_tds, fumbles_lost))::INT
                               AS set_rank,
       * EXCLUDE (season), leagues / sum(leagues) OVER (PARTITION BY season) AS share
FROM rule_sets
