-- uses: ingest_rosters_weekly, roster_spots
SELECT season, week, player_id, count(DISTINCT league_id) AS leagues_rostered,
       count(DISTINCT league_id) FILTER (started) AS leagues_started,
       leagues_rostered / max(leagues) AS rostered_share,
       leagues_started / leagues_rostered AS start_share
FROM roster_spots
JOIN (
    SELECT season, week, count(DISTINCT league_id) AS leagues FROM ingest_rosters_weekly
        GROUP BY ALL
) USING (season, week)
GROUP BY season, week, player_id
