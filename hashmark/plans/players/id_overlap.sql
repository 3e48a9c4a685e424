-- Distinct ids on each side, and on both by inclusion and exclusion.
-- uses: match_sides
SELECT season,
       count(DISTINCT id) FILTER (side = 'stats_ids') AS stats_ids,
       count(DISTINCT id) FILTER (side = 'roster_ids') AS crosswalk_ids,
       stats_ids + crosswalk_ids - count(DISTINCT id) AS common_ids,
       count(written) - count(DISTINCT written) AS common_ids_raw
FROM match_sides
GROUP BY season
