-- The transitive closure of the links between ids.
-- uses: club_listings, normalized_ids
WITH RECURSIVE links AS (
    SELECT 'stats:' || nullif(id, '') AS a, 'host:' || nullif(sleeper_id, '') AS b
    FROM season_rosters LEFT JOIN normalized_ids ON written = player_id
    UNION ALL SELECT 'feed:' || player_id, 'host:' || sleeper_id FROM club_listings
), arcs AS (
    SELECT DISTINCT * FROM (SELECT a, b FROM links UNION ALL SELECT b, a FROM links)
), reach(node, other) AS (
    SELECT a, a FROM arcs WHERE a IS NOT NULL
    UNION
    SELECT node, b FROM reach JOIN arcs ON a = other WHERE b IS NOT NULL
)
SELECT node, min(other) AS identity_id, count(*) AS size,
       count(DISTINCT split_part(other, ':', 1)) < count(*) AS conflicted
FROM reach
GROUP BY node
