-- uses: accepted_lists, current_leagues
WITH RECURSIVE nodes(feed, league_id, seq, places, keys, node) AS (
    SELECT feed, league_id, seq, [unnest(range(json_array_length(doc)::BIGINT))], []::VARCHAR[],
           unnest(json_extract(doc, '$[*]'))
    FROM accepted_lists
    WHERE newest AND (week IS NULL
        OR week BETWEEN 1 AND 18 AND league_id IN (SELECT league_id FROM current_leagues))
    UNION ALL
    SELECT feed, league_id, seq, list_append(places, unnest(range(len(json_keys(node))))),
           list_append(keys, unnest(json_keys(node))), unnest(json_extract(node, '$.*'))
    FROM nodes WHERE json_type(node) = 'OBJECT'
), fields AS (
    SELECT if(feed = 'matchup_payloads', 'roster_weekly', 'team') AS table_name, league_id, node,
           array_to_string(keys, '.') AS path,
           CASE json_type(node) WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
               WHEN 'ARRAY' THEN 'array' WHEN 'DOUBLE' THEN 'double'
               ELSE if(TRY_CAST(node AS BIGINT) IS NULL, 'double', 'bigint') END AS kind
    FROM nodes
    WHERE json_type(node) NOT IN ('OBJECT', 'NULL') AND NOT list_contains(if(table_name = 'team',
        ['user_id', 'display_name', 'avatar', 'is_owner', 'is_bot', 'metadata.team_name',
         'metadata.mascot.kind'],
        ['roster_id', 'matchup_id', 'points', 'custom_points', 'starters', 'players']), path)
    QUALIFY row_number() OVER (PARTITION BY feed, seq, places[1], path ORDER BY places DESC) = 1
), types AS (
    SELECT table_name, path, CASE WHEN min(kind) = max(kind) THEN min(kind)
        WHEN bool_and(kind IN ('bigint', 'double')) THEN 'double' ELSE 'string' END AS stored_type
    FROM fields GROUP BY ALL
)
SELECT table_name, league_id, path, stored_type, count(*) AS filled,
       sum(CASE stored_type WHEN 'string' THEN NULL WHEN 'array' THEN json_array_length(node)
           ELSE TRY_CAST(node AS DOUBLE) END) AS total
FROM fields JOIN types USING (table_name, path)
GROUP BY ALL
