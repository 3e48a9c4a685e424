-- uses: current_leagues
WITH RECURSIVE links AS (
    SELECT child.league_id, child.season, parent.league_id AS parent_id
    FROM current_leagues AS child
    LEFT JOIN current_leagues AS parent
        ON parent.league_id = (child.doc ->> '$.previous_league_id')
            AND parent.season < child.season
), descent AS (
    SELECT *, league_id AS root_id, season AS first_season, 0 AS depth
    FROM links WHERE parent_id IS NULL
    UNION ALL
    SELECT links.*, root_id, first_season, depth + 1
    FROM descent JOIN links ON links.parent_id = descent.league_id
)
SELECT *, count(*) OVER (PARTITION BY root_id) AS family_size FROM descent
