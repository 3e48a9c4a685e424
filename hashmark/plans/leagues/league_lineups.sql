-- Each league's starters per position.
-- uses: current_leagues
SELECT league_id, upper(unnest(json_keys(lineup))) AS position,
       TRY_CAST(unnest(json_extract_string(lineup, '$.*')) AS INT) AS openings
FROM (
    SELECT league_id, CASE WHEN json_type(doc, '$.rostersettings') = 'OBJECT'
                           THEN json_extract(doc, '$.rostersettings')
                           ELSE '{"QB": 1, "RB": 2, "WR": 2, "TE": 1}' END AS lineup
    FROM current_leagues
)
