-- uses: market_entries, build_crosswalk
WITH tried AS (
    SELECT e.season, source, e.full_name, count(DISTINCT sleeper_id) AS candidates,
           count(DISTINCT sleeper_id) FILTER (upper(x.position) = upper(e.position)) AS at_position
    FROM market_entries AS e
    LEFT JOIN build_crosswalk AS x ON x.season = e.season AND x.full_name = e.full_name
    GROUP BY e.seq, entry_no, e.season, source, e.full_name
)
SELECT season, source, count(*) AS entries, count(*) - count(full_name) AS unnamed,
       count(full_name) FILTER (candidates = 0) AS unmatched,
       count(*) FILTER (candidates = 1) AS matched, count(*) FILTER (candidates > 1) AS ambiguous,
       count(*) FILTER (candidates > 1 AND at_position = 1) AS settled_by_position
FROM tried
GROUP BY ALL
