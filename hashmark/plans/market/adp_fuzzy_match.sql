-- uses: market_entries, build_crosswalk
WITH lost AS (
    SELECT season, full_name FROM market_entries WHERE full_name IS NOT NULL
    EXCEPT SELECT season, full_name FROM build_crosswalk
), folded AS (
    SELECT full_name,
           replace(regexp_replace(regexp_replace(lower(strip_accents(full_name)),
               '[^a-z ]', '', 'g'),
                                  '(^| )(jr|sr|ii|iii|iv) *$', ''), ' ', '') AS letters
    FROM (SELECT full_name FROM lost UNION SELECT full_name FROM build_crosswalk)
    WHERE letters != ''
), nearest AS (
    SELECT l.season, l.full_name, sleeper_id, r.full_name AS roster_name, seq,
           levenshtein(l.letters, r.letters)::INT AS edits
    FROM (SELECT * FROM lost JOIN folded USING (full_name)) AS l
    JOIN (SELECT * FROM build_crosswalk JOIN folded USING (full_name)) AS r ON r.season = l.season
    WHERE edits <= 2
    QUALIFY edits = min(edits) OVER (PARTITION BY l.season, l.full_name)
)
SELECT season, full_name, arg_min(sleeper_id, seq) AS player_id,
       arg_min(roster_name, seq) AS roster_name, min(edits) AS edits,
       count(DISTINCT sleeper_id)::INT AS tied
FROM lost LEFT JOIN nearest USING (season, full_name)
GROUP BY season, full_name
