-- Every spelling of a statistics id, with its normal form.
SELECT written,
       regexp_replace(ltrim(replace(written, '-', ''), '0'),
                      '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS id
FROM (SELECT player_id AS written FROM weekly_stats UNION SELECT player_id FROM season_rosters)
WHERE written IS NOT NULL
