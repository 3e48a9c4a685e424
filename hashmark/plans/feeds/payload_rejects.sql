-- uses: csv_lines, adp_feed_keyed, adp_feed_grouped, accepted_projections
-- uses: accepted_club_rosters, accepted_leagues, accepted_lists
WITH landed AS (
    SELECT 'adp_payloads' AS feed, seq, payload, source, content_type FROM adp_payloads
    UNION SELECT 'projection_payloads', seq, payload, NULL, NULL FROM projection_payloads
    UNION SELECT 'team_roster_payloads', seq, payload, NULL, NULL FROM team_roster_payloads
    UNION SELECT 'league_payloads', seq, payload, NULL, NULL FROM league_payloads
    UNION SELECT 'league_user_payloads', seq, payload, NULL, NULL FROM league_user_payloads
    UNION SELECT 'matchup_payloads', seq, payload, NULL, NULL FROM matchup_payloads
), accepted AS (
    SELECT feed, seq FROM accepted_lists
    UNION SELECT 'adp_payloads', id FROM csv_lines WHERE origin = 'feed'
    UNION SELECT 'adp_payloads', seq FROM adp_feed_keyed
    UNION SELECT 'adp_payloads', seq FROM adp_feed_grouped
    UNION SELECT 'projection_payloads', seq FROM accepted_projections
    UNION SELECT 'team_roster_payloads', seq FROM accepted_club_rosters
    UNION SELECT 'league_payloads', seq FROM accepted_leagues
)
SELECT feed, seq,
       CASE WHEN source NOT IN ('csv', 'keyed', 'grouped') THEN 'unknown_source'
            WHEN payload IS NULL OR payload = '' THEN 'empty'
            WHEN source = 'csv' THEN if(contains(content_type, 'text/csv'), 'bad_shape', 'not_csv')
            WHEN NOT json_valid(payload) THEN 'bad_json'
            ELSE 'bad_shape' END AS reason,
       length(payload)::INT AS payload_chars
FROM landed ANTI JOIN accepted USING (feed, seq)
