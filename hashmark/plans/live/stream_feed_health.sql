-- uses: payload_rejects
SELECT feed, landed_at::DATE AS day, count(*) AS deliveries, count(DISTINCT seq) AS payloads,
       count(DISTINCT seq) FILTER (reason IS NOT NULL) AS rejected, max(seq) AS last_seq,
       rejected * 10 > payloads AS alarm
FROM (
    SELECT 'adp_payloads' AS feed, seq, landed_at FROM adp_payloads
    UNION ALL SELECT 'projection_payloads', seq, landed_at FROM projection_payloads
    UNION ALL SELECT 'team_roster_payloads', seq, landed_at FROM team_roster_payloads
    UNION ALL SELECT 'league_payloads', seq, landed_at FROM league_payloads
    UNION ALL SELECT 'league_user_payloads', seq, landed_at FROM league_user_payloads
    UNION ALL SELECT 'matchup_payloads', seq, landed_at FROM matchup_payloads
) LEFT JOIN payload_rejects USING (feed, seq)
GROUP BY feed, day
