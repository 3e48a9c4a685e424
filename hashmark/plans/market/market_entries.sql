-- The entries of each request's newest accepted snapshot. A bare CSV header is accepted too.
-- uses: market_snapshots, csv_lines
SELECT * FROM market_snapshots
WHERE seq IN (
    SELECT max(seq) FROM adp_payloads
    WHERE seq IN (SELECT seq FROM market_snapshots UNION SELECT id FROM csv_lines
        WHERE origin = 'feed')
    GROUP BY season, source, teams, page
)
