-- uses: market_quotes
SELECT season, source, teams, full_name, seq,
       lag(adp) OVER (PARTITION BY season, source, teams, full_name ORDER BY seq) AS previous_adp,
       adp, round(adp - previous_adp, 6) AS shift
FROM market_quotes
QUALIFY abs(shift) >= 12
