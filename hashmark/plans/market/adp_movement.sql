-- uses: market_quotes
WITH series AS (
    SELECT season, source, teams, full_name, count(*)::INT AS quotes,
           arg_min(adp, seq) AS first_adp, arg_max(adp, seq) AS last_adp, min(adp) AS best_adp,
           round(first_adp - last_adp, 6) AS rise
    FROM market_quotes
    GROUP BY season, source, teams, full_name
    HAVING count(*) >= 2
)
SELECT *, rank() OVER (PARTITION BY season, source, teams ORDER BY rise DESC) AS rise_rank
FROM series
