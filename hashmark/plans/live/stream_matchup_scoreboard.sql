-- uses: polled_entries
WITH polls AS (
    SELECT league_id, week, matchup_id, seq, max(score) AS high, min(score) AS low,
           CASE WHEN high > low THEN arg_max(roster_id, score) END AS ahead
    FROM (SELECT *, coalesce(custom_points, points) AS score FROM polled_entries)
    WHERE matchup_id IS NOT NULL
    GROUP BY league_id, week, matchup_id, seq
    HAVING count(*) = 2 AND count(DISTINCT roster_id) = 2 AND count(score) = 2
), followed AS (
    SELECT *, lag(ahead IGNORE NULLS)
                  OVER (PARTITION BY league_id, week, matchup_id ORDER BY seq) AS ahead_before
    FROM polls
)
SELECT league_id, week, matchup_id, count(*) AS updates, max(seq) AS last_seq,
       last(ahead ORDER BY seq) AS leader, arg_max(high, seq) AS high_score,
       arg_max(low, seq) AS low_score, count(*) FILTER (ahead != ahead_before) AS lead_changes
FROM followed
GROUP BY ALL
