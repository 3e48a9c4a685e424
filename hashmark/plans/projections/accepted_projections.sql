-- Projection payloads with a player object, and whether each is its page's newest.
SELECT *, seq = max(seq) OVER (PARTITION BY season, week, page) AS newest
FROM (
    SELECT DISTINCT seq, season::SMALLINT AS season, week::TINYINT AS week, page,
           json_extract(TRY_CAST(payload AS JSON), '$.body.playerProjections') AS players
    FROM projection_payloads
)
WHERE json_type(players) = 'OBJECT'
