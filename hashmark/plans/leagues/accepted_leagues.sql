-- League payloads with an id, a four-digit season and scoring settings.
SELECT seq, doc, doc ->> '$.league_id' AS league_id,
       TRY_CAST(doc ->> '$.season' AS SMALLINT) AS season
FROM (SELECT DISTINCT seq, TRY_CAST(payload AS JSON) AS doc FROM league_payloads)
WHERE json_type(doc, '$.league_id') IN ('VARCHAR', 'UBIGINT', 'BIGINT')
  AND regexp_full_match(doc ->> '$.season', '[0-9]{4}')
  AND json_type(doc, '$.scoring_settings') = 'OBJECT'
