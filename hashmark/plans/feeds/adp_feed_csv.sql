-- uses: csv_lines
SELECT seq, entry_no, season::SMALLINT AS season, teams, page, full_name, position, adp
FROM csv_lines JOIN (SELECT DISTINCT seq, season, teams, page FROM adp_payloads) ON id = seq
WHERE origin = 'feed' AND entry_no > 0
