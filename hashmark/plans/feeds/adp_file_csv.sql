-- uses: csv_lines
SELECT file_id, entry_no, season::SMALLINT AS season, full_name, position, adp
FROM csv_lines JOIN adp_files ON id = file_id
WHERE origin = 'file' AND entry_no > 0
