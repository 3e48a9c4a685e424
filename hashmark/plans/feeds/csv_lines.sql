-- The lines of all CSV payloads and files, with the three wanted fields. Line 0 is the header,
-- and a document whose header lacks one of the fields has no lines at all.
WITH documents AS (
    SELECT DISTINCT 'feed' AS origin, seq AS id, payload AS text, ['Player', 'Pos', 'ADP'] AS wanted
    FROM adp_payloads WHERE source = 'csv' AND contains(content_type, 'text/csv')
    UNION ALL
    SELECT 'file', file_id, regexp_replace(content, '^\x{FEFF}', ''),
        ['full_name', 'position', 'adp']
    FROM adp_files WHERE lower(file_name) LIKE '%.csv'
), split AS (
    SELECT origin, id, wanted, (line_no - 1)::INT AS entry_no,
           [nullif(CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
            FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM documents,
         unnest([l FOR l IN regexp_split_to_array(text, '\r?\n') IF l != ''])
             WITH ORDINALITY AS lines(line, line_no)
), headed AS (
    SELECT *, first(fields) OVER (PARTITION BY origin, id ORDER BY entry_no) AS header FROM split
)
SELECT origin, id, entry_no,
       fields[list_position(header, wanted[1])] AS full_name,
       fields[list_position(header, wanted[2])] AS position,
       TRY_CAST(regexp_extract(fields[list_position(header, wanted[3])], '^[-+.0-9eE]+$')
                AS DOUBLE) AS adp
FROM headed
WHERE list_has_all(header, wanted)
