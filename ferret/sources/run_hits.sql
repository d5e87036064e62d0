-- Typed hits of submitted run lines; malformed lines left out.
WITH f AS (
  SELECT path, line_no, regexp_split_to_array(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\s+') AS f
  FROM run_lines
)
SELECT path, line_no, f[1] AS query_id, upper(f[3]) AS doc_name,
       TRY_CAST(f[4] AS INTEGER) AS rank, TRY_CAST(f[5] AS DOUBLE) AS score, f[6] AS tag
FROM f
WHERE len(f) = 6 AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL AND TRY_CAST(f[5] AS DOUBLE) IS NOT NULL
