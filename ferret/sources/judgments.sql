-- Relevance flag per (topic, document) from judgment lines.
WITH f AS (
  SELECT regexp_split_to_array(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\s+') AS f,
         regexp_replace(line, '^\s+|\s+$', '', 'g') AS t
  FROM qrel_lines
)
SELECT f[1] AS query_id, upper(f[3]) AS doc_name, bool_or(f[4] <> '0') AS relevant
FROM f
WHERE t <> '' AND NOT starts_with(t, '#') AND len(f) >= 4
GROUP BY 1, 2
