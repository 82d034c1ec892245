WITH split AS (
    SELECT doc_id, nullif(lower(trim(source)), '') AS site, string_split(text, chr(10)) AS parts
    FROM documents WHERE text <> ''),
lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare
    FROM (SELECT doc_id, site, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM split)),
judged AS (
    SELECT *, bare <> '' AND count(DISTINCT site) OVER (PARTITION BY bare) >= 8 AS removed FROM lines),
cleaned AS (
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (removed) AS n_removed,
           coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT removed), '') AS remaining
    FROM judged GROUP BY doc_id)
SELECT doc_id, coalesce(remaining, text) AS text, coalesce(n_lines, 0) AS n_lines, coalesce(n_removed, 0) AS n_removed
FROM documents LEFT JOIN cleaned USING (doc_id)
