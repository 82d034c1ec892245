-- Calls of known tools that stand as text in an answer.
WITH matches AS (
    SELECT exchange_id,
           regexp_extract(answer, '(?s)^\s*(\w+)\((.*)\)\s*$', ['tool', 'body']) AS plain,
           regexp_extract(answer, '(?s)<function=(\w+)>(.*?)</function>', ['tool', 'body']) AS tagged,
           '\s*([A-Za-z_]\w*)\s*=\s*(-?\d+|"[^"\\]*"|''[^''\\]*'')\s*' AS keyword
    FROM ${exchange_texts}
), candidates AS (
    SELECT *, regexp_extract_all(plain.body, keyword, 1) AS names,
              regexp_extract_all(plain.body, keyword, 2) AS literals
    FROM matches
), readings AS (
    SELECT exchange_id, plain.tool AS tool_name, 'plain' AS call_format,
           CASE WHEN regexp_full_match(plain.body || ',', '(' || keyword || ',)+') AND list_unique(names) = len(names)
                THEN to_json(map(names, [if(item[1] IN ('"', ''''), item[2:-2], item) FOR item IN literals]))::VARCHAR
           END AS body
    FROM candidates
    UNION ALL
    SELECT exchange_id, tagged.tool, 'tagged',
           CASE WHEN json_valid(tagged.body) AND regexp_matches(tagged.body, '^\s*\{') THEN tagged.body END
    FROM candidates
)
SELECT exchange_id, tool_name, call_format, list_sort(list_distinct(json_keys(body))) AS arg_names,
       CASE WHEN json_type(body, '$.category') IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN body ->> '$.category' END
           AS category,
       CASE WHEN json_type(body, '$.geo') IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN body ->> '$.geo' END AS geo,
       CASE WHEN json_type(body, '$.months') IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN body ->> '$.months' END AS months
FROM readings JOIN ${known_tools} USING (tool_name)
WHERE body IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY exchange_id ORDER BY call_format) = 1
