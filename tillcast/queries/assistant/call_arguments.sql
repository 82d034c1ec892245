-- Every tool call with its arguments read from JSON.
SELECT call_id, segment_id, tool_name, list_sort(list_distinct(json_keys(body))) AS names,
       CASE WHEN json_type(body, '$.category') IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN body ->> '$.category' END
           AS category,
       CASE WHEN json_type(body, '$.geo') IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN body ->> '$.geo' END AS geo,
       CASE WHEN json_type(body, '$.months') IN ('BIGINT', 'UBIGINT') THEN (body ->> '$.months')::HUGEINT END AS months
FROM (
    SELECT *, CASE WHEN json_valid(parameters) AND regexp_matches(parameters, '^\s*\{') THEN parameters END AS body
    FROM ${distinct_calls}
)
