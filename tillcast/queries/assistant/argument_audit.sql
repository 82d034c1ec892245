-- The verdict on every tool call's name and arguments.
SELECT call_id, tool_name,
       CASE WHEN allowed IS NULL THEN 'unknown_tool'
            WHEN names IS NULL THEN 'bad_json'
            WHEN list_has_all(allowed, names) THEN 'ok'
            ELSE 'args_dropped'
       END AS verdict,
       coalesce([name FOR name IN names IF list_contains(allowed, name)], []) AS kept_args,
       coalesce([name FOR name IN names IF NOT list_contains(allowed, name)], []) AS dropped_args
FROM ${call_arguments} LEFT JOIN ${known_tools} USING (tool_name)
