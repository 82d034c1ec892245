-- Each session's guardrail counts and what it remembers.
SELECT session_id,
       count(*) FILTER (verdict = 'allowed') AS allowed_count,
       count(*) FILTER (verdict = 'blocked') AS blocked_count,
       count(*) FILTER (verdict = 'out_of_scope') AS out_of_scope_count,
       make_timestamp(epoch_us(max(sent_at))) AS last_sent_at,
       last(named_category ORDER BY sent_at, exchange_id) FILTER (named_category IS NOT NULL) AS category,
       last(named_geo ORDER BY sent_at, exchange_id) FILTER (named_geo IS NOT NULL) AS geo
FROM ${message_mentions}
WHERE session_id IS NOT NULL
GROUP BY session_id
