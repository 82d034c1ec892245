-- What each exchange names, and what its session had last named before it.
SELECT exchange_id, session_id, named_category, named_geo,
       last_value(named_category IGNORE NULLS) OVER earlier AS context_category,
       last_value(named_geo IGNORE NULLS) OVER earlier AS context_geo
FROM ${message_mentions}
WINDOW earlier AS (
    PARTITION BY session_id, alone ORDER BY sent_at, exchange_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
