-- The accepted turns before each accepted exchange.
SELECT exchange_id, session_id, 2 * (count(*) OVER earlier)::INT AS turn_count,
       coalesce(flatten(
           list([{role: 'user', text: user_message}, {role: 'assistant', text: answer}]) OVER earlier
       ), []) AS history
FROM ${message_mentions}
WHERE verdict = 'allowed'
WINDOW earlier AS (
    PARTITION BY session_id, alone ORDER BY sent_at, exchange_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
