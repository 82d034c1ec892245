-- Every accepted turn, numbered within its session.
SELECT session_id, exchange_id, unnest([2 * place - 1, 2 * place]) AS turn,
       unnest(['user', 'assistant']) AS role, unnest([user_message, answer]) AS text
FROM (
    SELECT *, row_number() OVER (PARTITION BY session_id, alone ORDER BY sent_at, exchange_id) AS place
    FROM ${message_mentions}
    WHERE verdict = 'allowed'
)
