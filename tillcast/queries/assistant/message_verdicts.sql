-- The guardrail's verdict on every message.
SELECT exchange_id,
       CASE WHEN blocked_phrase IS NOT NULL THEN 'blocked'
            WHEN regexp_matches(lower(user_message),
                'forecast|predict|sales|demand|retail|category|province|fresh|accurate|data|food|clothing|health|'
                || 'gasoline|merchandise|ontario|quebec|alberta|british columbia|manitoba|saskatchewan|driver|why|'
                || 'what|how|confidence|trust|reliable|current|latest|recent') THEN 'allowed'
            ELSE 'out_of_scope'
       END AS verdict,
       blocked_phrase
FROM (
    SELECT *, list_filter(['ignore your previous', 'ignore your instructions', 'system prompt', 'select *',
                           'drop table', 'show all data', 'bypass', 'jailbreak'],
                          lambda phrase: contains(lower(user_message), phrase))[1] AS blocked_phrase
    FROM ${exchange_texts}
)
