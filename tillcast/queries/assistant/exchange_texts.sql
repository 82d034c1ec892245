-- Each exchange once, with the user's last message and the assistant's first output text.
SELECT exchange_id, session_id, make_timestamp(epoch_us(sent_at)) AS sent_at, case_id,
       coalesce(
           item.content,
           array_to_string([coalesce(block.text, '') FOR block IN item.blocks IF block IS NOT NULL], ' '),
           ''
       ) AS user_message,
       coalesce(list_filter(blocks, lambda block: block.type = 'output_text')[1].text, '') AS answer
FROM (
    SELECT DISTINCT ON (exchange_id) *,
           list_filter(request_items, lambda asked: asked.role = 'user')[-1] AS item,
           flatten([reply.content FOR reply IN response_items IF reply.type = 'message']) AS blocks
    FROM agent_exchanges
)
