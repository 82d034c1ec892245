-- The decision-log entry of every message, without its id and time.
SELECT 'demand_agent' AS agent_name,
       CASE WHEN verdict = 'allowed' THEN 'agent_invoked' ELSE 'input_blocked' END AS action,
       concat(CASE WHEN verdict = 'allowed' THEN concat('session=', session_id, ' ') END,
              'message=''', left(user_message, 100), '''') AS details
FROM ${exchange_texts} JOIN ${message_verdicts} USING (exchange_id)
