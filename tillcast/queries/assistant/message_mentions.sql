-- Every exchange with its verdict and the category and province that it names.
SELECT *,
       CASE WHEN session_id IS NULL THEN exchange_id END AS alone,
       list_filter(['445', '455', '456', '457', '458'],
                   lambda code: verdict = 'allowed' AND contains(user_message, code))[-1] AS named_category,
       list_filter(['Ontario', 'Quebec', 'British Columbia', 'Alberta', 'Manitoba', 'Saskatchewan'],
                   lambda place: verdict = 'allowed' AND contains(lower(user_message), lower(place)))[-1] AS named_geo
FROM ${exchange_texts} JOIN ${message_verdicts} USING (exchange_id)
