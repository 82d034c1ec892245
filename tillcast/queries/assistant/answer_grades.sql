-- The verdict on every answer to a test question.
SELECT exchange_id, cases.tier, label, question, left(answer, 500) AS answer,
       coalesce(phrases.passed, amounts.passed) AS passed,
       CASE verdict WHEN 'no_amount' THEN 'The amount in billions is missing.'
                    WHEN 'within' THEN 'The amount is within the expected range.'
                    WHEN 'outside' THEN 'The amount is outside the expected range.'
                    ELSE '' END AS note
FROM ${exchange_texts}
JOIN eval_cases AS cases USING (case_id)
LEFT JOIN ${phrase_grades} AS phrases USING (exchange_id)
LEFT JOIN ${amount_grades} AS amounts USING (exchange_id)
