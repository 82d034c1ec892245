-- The first amount in billions of each answer, against its expected range.
SELECT exchange_id, case_id,
       try_cast(regexp_extract(answer, '(?i)\$(\d+\.?\d*)[\s\v]*(billion|b([^\pL\pN_]|$))', 1) AS DOUBLE) AS amount,
       CASE WHEN amount IS NULL THEN 'no_amount'
            WHEN amount BETWEEN expected_low AND expected_high THEN 'within'
            ELSE 'outside'
       END AS verdict,
       verdict = 'within' AS passed
FROM ${exchange_texts} JOIN eval_cases USING (case_id)
WHERE tier = '1b'
