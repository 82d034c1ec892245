-- The message and the answer of every exchange.
SELECT * EXCLUDE (case_id) FROM ${exchange_texts}
