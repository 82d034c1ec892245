-- The required phrases that each answer lacks and the forbidden ones that it has.
SELECT *, len(missing_phrases) + len(found_phrases) = 0 AS passed
FROM (
    SELECT exchange_id, case_id, tier,
           coalesce([item FOR item IN required IF NOT contains(lower(answer), lower(item))], []) AS missing_phrases,
           coalesce([item FOR item IN forbidden IF contains(lower(answer), lower(item))], []) AS found_phrases
    FROM ${exchange_texts} JOIN eval_cases USING (case_id)
    WHERE tier IN ('1', '2')
)
