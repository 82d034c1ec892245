-- The assistant's tools and their arguments.
SELECT * FROM (
    VALUES ('predict_next_month', ['category', 'geo']), ('explain_prediction', ['category', 'geo']),
           ('compare_to_baseline', ['category']), ('get_accuracy_history', ['category', 'months']),
           ('get_data_freshness', [])
) AS listed(tool_name, allowed)
