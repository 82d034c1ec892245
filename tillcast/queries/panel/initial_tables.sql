-- The tables of a new warehouse that holds only the track record.
SELECT layer, table_name,
       if(table_name = 'demand_predictions', (SELECT count(*) FROM prediction_history), 0) AS row_count
FROM (
    VALUES ('bronze', 'demand_statcan_retail'), ('bronze', 'demand_signals'), ('silver', 'demand_retail_monthly'),
           ('gold', 'demand_feature_table'), ('gold', 'demand_predictions'),
           ('governance', 'ai_decision_log'), ('governance', 'tool_call_history')
) AS listed(layer, table_name)
