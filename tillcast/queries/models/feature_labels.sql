-- The model's features in order, with the words that planners use for them.
SELECT * FROM (
    VALUES (1, 'lag_1m', 'prior month momentum'), (2, 'lag_2m', 'two-month trend'), (3, 'lag_3m', 'three-month trend'),
           (4, 'lag_6m', 'six-month trend'), (5, 'lag_12m', 'year-over-year seasonality'),
           (6, 'rolling_3m_avg', 'three-month rolling average'), (7, 'rolling_6m_avg', 'six-month rolling average'),
           (8, 'month', 'calendar seasonality'), (9, 'naics_encoded', 'category identity'),
           (10, 'geo_encoded', 'provincial identity')
) AS listed(place, feature, label)
