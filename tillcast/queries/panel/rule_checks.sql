-- Bronze retail rows with the outcome of each data-quality rule.
SELECT *,
       ref_date IS NOT NULL AS valid_date,
       (ref_date > current_date) IS NOT TRUE AS no_future_dates,
       (value > 0 OR status IS NOT NULL) IS TRUE AS positive_or_suppressed,
       (geo IN ('Ontario', 'Quebec', 'British Columbia', 'Alberta', 'Manitoba', 'Saskatchewan',
                'Newfoundland and Labrador', 'New Brunswick', 'Nova Scotia', 'Prince Edward Island',
                'Northwest Territories', 'Nunavut', 'Yukon')) IS TRUE AS known_geography,
       valid_date AND positive_or_suppressed AND known_geography AS is_clean,
       (naics_code IN (SELECT naics_code FROM ${categories})) IS TRUE AS target_categories,
       (geo IN (SELECT geo FROM ${provinces})) IS TRUE AS major_provinces,
       (status IN ('x', 'F', '..')) IS NOT TRUE AS clean_status
FROM ${bronze_retail}
