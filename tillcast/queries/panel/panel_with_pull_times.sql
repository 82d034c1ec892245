-- The silver panel with the pull time of each row.
SELECT * FROM ${usable_pulls} WHERE naics_code IN (SELECT naics_code FROM ${categories})
