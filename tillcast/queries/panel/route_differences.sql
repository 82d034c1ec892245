-- The series and months on which the batch panel and the streaming view differ.
SELECT segment_id, ref_date, geo, naics_code,
       least(count(batch.segment_id), 1) AS batch_rows,
       count(stream.segment_id) AS stream_rows,
       max(batch.value) AS batch_value,
       CASE WHEN stream_rows = 0 THEN 'batch_only'
            WHEN batch_rows = 0 THEN 'stream_only'
            WHEN bool_or(batch.value IS DISTINCT FROM stream.value) THEN 'value_differs'
            WHEN stream_rows > 1 THEN 'repeated'
       END AS difference
FROM ${silver_retail} AS batch FULL JOIN ${silver_view} AS stream USING (segment_id, ref_date, geo, naics_code)
GROUP BY 1, 2, 3, 4
HAVING difference IS NOT NULL
