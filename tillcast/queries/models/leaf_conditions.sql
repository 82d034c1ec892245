-- For each leaf and each feature on its path: the range that leads there, and the share of training
-- rows that the splits on that feature let through. Nodes count from 1, so leaves are 8 to 15.
WITH steps AS (
    SELECT *, leaf >> up AS parent, leaf >> (up - 1) AS child,
           list_sum(leaf_rows[(child << (up - 1)) - 7 : ((child + 1) << (up - 1)) - 8])
               / list_sum(leaf_rows[(parent << up) - 7 : ((parent + 1) << up) - 8]) AS share
    FROM (SELECT *, unnest([1, 2, 3]) AS up FROM (SELECT *, unnest(range(8, 16)) AS leaf FROM ${indexed_trees}))
)
SELECT tree_id, leaf, leaf_values[leaf - 7] AS leaf_value, places[parent] AS place,
       coalesce(max(thresholds[parent]) FILTER (child % 2 = 1), '-inf') AS from_value,
       coalesce(min(thresholds[parent]) FILTER (child % 2 = 0), 'inf') AS below_value,
       product(share) AS share
FROM steps
GROUP BY ALL
