-- Every feature vector walked through every tree. Nodes count from 1 here, like list positions.
SELECT upcoming, segment_id, ref_date, geo, naics_code, sum(leaf_values[leaf - 7]) AS predicted_value
FROM (
    SELECT *,
           2 + ((x[places[1]] >= thresholds[1]) IS TRUE)::INT AS child,
           2 * child + ((x[places[child]] >= thresholds[child]) IS TRUE)::INT AS grandchild,
           2 * grandchild + ((x[places[grandchild]] >= thresholds[grandchild]) IS TRUE)::INT AS leaf
    FROM ${feature_vectors}, ${indexed_trees}
)
GROUP BY ALL
