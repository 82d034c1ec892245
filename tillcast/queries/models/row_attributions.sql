-- Shapley values, leaf by leaf. A leaf's worth is a product of three factors, each 1 or 0 if its
-- feature is known and a training share if not, so its Shapley values have a closed form. A path
-- with fewer features is filled up with conditions that always hold.
WITH paths AS (
    SELECT leaf_value,
           list_resize(list({place: place, lo: from_value, hi: below_value, share: share}), 3,
                       {place: 1, lo: '-inf'::DOUBLE, hi: 'inf'::DOUBLE, share: 1::DOUBLE}) AS path
    FROM ${leaf_conditions}
    GROUP BY tree_id, leaf, leaf_value
), players AS (
    SELECT leaf_value, unnest(path) AS own,
           unnest([path[2], path[3], path[1]]) AS b, unnest([path[3], path[1], path[2]]) AS c
    FROM paths
), terms AS (
    SELECT segment_id, ref_date, geo, naics_code, own.place,
           (x[own.place] >= own.lo AND x[own.place] < own.hi)::INT AS own_holds,
           (x[b.place] >= b.lo AND x[b.place] < b.hi)::INT AS b_holds,
           (x[c.place] >= c.lo AND x[c.place] < c.hi)::INT AS c_holds,
           leaf_value * (own_holds - own.share)
               * ((b.share * c.share + b_holds * c_holds) / 3 + (b_holds * c.share + b.share * c_holds) / 6) AS term
    FROM ${feature_vectors}, players
    WHERE NOT upcoming AND list_count(x) = 10
), totals AS (
    SELECT segment_id, ref_date, geo, naics_code, place, sum(term) AS total FROM terms GROUP BY ALL
)
SELECT segment_id, ref_date, geo, naics_code, feature, coalesce(total, 0) AS shap_value,
       (SELECT sum(list_dot_product(leaf_values, leaf_rows::DOUBLE[]) / list_sum(leaf_rows)) FROM champion_trees)
           AS base_value
FROM (SELECT *, unnest(range(1, 11)) AS place FROM ${holdout_split} WHERE is_complete)
JOIN ${feature_labels} USING (place)
LEFT JOIN totals USING (segment_id, ref_date, geo, naics_code, place)
