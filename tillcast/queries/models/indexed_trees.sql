-- The champion's trees with each split's feature given by its place in the feature list.
SELECT *, list_transform(split_features, lambda name: list_position(feature_list, name)) AS places
FROM (SELECT *, (SELECT list(feature ORDER BY place) FROM ${feature_labels}) AS feature_list FROM champion_trees)
