"""Training, persistence, scoring and explainability for boosted regression trees."""
