"""Jobs that persist their results: staging, the feature table, training, scoring, reports and the full pipeline."""
