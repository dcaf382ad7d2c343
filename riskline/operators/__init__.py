"""DataFrame-in, DataFrame-out operators: curation, sampling, features, evaluation, thresholds."""
