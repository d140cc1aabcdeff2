"""DataFrame-in, DataFrame-out operators: cleaning, splits, profiles, evaluation, models."""
