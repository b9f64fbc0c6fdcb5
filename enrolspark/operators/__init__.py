"""DataFrame-in, DataFrame-out operators: reports, checks, folds and merges."""
