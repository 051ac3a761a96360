"""DataFrame-to-DataFrame operators: history, activity features, derived
features, percentiles, profiling, metrics, splits, checks and pruning."""
