"""Traffic models: feature preparation, training, scoring and validation. Row-level data stays on the executors."""
