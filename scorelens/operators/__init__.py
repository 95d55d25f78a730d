"""DataFrame-in, DataFrame-out operators over the evaluation tables."""
