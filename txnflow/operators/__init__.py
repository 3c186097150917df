"""DataFrame-to-DataFrame transforms: cleaning, metrics, reports, models."""
