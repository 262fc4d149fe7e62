"""Statistical models of trips. Each is fitted on counts and sums aggregated on the cluster."""
