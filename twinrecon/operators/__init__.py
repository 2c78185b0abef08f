"""DataFrame-to-DataFrame operators of the two reconciliation jobs."""
