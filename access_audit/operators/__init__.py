"""DataFrame-to-DataFrame operators of the audit, built from Spark's own functions."""
