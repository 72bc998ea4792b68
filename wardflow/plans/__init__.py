"""Jobs that extract a metric, load it and audit the load."""
