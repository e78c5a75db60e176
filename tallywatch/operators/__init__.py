"""DataFrame-to-DataFrame operators. Each processes all series in a single Spark plan."""
