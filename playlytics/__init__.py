"""Media engagement analytics on Spark: ingest, curate, measure and report."""
