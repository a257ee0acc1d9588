"""DataFrame-to-DataFrame catalog jobs."""
