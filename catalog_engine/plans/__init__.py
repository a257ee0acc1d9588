"""Multi-step batch jobs that write catalog tables."""
