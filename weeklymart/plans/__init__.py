"""Batch jobs that load the feeds into the mart and maintain its tables. All are safe to rerun."""
