"""Structured Streaming jobs that keep staging, the mart and the live quote tables up to date."""
