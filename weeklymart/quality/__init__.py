"""Data quality reports for raw documents, stage files, staging tables and the stored mart."""
