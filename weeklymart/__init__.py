"""A weekly share-price data mart on Spark: stages raw documents as CSV, loads a star schema and builds reports."""

__version__ = "0.1.0"
