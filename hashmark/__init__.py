"""Football statistics on Spark, from file ingestion to model serving."""

__version__ = "0.1.0"
