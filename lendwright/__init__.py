"""Credit-risk analytics on Spark: loan file ingestion, default scoring and portfolio reporting."""

__version__ = "0.1.0"
