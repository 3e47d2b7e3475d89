"""Data sources and sinks: Parquet folders, the warehouse, CSV deliveries and relational databases."""
