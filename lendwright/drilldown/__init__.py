"""Detail tables and summaries for tracing a feature back to its source rows."""
