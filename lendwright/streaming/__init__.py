"""Structured Streaming jobs that incrementally update staged rows, features, scores and totals."""
