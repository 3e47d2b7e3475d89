"""Ranking, classification and calibration metrics for evaluating scores against observed defaults."""
