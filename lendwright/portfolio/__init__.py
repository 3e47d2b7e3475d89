"""Reporting tables for the portfolio dashboards."""
