"""Metric jobs and reports, one module per service."""
