"""Reusable DataFrame transforms shared by the metric jobs."""
