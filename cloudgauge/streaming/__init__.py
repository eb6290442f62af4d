"""Structured Streaming variants of the counting jobs."""

from .instance_states import current_counts, run_status_counts, status_counts_stream

__all__ = ["current_counts", "run_status_counts", "status_counts_stream"]
