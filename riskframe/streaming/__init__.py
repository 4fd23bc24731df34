"""Incremental jobs: payments read as a stream of arriving files, and merges."""
