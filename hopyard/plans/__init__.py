"""Batch jobs that load the brewery directory from its source through Bronze, Silver and Gold."""
