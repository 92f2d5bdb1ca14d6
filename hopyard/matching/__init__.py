"""Duplicate detection and entity resolution for listings with different ids."""
