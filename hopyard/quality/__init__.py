"""Data quality checks and profiling for raw and cleaned data."""
