"""Models that predict missing values in the brewery directory."""
