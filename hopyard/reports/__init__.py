"""Previews, rankings, totals, estimates and samples for analysts."""
