"""Geospatial analysis of breweries: density, nearest neighbours, districts and territories."""
