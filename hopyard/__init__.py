"""Hopyard: Spark jobs that maintain a daily brewery directory as Bronze, Silver and Gold tables."""

__version__ = "0.1.0"
