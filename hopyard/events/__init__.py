"""Alerts and run statistics derived from the workflow status event log."""
