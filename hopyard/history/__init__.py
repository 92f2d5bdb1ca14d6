"""Change detection across daily snapshots, and the history tables that record the changes."""
