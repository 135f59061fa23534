"""Data sources and sinks: input tables, vendor files, stored tables and scratch space."""
