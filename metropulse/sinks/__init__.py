"""Outputs: table creation, the load modes and atomic publication."""
