"""Merge operations and jobs that load cleaned datasets into the warehouse."""
