"""Idempotent repairs and migrations for a warehouse that already holds data."""
