"""Test helpers for building small tables and pages and comparing results."""
