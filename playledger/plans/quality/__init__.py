"""Post-load data quality gates, and audits of the raw layer and the warehouse."""
