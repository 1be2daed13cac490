"""Jobs and reports.

Functions named ``run_*`` are jobs: they take locations, publish tables and return a ``RunReport``.
Functions that take ``(spark, location)`` return a DataFrame and leave ``location`` unchanged; those
that involve a job dry-run it on a scratch copy of the tables.
"""
