"""Reports on the warehouse.

Unless documented otherwise, reports count every fact row whose foreign keys resolve (including
duplicates), identify artists and tracks by id, and break ties by lowest id.
"""
