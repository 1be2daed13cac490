"""Entity resolution for artists and tracks stored under different names. No records are merged."""
