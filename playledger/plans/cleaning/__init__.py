"""Land fetched pages in the raw area and transform them into cleaned datasets."""
