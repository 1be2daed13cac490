"""Column expressions shared by the jobs. They use only Spark built-ins, with no Python UDFs."""
