"""Shop reports. Each takes a SparkSession and ``data_dir``, and returns a DataFrame.

``data_dir`` is either a warehouse root, whose tables are read as is, or a directory of raw tables, which are
cleaned on read. Only the source audits and the change feed report require raw tables.
"""
